"""DuckDB SQL queries for the load reports and the join key audit."""

from tillcast.analytics.quality import LINKS
from tillcast.sources.schemas import TABLE_COLUMNS

# Maps each event table to its event date column and the predicate that flags invalid rows.
_FEEDS = {
    "shop_orders": ("order_date", "payment_value < 0"),
    "shipments": ("ship_date", "delivery_date < ship_date"),
    "product_returns": ("return_date", "false"),
    "reviews": ("review_date", "rating < 1 OR rating > 5"),
    "web_traffic": ("traffic_date", "bounce_rate < 0 OR bounce_rate > 1"),
}

VALIDATED_EVENT_LOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, shop_id, outcome, sum(n)::BIGINT AS row_count
    FROM (
        SELECT shop_id, unnest([1, copies - 1]) AS n, unnest([
            CASE WHEN {date_column} IS NULL THEN 'no_date' WHEN {invalid_condition} THEN 'bad_value' ELSE 'accepted' END,
            'repeat'
        ]) AS outcome
        FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM {table} GROUP BY ALL)
    )
    WHERE n > 0
    GROUP BY ALL
    """ for table, (date_column, invalid_condition) in _FEEDS.items())

TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, {len(columns)} AS column_count,
           count(*) FILTER (t.{column} IS NULL) AS null_count
    FROM {table} t
    """ for table, columns in TABLE_COLUMNS.items() for column in columns)

JOIN_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) FILTER (lacks_key) AS null_key_rows,
           count(*) FILTER (NOT lacks_key AND parents = 0) AS unmatched_rows,
           count(*) FILTER (parents > 1) AS multi_match_rows, coalesce(sum(parents), 0)::BIGINT AS joined_rows
    FROM (
        SELECT {" OR ".join(f"{column} IS NULL" for column in join_keys)} AS lacks_key,
               (SELECT count(*) FROM {parent} p WHERE {" AND ".join(f"p.{column} = c.{column}" for column in join_keys)})
                   AS parents
        FROM {child} c
    )
    """ for child, parent, join_keys in LINKS)
