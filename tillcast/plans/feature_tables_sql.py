"""DuckDB reference queries for the full feature table and its derived tables, composed from the per-block queries."""

from tillcast.features.matrix import TREND_INPUTS
from tillcast.features.table import FEATURE_BLOCKS, FEATURES, HISTORY_BLOCKS
from tillcast.plans import features_sql

_BLOCK_QUERIES = {
    "calendar_features": features_sql.CALENDAR_FEATURES,
    "holiday_features": features_sql.HOLIDAY_FEATURES,
    "target_lag_features": features_sql.TARGET_LAG_FEATURES,
    "target_yoy_features": features_sql.TARGET_YOY_FEATURES,
    "target_rolling_features": features_sql.TARGET_ROLLING_FEATURES,
    "target_ewm_features": features_sql.TARGET_EWM_FEATURES,
    "traffic_features": features_sql.TRAFFIC_FEATURES,
    "promotion_features": features_sql.PROMOTION_FEATURES,
    "inventory_features": features_sql.INVENTORY_FEATURES,
    "review_features": features_sql.REVIEW_FEATURES,
    "shipment_features": features_sql.SHIPMENT_FEATURES,
    "return_features": features_sql.RETURN_FEATURES,
    "geography_features": features_sql.GEOGRAPHY_FEATURES,
}

_SIDE_TABLES = (
    "web_traffic",
    "promotions",
    "inventory",
    "reviews",
    "shipments",
    "product_returns",
)


def _join_blocks_sql(blocks=FEATURE_BLOCKS) -> str:
    return "FROM daily_sales " + " ".join(
        f"JOIN ({_BLOCK_QUERIES[block]}) USING (shop_id, sales_date)"
        for block in blocks
    )


def _override_tables(statement: str, **overrides: str) -> str:
    """Wrap a statement in CTEs that shadow the named tables. Each override query reads from the original tables."""
    input_ctes = ", ".join(
        f"given_{name} AS MATERIALIZED ({query})" for name, query in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM given_{name})" for name in overrides)
    return f"WITH {input_ctes} FROM (WITH {alias_ctes} {statement})"


def _feature_array_sql(names, element: str = "{}") -> str:
    return "[" + ", ".join(element.format(f'"{name}"::DOUBLE') for name in names) + "]"


def _pack_blocks_sql(blocks=FEATURE_BLOCKS, element: str = "{}") -> str:
    return ", ".join(
        f"{_feature_array_sql(names, element)} AS {block}"
        for block, names in blocks.items()
    )


_SALES_HISTORY = "FROM daily_sales WHERE sales_date < DATE '2023-01-01'"

SHOP_FEATURES = _override_tables(_join_blocks_sql(), daily_sales=_SALES_HISTORY)

_GROUP_FEATURES = _override_tables(
    _join_blocks_sql(),
    daily_sales=f"SELECT 0 AS shop_id, sales_date, sum(revenue) AS revenue, sum(cogs) AS cogs {_SALES_HISTORY} GROUP BY ALL",
    **{
        table: f"SELECT * REPLACE (0 AS shop_id) FROM {table}" for table in _SIDE_TABLES
    },
)

HISTORY_FEATURES = f"SELECT shop_id, sales_date, {_pack_blocks_sql(HISTORY_BLOCKS)} {_join_blocks_sql(HISTORY_BLOCKS)}"

DAILY_FEATURE_TABLE = f"SELECT shop_id, sales_date, revenue, cogs, {_pack_blocks_sql()} FROM ({SHOP_FEATURES})"

GROUP_FEATURE_TABLE = (
    f"SELECT sales_date, revenue, cogs, {_pack_blocks_sql()} FROM ({_GROUP_FEATURES})"
)

USABLE_FEATURES = f"""
SELECT *, CASE WHEN sales_date >= DATE '2021-07-01' THEN 'validation' ELSE 'train' END AS split_name,
       ln(1 + greatest(revenue, 0)) AS log_revenue, ln(1 + greatest(cogs, 0)) AS log_cogs
FROM ({SHOP_FEATURES})
WHERE revenue_lag365 IS NOT NULL AND cogs_lag365 IS NOT NULL
"""

_ZERO_FILLED_BLOCKS = _pack_blocks_sql(element="coalesce({}, 0)")

TRAINING_MATRIX = f"""
SELECT shop_id, sales_date, split_name, revenue, cogs, log_revenue, log_cogs, {_ZERO_FILLED_BLOCKS} FROM ({USABLE_FEATURES})
"""

_UNPIVOTED_FEATURES = f"""
SELECT shop_id, split_name, log_revenue, unnest({list(FEATURES)}) AS feature_name, unnest({_feature_array_sql(FEATURES)}) AS x
FROM ({USABLE_FEATURES})
"""

FEATURE_CATALOG = f"""
SELECT feature_name,
       CASE split_part(feature_name, '_', 1) WHEN 'rev' THEN 'review' WHEN 'ship' THEN 'shipment'
           WHEN 'ret' THEN 'return' WHEN 'geo' THEN 'geography' ELSE 'other' END AS feature_group,
       feature_name IN {TREND_INPUTS} AS is_trend_input,
       count(shop_id) AS row_count, count(shop_id) - count(x) AS null_count
FROM (SELECT unnest({list(FEATURES)}) AS feature_name) LEFT JOIN ({_UNPIVOTED_FEATURES}) USING (feature_name)
GROUP BY feature_name
"""

FEATURE_TARGET_CORRELATION = f"""
SELECT shop_id, split_name, feature_name, count(*) AS row_count,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(log_revenue) - min(log_revenue) >= 1e-9
           THEN corr(x, log_revenue) END AS correlation
FROM (SELECT * REPLACE (coalesce(x, 0) AS x) FROM ({_UNPIVOTED_FEATURES}))
GROUP BY shop_id, split_name, feature_name
"""

_EXOGENOUS_BLOCKS = [
    block
    for block in _BLOCK_QUERIES
    if not block.startswith(("calendar", "holiday", "target"))
]
_EXOGENOUS_FEATURES = [
    name for block in _EXOGENOUS_BLOCKS for name in FEATURE_BLOCKS[block]
]

_SALES_WITH_HORIZON = f"""
{_SALES_HISTORY}
UNION ALL BY NAME
SELECT shop_id, DATE '2023-01-01' + unnest(range(548))::INT AS sales_date FROM (SELECT DISTINCT shop_id {_SALES_HISTORY})
"""

HORIZON_FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT shop_id, sales_date, unnest({_EXOGENOUS_FEATURES}) AS feature_name, unnest({_feature_array_sql(_EXOGENOUS_FEATURES)}) AS given
    FROM ({_override_tables(_join_blocks_sql(_EXOGENOUS_BLOCKS), daily_sales=_SALES_WITH_HORIZON)})
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY sales_date) > 365
),
filled AS (SELECT *, coalesce(given, 0) AS x FROM cells),
learned AS (
    SELECT shop_id, feature_name, min(x) AS train_min, max(x) AS train_max, avg(x) AS train_mean
    FROM filled WHERE sales_date < DATE '2021-07-01' GROUP BY ALL HAVING count(*) >= 4
)
SELECT shop_id, feature_name, train_min, train_max, train_mean, avg(x) AS horizon_mean,
       count(*) - count(given) AS null_days,
       count(*) FILTER (x < train_min - 1e-6 OR x > train_max + 1e-6) AS outside_days
FROM filled JOIN learned USING (shop_id, feature_name) WHERE sales_date >= DATE '2023-01-01' GROUP BY ALL
"""
