"""DuckDB SQL queries for each feature group."""

from tillcast.features.geography import TOP_CITIES
from tillcast.features.holidays import TET_DATES
from tillcast.features.traffic import TRAFFIC_SOURCES
from tillcast.settings import TARGETS


def _expand_per_target(*templates: str) -> str:
    return ", ".join(
        template.replace("@", target) for target in TARGETS for template in templates
    )


def _trailing_window_sql(num_rows: int) -> str:
    return f"OVER (series ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING)"


def _log1p_sql(expr: str) -> str:
    return f"ln(CASE WHEN {expr} > -1 THEN 1 + {expr} END)"


_SERIES_WINDOW = "WINDOW series AS (PARTITION BY shop_id ORDER BY sales_date)"

DELIVERY_DAYS = (
    "CASE WHEN delivery_date < ship_date THEN 0 ELSE delivery_date - ship_date END"
)

TET_DATES_QUERY = (
    "SELECT unnest([" + ", ".join(f"DATE '{day}'" for day in TET_DATES) + "]) AS tet"
)

FIRST_ZIP_ENTRIES = """
SELECT zip, zip_regions.region FROM zip_regions QUALIFY row_number() OVER (PARTITION BY zip ORDER BY entry_no) = 1
"""

REVIEWS_WITH_REGION = f"""
SELECT reviews.*, coalesce(entries.region, 'Unknown') AS region
FROM reviews LEFT JOIN customers USING (customer_id) LEFT JOIN ({FIRST_ZIP_ENTRIES}) entries USING (zip)
WHERE review_date IS NOT NULL
"""

_FOURIER_TERMS = ", ".join(
    f"{trig_func}(2 * pi() * {k} * day_of_{cycle} / {period}) AS {trig_func}_{cycle}_{k}"
    for cycle, period, harmonics in (("year", 365.25, (1, 2, 3)), ("week", 7, (1, 2)))
    for k in harmonics
    for trig_func in ("sin", "cos")
)

CALENDAR_FEATURES = f"""
SELECT *,
       (day_of_week >= 5)::INT AS is_weekend,
       (day_of_month = 1)::INT AS is_month_start,
       (day(sales_date + 1) = 1)::INT AS is_month_end,
       (quarter(sales_date + 1) <> quarter(sales_date))::INT AS is_quarter_end,
       (day_of_month NOT BETWEEN 6 AND 24)::INT AS is_payday_window,
       (day_of_month = month(sales_date))::INT AS is_double_date,
       {_FOURIER_TERMS},
       (sales_date - DATE '2012-07-04')::INT AS trend_days,
       pow(sales_date - DATE '2012-07-04', 2) AS trend_days_sq
FROM (
    SELECT shop_id, sales_date, (isodow(sales_date) - 1)::INT AS day_of_week, day(sales_date)::INT AS day_of_month,
           dayofyear(sales_date)::INT AS day_of_year, week(sales_date)::INT AS week_of_year,
           month(sales_date)::INT AS "month", quarter(sales_date)::INT AS "quarter", year(sales_date)::INT AS "year"
    FROM daily_sales
)
"""

_SHOP_HOLIDAYS = f"""
WITH years AS (SELECT DISTINCT shop_id, year(sales_date) AS y FROM daily_sales)
SELECT shop_id, make_date(y, m, d) AS holiday_date, NULL::INT AS tet_offset
FROM years, (VALUES (1, 1), (4, 30), (5, 1), (9, 2)) fixed(m, d)
UNION ALL
SELECT shop_id, tet + shift::INT, shift::INT FROM years JOIN ({TET_DATES_QUERY}) ON year(tet) = y, range(-4, 8) shifts(shift)
"""

HOLIDAY_CALENDAR = f"SELECT DISTINCT holiday_date, tet_offset FROM ({_SHOP_HOLIDAYS})"

HOLIDAY_FEATURES = f"""
SELECT shop_id, sales_date, is_holiday, days_to_tet, (days_to_tet BETWEEN 1 AND 21)::INT AS is_pre_tet_rush,
       (days_to_tet = 0)::INT AS is_tet_holiday, is_pre_holiday, is_post_holiday,
       greatest(is_holiday, is_pre_holiday, is_post_holiday) AS is_holiday_halo
FROM (
    SELECT s.shop_id, sales_date,
           (count(*) FILTER (holiday_date = sales_date) > 0)::INT AS is_holiday,
           (count(*) FILTER (holiday_date > sales_date) > 0)::INT AS is_pre_holiday,
           (count(*) FILTER (holiday_date < sales_date) > 0)::INT AS is_post_holiday
    FROM daily_sales s
    LEFT JOIN ({_SHOP_HOLIDAYS}) h ON h.shop_id = s.shop_id AND holiday_date BETWEEN sales_date - 3 AND sales_date + 3
    GROUP BY ALL
) JOIN (
    SELECT sales_date, least(min(tet - sales_date), 365)::INT AS days_to_tet
    FROM daily_sales LEFT JOIN ({TET_DATES_QUERY}) ON tet >= sales_date
    GROUP BY ALL
) USING (sales_date)
"""

_LAGS = _expand_per_target(
    *(
        f"lag(@, {offset}) OVER series AS @_lag{offset}"
        for offset in (1, 7, 14, 28, 30, 91, 365)
    ),
    *(
        f"lag({_log1p_sql('@')}, {offset}) OVER series AS log_@_lag{offset}"
        for offset in (1, 7, 28, 91, 365)
    ),
)

TARGET_LAG_FEATURES = (
    f"SELECT shop_id, sales_date, {_LAGS} FROM daily_sales {_SERIES_WINDOW}"
)

_MOMENTUM = _expand_per_target(
    f"lag({_log1p_sql('@')}) OVER series - lag({_log1p_sql('@')}, 366) OVER series AS @_yoy_log_diff",
    "lag(@) OVER series / nullif(lag(@, 366) OVER series + 1e-9, 0) AS @_yoy_ratio",
)

TARGET_YOY_FEATURES = f"""
SELECT shop_id, sales_date, {_MOMENTUM}, lag(cogs / nullif(revenue + 1e-9, 0)) OVER series AS margin_ratio_lag1
FROM daily_sales {_SERIES_WINDOW}
"""

_ROLLING = _expand_per_target(
    *(
        f"""avg(@) {_trailing_window_sql(num_rows)} AS @_roll_mean_{num_rows},
            coalesce(stddev_samp(@) {_trailing_window_sql(num_rows)}, 0) AS @_roll_std_{num_rows},
            avg({_log1p_sql('@')}) {_trailing_window_sql(num_rows)} AS log_@_roll_mean_{num_rows}"""
        for num_rows in (7, 14, 30, 91)
    )
)

TARGET_ROLLING_FEATURES = (
    f"SELECT shop_id, sales_date, {_ROLLING} FROM daily_sales {_SERIES_WINDOW}"
)

_EWM_INITIAL_VALUES = _expand_per_target(
    "@ AS @_ewm7",
    "@ AS @_ewm30",
    f"{_log1p_sql('@')} AS log_@_ewm30",
    "29 / 31 AS @_weight",
)
_EWM_UPDATES = _expand_per_target(
    "0.75 * @_ewm7 + 0.25 * @",
    "(29 * @_ewm30 + 2 * @) / 31",
    f"coalesce((@_weight * log_@_ewm30 + 2 / 31 * {_log1p_sql('@')}) / (@_weight + 2 / 31), {_log1p_sql('@')}, log_@_ewm30)",
    "CASE WHEN @ > -1 THEN 1 ELSE @_weight END * 29 / 31",
)

# Exponentially weighted means of revenue and COGS, up to and including the current row.
RECURSIVE_EWM = f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER series AS row_no FROM daily_sales {_SERIES_WINDOW}),
means AS (
    SELECT shop_id, sales_date, row_no, {_EWM_INITIAL_VALUES} FROM numbered WHERE row_no = 1
    UNION ALL
    SELECT n.shop_id, n.sales_date, n.row_no, {_EWM_UPDATES}
    FROM means m JOIN numbered n ON n.shop_id = m.shop_id AND n.row_no = m.row_no + 1
)
SELECT * FROM means
"""

_LAGGED_EWM = _expand_per_target(
    *(
        f"lag({name}) OVER series AS {name}"
        for name in ("@_ewm7", "@_ewm30", "log_@_ewm30")
    )
)

TARGET_EWM_FEATURES = (
    f"SELECT shop_id, sales_date, {_LAGGED_EWM} FROM ({RECURSIVE_EWM}) {_SERIES_WINDOW}"
)

HORIZON_KNOWN_FEATURES = f"""
WITH days AS (SELECT step::INT AS horizon_step, DATE '2022-12-31' + step::INT AS sales_date FROM range(1, 549) r(step)),
holidays AS (
    SELECT make_date(y, m, d) AS holiday FROM range(2023, 2025) r(y), (VALUES (1, 1), (4, 30), (5, 1), (9, 2)) f(m, d)
    UNION SELECT tet + shift::INT FROM ({TET_DATES_QUERY}), range(-4, 8) r(shift)
)
SELECT shop_id, sales_date, horizon_step,
       (EXISTS (FROM holidays WHERE holiday = sales_date))::INT AS is_holiday,
       (EXISTS (
           FROM holidays WHERE holiday - sales_date BETWEEN 1 AND 3 AND year(holiday) = year(sales_date)
       ))::INT AS is_pre_holiday,
       (EXISTS (FROM holidays WHERE sales_date - holiday BETWEEN 1 AND 3))::INT AS is_post_holiday,
       least((SELECT min(tet) FROM ({TET_DATES_QUERY}) WHERE tet >= sales_date) - sales_date, 365)::INT AS days_to_tet,
       (
           SELECT count(*) FROM promotions p
           WHERE p.shop_id = shops.shop_id AND sales_date BETWEEN start_date AND end_date
       ) AS promo_n_active
FROM (SELECT DISTINCT shop_id FROM daily_sales WHERE sales_date < DATE '2023-01-01') shops, days
"""

TRAFFIC_TOTALS = """
coalesce(sum(sessions), 0)::BIGINT AS wt_sessions,
coalesce(sum(unique_visitors), 0)::BIGINT AS wt_unique_visitors,
coalesce(sum(page_views), 0)::BIGINT AS wt_page_views,
avg(bounce_rate) AS wt_bounce_rate,
avg(avg_session_duration_sec) AS wt_session_duration
"""

_SOURCE_COLUMNS = {
    "wt_src_" + source.replace(" ", "_"): source for source in TRAFFIC_SOURCES
}
_SOURCE_SESSIONS = ", ".join(
    f"(sum(coalesce(sessions, 0)) FILTER (traffic_source = '{source}'))::BIGINT AS {name}"
    for name, source in _SOURCE_COLUMNS.items()
)

TRAFFIC_DAILY = f"""
SELECT shop_id, traffic_date, {TRAFFIC_TOTALS}, {_SOURCE_SESSIONS}
FROM web_traffic WHERE traffic_date IS NOT NULL GROUP BY ALL
"""

_TRAFFIC_COLUMNS = (
    "wt_sessions",
    "wt_unique_visitors",
    "wt_page_views",
    "wt_bounce_rate",
    "wt_session_duration",
    *_SOURCE_COLUMNS,
)
_TRAFFIC_LAGS = ", ".join(
    f"(lag(d.{name}) OVER series)::DOUBLE AS {name}" for name in _TRAFFIC_COLUMNS
)
_TRAFFIC_MEANS = ", ".join(
    f"avg(d.{name}) {_trailing_window_sql(7)} AS {name}_roll7"
    for name in _TRAFFIC_COLUMNS
)

TRAFFIC_FEATURES = f"""
SELECT * EXCLUDE (revenue, cogs)
FROM daily_sales LEFT JOIN (
    SELECT shop_id, sales_date, {_TRAFFIC_LAGS}, {_TRAFFIC_MEANS}
    FROM (SELECT *, traffic_date AS sales_date FROM ({TRAFFIC_DAILY})) d {_SERIES_WINDOW}
) USING (shop_id, sales_date)
"""

_EFFECTIVE_RATE = """
CASE WHEN promo_type = 'percentage' THEN discount_value / 100
     WHEN min_order_value IS NOT NULL THEN discount_value / greatest(min_order_value, 1) END
"""

PROMO_EFFECTIVE_RATE = f"SELECT promo_id, shop_id, promo_type, {_EFFECTIVE_RATE} AS effective_rate FROM promotions"

PROMOTION_FEATURES = f"""
SELECT s.shop_id, sales_date,
       count(promo_id) AS promo_n_active,
       CASE WHEN count(promo_id) = 0 THEN 0 ELSE max({_EFFECTIVE_RATE}) END AS promo_max_eff_rate,
       coalesce(sum({_EFFECTIVE_RATE}), 0) AS promo_sum_eff_rate,
       (count(*) FILTER (stackable_flag <> 0) > 0)::INT AS promo_any_stackable,
       CASE WHEN count(promo_id) = 0 THEN 0 ELSE min(min_order_value) END AS promo_min_order_val,
       count(DISTINCT promo_channel) AS promo_channel_count,
       (count(*) FILTER (promo_type = 'percentage') > 0)::INT AS promo_has_percentage,
       (count(*) FILTER (promo_type = 'fixed') > 0)::INT AS promo_has_fixed
FROM daily_sales s LEFT JOIN promotions p ON p.shop_id = s.shop_id AND sales_date BETWEEN start_date AND end_date
GROUP BY s.shop_id, sales_date
"""

INVENTORY_ROLLUP = """
SELECT shop_id, snapshot_date,
       coalesce(sum(stock_on_hand), 0)::BIGINT AS inv_stock_on_hand,
       coalesce(sum(units_received), 0)::BIGINT AS inv_units_received,
       coalesce(sum(units_sold), 0)::BIGINT AS inv_units_sold,
       avg(fill_rate) AS inv_fill_rate,
       avg(days_of_supply) AS inv_days_of_supply,
       avg(sell_through_rate) AS inv_sell_through,
       coalesce(sum(stockout_flag), 0)::BIGINT AS inv_n_stockout,
       coalesce(sum(overstock_flag), 0)::BIGINT AS inv_n_overstock,
       coalesce(sum(reorder_flag), 0)::BIGINT AS inv_n_reorder,
       coalesce(sum(stockout_days), 0)::BIGINT AS inv_stockout_days
FROM inventory WHERE snapshot_date IS NOT NULL GROUP BY ALL
"""

INVENTORY_FEATURES = f"""
SELECT s.shop_id, sales_date, i.* EXCLUDE (shop_id, snapshot_date)
FROM daily_sales s LEFT JOIN (
    FROM ({INVENTORY_ROLLUP})
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY shop_id, last_day(snapshot_date))
) i ON i.shop_id = s.shop_id AND last_day(snapshot_date) = sales_date - day(sales_date)::INT
"""

REVIEW_FEATURES = f"""
SELECT shop_id, sales_date,
       coalesce(last_mean, usual) AS rev_avg_rating_lag1, coalesce(last_count, 0) AS rev_count_lag1,
       coalesce(week_mean, usual) AS rev_avg_rating_7d, coalesce(week_count, 0)::BIGINT AS rev_count_roll7,
       coalesce(week_low, 0) AS rev_low_rating_rate7d
FROM daily_sales
LEFT JOIN (
    SELECT shop_id, sales_date, lag(mean) OVER series AS last_mean, lag(n) OVER series AS last_count,
           avg(mean) {_trailing_window_sql(7)} AS week_mean, sum(n) {_trailing_window_sql(7)} AS week_count,
           avg(low / greatest(n, 1)) {_trailing_window_sql(7)} AS week_low
    FROM (
        SELECT shop_id, review_date AS sales_date, avg(rating) AS mean, count(rating) AS n,
               count(*) FILTER (rating <= 2) AS low
        FROM reviews WHERE review_date IS NOT NULL GROUP BY ALL
    ) {_SERIES_WINDOW}
) USING (shop_id, sales_date)
LEFT JOIN (SELECT shop_id, avg(rating) AS usual FROM reviews GROUP BY ALL) USING (shop_id)
"""

SHIPMENT_FEATURES = f"""
SELECT shop_id, sales_date,
       coalesce(last_value(last_days IGNORE NULLS) OVER series, 3) AS ship_avg_delivery_days_lag1,
       coalesce(last_value(week_days IGNORE NULLS) OVER series, 3) AS ship_avg_delivery_days_7d,
       coalesce(last_value(week_spread IGNORE NULLS) OVER series, 3) AS ship_delivery_std_7d,
       coalesce(last_fee, 0) AS ship_avg_fee_lag1, coalesce(last_count, 0) AS ship_count_lag1
FROM daily_sales LEFT JOIN (
    SELECT shop_id, sales_date, lag(mean_days) OVER series AS last_days, avg(mean_days) {_trailing_window_sql(7)} AS week_days,
           avg(spread) {_trailing_window_sql(7)} AS week_spread, lag(fee) OVER series AS last_fee, lag(n) OVER series AS last_count
    FROM (
        SELECT shop_id, ship_date AS sales_date, avg({DELIVERY_DAYS}) AS mean_days,
               coalesce(stddev_samp({DELIVERY_DAYS}), 0) AS spread, avg(shipping_fee) AS fee, count(order_id) AS n
        FROM shipments WHERE ship_date IS NOT NULL GROUP BY ALL
    ) {_SERIES_WINDOW}
) USING (shop_id, sales_date)
{_SERIES_WINDOW}
"""

RETURN_FEATURES = f"""
SELECT shop_id, sales_date, coalesce(COLUMNS('^ret_.*'), 0) AS "\\0"
FROM daily_sales LEFT JOIN (
    SELECT shop_id, sales_date, lag(n) OVER series AS ret_count_lag1, lag(refund) OVER series AS ret_refund_lag1,
           (sum(n) {_trailing_window_sql(7)})::BIGINT AS ret_count_roll7, (sum(n) {_trailing_window_sql(30)})::BIGINT AS ret_count_roll30,
           sum(refund) {_trailing_window_sql(30)} AS ret_refund_roll30
    FROM (
        SELECT shop_id, return_date AS sales_date, count(return_id) AS n, coalesce(sum(refund_amount), 0) AS refund
        FROM product_returns WHERE return_date IS NOT NULL GROUP BY ALL
    ) {_SERIES_WINDOW}
) USING (shop_id, sales_date)
"""

REGION_SHARES = f"""
SELECT *, review_count / sum(review_count) OVER (PARTITION BY shop_id, review_date) AS share
FROM (SELECT shop_id, review_date, region, count(*) AS review_count FROM ({REVIEWS_WITH_REGION}) GROUP BY ALL)
"""

REGION_CONCENTRATION = f"""
SELECT shop_id, review_date, sum(share * share) AS geo_hhi, max(share) AS geo_top_region_share,
       count(*) AS geo_n_active_regions, sum(in_cities) / sum(review_count) AS geo_top_city_share,
       (5 * sum(in_cities) > 3 * sum(review_count))::INT AS geo_is_top_city_dominant
FROM (SELECT *, CASE WHEN region IN {TOP_CITIES} THEN review_count ELSE 0 END AS in_cities FROM ({REGION_SHARES}))
GROUP BY ALL
"""

GEOGRAPHY_FEATURES = f"""
SELECT shop_id, sales_date, coalesce(previous.geo_hhi, 0.5) AS geo_hhi_lag1,
       coalesce(previous.geo_top_region_share, 0.5) AS geo_top_region_share_lag1,
       coalesce(previous.geo_n_active_regions, 0) AS geo_n_active_regions_lag1,
       coalesce(previous.geo_top_city_share, 0.5) AS geo_top_city_share_lag1,
       coalesce(previous.geo_is_top_city_dominant, 0) AS geo_is_top_city_dominant_lag1,
       coalesce(week_hhi, 0.5) AS geo_hhi_7d
FROM daily_sales LEFT JOIN (
    SELECT shop_id, sales_date, lag(d) OVER series AS previous, avg(geo_hhi) {_trailing_window_sql(7)} AS week_hhi
    FROM (SELECT *, review_date AS sales_date FROM ({REGION_CONCENTRATION})) d {_SERIES_WINDOW}
) USING (shop_id, sales_date)
"""


def _lookback_events_sql(table: str, date_column: str, days: int) -> str:
    return f"FROM {table} e WHERE e.shop_id = s.shop_id AND {date_column} BETWEEN sales_date - {days} AND sales_date - 1"


CALENDAR_WINDOW_FEATURES = f"""
SELECT shop_id, sales_date,
       (SELECT coalesce(sum(sessions), 0)::BIGINT {_lookback_events_sql('web_traffic', 'traffic_date', 7)}) AS sessions_7d,
       (SELECT count(rating) {_lookback_events_sql('reviews', 'review_date', 7)}) AS rating_count_7d,
       (SELECT avg(rating) {_lookback_events_sql('reviews', 'review_date', 7)}) AS avg_rating_7d,
       (SELECT count(*) {_lookback_events_sql('shipments', 'ship_date', 7)}) AS shipment_count_7d,
       (SELECT count(*) {_lookback_events_sql('product_returns', 'return_date', 30)}) AS return_count_30d,
       (SELECT coalesce(sum(refund_amount), 0) {_lookback_events_sql('product_returns', 'return_date', 30)}) AS refund_30d
FROM daily_sales s
"""

POINT_IN_TIME_FEATURES = f"""
FROM (
    SELECT s.shop_id, sales_date, count(rating) AS known_rating_count, avg(rating) AS known_avg_rating
    FROM daily_sales s
    LEFT JOIN reviews r ON r.shop_id = s.shop_id AND review_date < sales_date AND loaded_at::DATE <= sales_date
    GROUP BY ALL
) JOIN (
    SELECT s.shop_id, sales_date, count(ship_date) AS known_delivery_count_30d,
           avg({DELIVERY_DAYS}) AS known_delivery_days_30d
    FROM daily_sales s LEFT JOIN shipments p ON p.shop_id = s.shop_id AND loaded_at::DATE <= sales_date
        AND delivery_date BETWEEN sales_date - 30 AND sales_date - 1
    GROUP BY ALL
) USING (shop_id, sales_date)
"""

DISCOVERED_SOURCE_FEATURES = f"""
WITH dated AS (SELECT *, traffic_date AS sales_date FROM web_traffic WHERE traffic_date IS NOT NULL),
sources AS (SELECT DISTINCT traffic_source FROM dated WHERE traffic_source IS NOT NULL),
daily AS (SELECT shop_id, sales_date, traffic_source, sum(coalesce(sessions, 0)) AS sessions FROM dated GROUP BY ALL),
lagged AS (
    SELECT shop_id, sales_date, traffic_source,
           (lag(sessions) OVER series)::DOUBLE AS sessions_lag1, avg(sessions) {_trailing_window_sql(7)} AS sessions_roll7
    FROM (SELECT DISTINCT shop_id, sales_date FROM dated) CROSS JOIN sources
    LEFT JOIN daily USING (shop_id, sales_date, traffic_source)
    WINDOW series AS (PARTITION BY shop_id, traffic_source ORDER BY sales_date)
)
SELECT shop_id, sales_date, traffic_source, 'wt_src_' || replace(traffic_source, ' ', '_') AS feature_name,
       sessions_lag1, sessions_roll7
FROM daily_sales CROSS JOIN sources LEFT JOIN lagged USING (shop_id, sales_date, traffic_source)
"""
