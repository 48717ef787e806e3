"""DuckDB SQL queries for the reports."""

from tillcast.plans.features_sql import FIRST_ZIP_ENTRIES, TET_DATES_QUERY

CURRENT_ORDERS = "FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1"

_NON_CANCELLED_ORDERS = f"FROM ({CURRENT_ORDERS}) WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 'cancelled'"

SALES_HISTORY_SUMMARY = """
SELECT shop_id, count(*) AS row_count, min(sales_date) AS first_date, max(sales_date) AS last_date,
       max(sales_date) - min(sales_date) + 1 - count(*) AS missing_days, coalesce(max(step) - 1, 0) AS longest_gap_days,
       count(level) AS usable_rows, avg(level) AS log_revenue_mean, stddev_samp(level) AS log_revenue_std
FROM (
    SELECT shop_id, sales_date, sales_date - lag(sales_date) OVER series AS step,
           CASE WHEN row_number() OVER series > 365 THEN ln(1 + greatest(revenue, 0)) END AS level
    FROM daily_sales WHERE sales_date < DATE '2023-01-01'
    WINDOW series AS (PARTITION BY shop_id ORDER BY sales_date)
)
GROUP BY shop_id
"""

TET_SALES_PROFILE = f"""
SELECT shop_id, (sales_date - tet)::INT AS day_offset, count(*) AS year_count, avg(revenue / base) AS revenue_index
FROM daily_sales JOIN (
    SELECT shop_id, tet, avg(revenue) AS base
    FROM daily_sales JOIN ({TET_DATES_QUERY}) ON tet - sales_date BETWEEN 22 AND 49
    GROUP BY ALL
) USING (shop_id)
WHERE base > 0 AND sales_date - tet BETWEEN -21 AND 7
GROUP BY ALL
"""

PROMOTION_UPLIFT = """
SELECT *, CASE WHEN base_mean_revenue > 0 THEN promo_mean_revenue / base_mean_revenue END AS revenue_ratio
FROM (
    SELECT promo_id, p.shop_id,
           count(revenue) FILTER (sales_date >= start_date) AS promo_days,
           avg(revenue) FILTER (sales_date >= start_date) AS promo_mean_revenue,
           count(revenue) FILTER (sales_date < start_date) AS base_days,
           avg(revenue) FILTER (sales_date < start_date) AS base_mean_revenue
    FROM promotions p
    LEFT JOIN daily_sales s ON s.shop_id = p.shop_id AND sales_date BETWEEN start_date - 28 AND end_date
    WHERE start_date <= end_date
    GROUP BY ALL
)
"""

PROMOTION_REDEMPTIONS = f"""
SELECT promo_id, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity * unit_price), 0) AS line_revenue,
       count(order_id) - count(*) FILTER (o.shop_id = p.shop_id AND order_date BETWEEN start_date AND end_date)
           AS invalid_line_count
FROM promotions p LEFT JOIN order_items USING (promo_id) LEFT JOIN ({CURRENT_ORDERS}) o USING (order_id)
GROUP BY promo_id
"""

PRODUCT_DEMAND_FEATURES = f"""
SELECT *, lag(units) OVER series AS units_lag1, (order_date - lag(order_date) OVER series)::INT AS days_since_sale,
       avg(units) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS units_roll_mean_7,
       list_reduce(
           list(units::DOUBLE) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           lambda mean, x: 0.75 * mean + 0.25 * x
       ) AS units_ewm7
FROM (
    SELECT product_id, order_date, sum(quantity)::BIGINT AS units
    FROM order_items JOIN ({_NON_CANCELLED_ORDERS}) USING (order_id)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY product_id ORDER BY order_date)
"""

PRODUCT_RETURN_RATES = """
SELECT product_id,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_items WHERE product_id = p.product_id) AS units_sold,
       coalesce(returned, 0)::BIGINT AS units_returned, coalesce(refund, 0) AS refund_total,
       coalesce(returned, 0) / (SELECT nullif(sum(quantity), 0) FROM order_items WHERE product_id = p.product_id)
           AS unit_return_rate,
       (
           SELECT return_reason FROM product_returns WHERE product_id = p.product_id AND return_reason IS NOT NULL
           GROUP BY return_reason ORDER BY count(*) DESC, return_reason LIMIT 1
       ) AS top_reason
FROM products p LEFT JOIN (
    SELECT product_id, sum(return_quantity) AS returned, sum(refund_amount) AS refund FROM product_returns GROUP BY ALL
) USING (product_id)
"""

REGION_CATEGORY_DAILY_SALES = f"""
SELECT coalesce(entries.region, 'Unknown') AS region, coalesce(products.category, 'Unknown') AS category, order_date,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity * unit_price), 0) AS revenue,
       coalesce(sum(quantity * products.cogs), 0) AS cogs
FROM order_items
JOIN ({_NON_CANCELLED_ORDERS}) USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN ({FIRST_ZIP_ENTRIES}) entries USING (zip)
GROUP BY ALL
"""

REGION_FULFILMENT_TIMES = f"""
SELECT region, order_month, count(*) AS parcel_count, avg(handling) AS avg_handling_days,
       avg(delivery) AS avg_delivery_days, median(handling + delivery)::DOUBLE AS median_total_days
FROM (
    SELECT coalesce(entries.region, 'Unknown') AS region, date_trunc('month', order_date)::DATE AS order_month,
           greatest(ship_date - order_date, 0) AS handling, greatest(delivery_date - ship_date, 0) AS delivery
    FROM shipments JOIN ({CURRENT_ORDERS}) USING (order_id) LEFT JOIN ({FIRST_ZIP_ENTRIES}) entries USING (zip)
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND delivery_date IS NOT NULL
)
GROUP BY ALL
"""

SHOP_YEAR_SCORECARD = f"""
WITH dated AS (
    SELECT *, year(order_date)::INT AS order_year,
           order_date - lag(order_date) OVER (PARTITION BY shop_id, customer_id ORDER BY order_date) AS gap
    FROM ({CURRENT_ORDERS}) WHERE order_date IS NOT NULL
)
SELECT * REPLACE (coalesce(line_count, 0) AS line_count)
FROM (
    SELECT shop_id, order_year, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
           count(*) FILTER (order_status = 'cancelled') / count(*) AS cancelled_share,
           (median(gap) FILTER (customer_id IS NOT NULL))::DOUBLE AS median_gap_days
    FROM dated GROUP BY ALL
) LEFT JOIN (
    SELECT shop_id, order_year, count(*) AS line_count, 100 * count(promo_id) / count(*) AS promo_line_pct,
           100 * count(is_returned) / count(*) AS returned_line_pct
    FROM dated JOIN order_items USING (order_id)
    LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS is_returned FROM product_returns)
        USING (order_id, product_id)
    GROUP BY ALL
) USING (shop_id, order_year)
"""
