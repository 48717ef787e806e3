"""DuckDB SQL queries for the ten business questions."""

ORDER_GAPS = """
SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap_days
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY gap_days IS NOT NULL
"""

MEDIAN_ORDER_GAP = f"SELECT count(*) AS gap_count, median(gap_days)::DOUBLE AS median_gap_days FROM ({ORDER_GAPS})"

TOP_MARGIN_SEGMENT = """
SELECT segment, avg((price - cogs) / price) AS avg_margin
FROM products
WHERE price <> 0 AND cogs IS NOT NULL
GROUP BY segment
ORDER BY avg_margin DESC, segment NULLS LAST
LIMIT 1
"""

TOP_RETURN_REASON = """
SELECT category, return_reason, count(*) AS return_count
FROM product_returns JOIN products USING (product_id)
GROUP BY ALL
ORDER BY return_count DESC, category NULLS LAST, return_reason NULLS LAST
LIMIT 1
"""

LOWEST_BOUNCE_SOURCE = """
SELECT traffic_source, avg(bounce_rate) AS avg_bounce_rate
FROM web_traffic
WHERE bounce_rate IS NOT NULL
GROUP BY ALL
ORDER BY avg_bounce_rate, traffic_source NULLS LAST
LIMIT 1
"""

PROMO_LINE_RATE = """
SELECT count(*) AS line_count, count(promo_id) AS promo_line_count,
       100 * count(promo_id) / nullif(count(*), 0) AS promo_line_pct
FROM order_items
"""

AGE_GROUP_ORDERS = """
SELECT age_group, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM shop_orders JOIN customers USING (customer_id)
WHERE age_group IS NOT NULL
GROUP BY ALL
"""

TOP_AGE_GROUP = f"""
SELECT age_group, order_count, customer_count, order_count / customer_count AS orders_per_customer
FROM ({AGE_GROUP_ORDERS})
ORDER BY orders_per_customer DESC, age_group
LIMIT 1
"""

REGION_REVENUE = """
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, region NULLS LAST))::INT AS rank_no, *
FROM (
    SELECT zip_regions.region, sum(2 * unit_price) AS revenue
    FROM shop_orders
    JOIN customers USING (customer_id, zip)
    JOIN zip_regions USING (zip)
    JOIN order_items USING (order_id)
    GROUP BY ALL
)
"""

CANCELLED_PAYMENT_METHODS = """
SELECT (row_number() OVER (ORDER BY order_count DESC, payment_method NULLS LAST))::INT AS rank_no, *
FROM (SELECT payment_method, count(*) AS order_count FROM shop_orders WHERE order_status = 'cancelled' GROUP BY ALL)
"""

RETURN_RATE_BY_SIZE = """
SELECT (row_number() OVER (ORDER BY return_rate DESC, product_size NULLS LAST))::INT AS rank_no, *
FROM (
    SELECT product_size, count(loaded_at) AS returned_rows, count(*) AS joined_rows,
           count(loaded_at) / count(*) AS return_rate
    FROM order_items JOIN products USING (product_id) LEFT JOIN product_returns USING (order_id, product_id)
    GROUP BY ALL
)
"""

TOP_INSTALLMENT_PLAN = """
SELECT installments, avg(payment_value) AS avg_payment_value
FROM shop_orders
WHERE installments IS NOT NULL AND payment_value IS NOT NULL
GROUP BY ALL
ORDER BY avg_payment_value DESC, installments
LIMIT 1
"""
