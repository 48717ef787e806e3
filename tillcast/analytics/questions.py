"""Queries for ten recurring business questions about customers, products, traffic and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.analytics.orders import IS_CANCELLED_SQL, MEDIAN_GAP, gap_histogram
from tillcast.functions.numbers import total
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.operators.ranking import select_top_group, rank_groups

# Revenue expressions for an order line. The regional ranking has historically used twice the unit price, regardless of
# quantity; use ``CHARGED_AMOUNT`` to rank by what customers actually paid.
DOUBLED_UNIT_PRICE = "2 * unit_price"
CHARGED_AMOUNT = "quantity * unit_price"


def median_order_gap(orders: DataFrame) -> DataFrame:
    """Return the count and exact median of the gaps in days between consecutive orders, pooled over all customers."""
    return aggregate(
        gap_histogram(orders), gap_count=total("gaps"), median_gap_days=MEDIAN_GAP
    )


def top_margin_segment(products: DataFrame) -> DataFrame:
    """Return the product segment with the highest unweighted mean margin, ``(price - cogs) / price``."""
    valid_products = products.filter("price != 0 AND cogs IS NOT NULL")
    return select_top_group(
        aggregate(
            valid_products, ["segment"], avg_margin="avg((price - cogs) / price)"
        ),
        "avg_margin",
        ["segment"],
    )


def top_return_reason(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most frequent combination of product category and return reason."""
    group_cols = ["category", "return_reason"]
    with_category = join_dimension(
        returns, project(products, ["product_id", "category"]), ["product_id"], "inner"
    )
    return select_top_group(
        aggregate(with_category, group_cols, return_count="count(*)"),
        "return_count",
        group_cols,
    )


def lowest_bounce_source(traffic: DataFrame) -> DataFrame:
    """Return the traffic source with the lowest unweighted mean bounce rate."""
    rates = aggregate(
        traffic.filter("bounce_rate IS NOT NULL"),
        ["traffic_source"],
        avg_bounce_rate="avg(bounce_rate)",
    )
    return select_top_group(rates, "avg_bounce_rate", ["traffic_source"], lowest=True)


def promo_line_rate(lines: DataFrame) -> DataFrame:
    """Compute the percentage of order lines with a promotion."""
    return aggregate(
        lines,
        line_count="count(*)",
        promo_line_count="count(promo_id)",
        promo_line_pct="try_divide(100 * count(promo_id), count(*))",
    )


def add_age_group(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the customer's ``age_group`` onto orders, dropping rows where it is unknown."""
    customer_age_groups = project(customers, ["customer_id", "age_group"]).filter(
        "age_group IS NOT NULL"
    )
    return join_dimension(orders, customer_age_groups, ["customer_id"], "inner")


def top_age_group(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the age group with the most distinct orders per customer, counting only customers with orders."""
    by_age_group = aggregate(
        add_age_group(orders, customers),
        ["age_group"],
        order_count="count(DISTINCT order_id)",
        customer_count="count(DISTINCT customer_id)",
    )
    rates = extend(by_age_group, orders_per_customer="order_count / customer_count")
    return select_top_group(rates, "orders_per_customer", ["age_group"])


def region_revenue(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    zip_regions: DataFrame,
    line_revenue_expr: str = DOUBLED_UNIT_PRICE,
) -> DataFrame:
    """Rank regions by revenue from orders shipped to the customer's home zip.

    Duplicate orders, lines and zip entries all count. They are pre-aggregated into totals and multipliers to avoid
    row explosion in the joins.
    """
    order_totals = aggregate(lines, ["order_id"], revenue=f"sum({line_revenue_expr})")
    orders_with_address = orders.filter("customer_id IS NOT NULL AND zip IS NOT NULL")
    with_revenue = join_dimension(
        orders_with_address, order_totals, ["order_id"], "inner"
    )
    by_address = aggregate(with_revenue, ["customer_id", "zip"], revenue="sum(revenue)")
    by_zip = aggregate(
        by_address.join(customers, ["customer_id", "zip"], "semi"),
        ["zip"],
        revenue="sum(revenue)",
    )
    zip_region_counts = aggregate(zip_regions, ["zip", "region"], entries="count(*)")
    by_region = aggregate(
        by_zip.join(zip_region_counts, "zip"),
        ["region"],
        revenue="sum(revenue * entries)",
    )
    return rank_groups(by_region, "revenue", ["region"])


def cancelled_payment_methods(orders: DataFrame) -> DataFrame:
    """Rank payment methods by their number of cancelled order rows."""
    counts = aggregate(
        orders.filter(IS_CANCELLED_SQL), ["payment_method"], order_count="count(*)"
    )
    return rank_groups(counts, "order_count", ["payment_method"])


def return_rate_by_size(
    products: DataFrame, lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Rank product sizes by the share of matched rows in a left join of order lines to returns.

    A line counts once per return with the same order and product, or once if it has none. Counts come from
    pre-aggregated returns, so the many-to-many join is never materialized.
    """
    join_keys = ["order_id", "product_id"]
    with_return_counts = join_dimension(
        lines, aggregate(returns, join_keys, matches="count(*)"), join_keys
    )
    by_product = aggregate(
        with_return_counts,
        ["product_id"],
        returned=total("matches"),
        joined="sum(coalesce(matches, 1))",
    )
    by_size = aggregate(
        by_product.join(products, "product_id"),
        ["product_size"],
        returned_rows="sum(returned)",
        joined_rows="sum(joined)",
        return_rate="sum(returned) / sum(joined)",
    )
    return rank_groups(by_size, "return_rate", ["product_size"])


def top_installment_plan(payments: DataFrame) -> DataFrame:
    """Return the installment count with the highest mean payment value."""
    valid_payments = payments.filter(
        "installments IS NOT NULL AND payment_value IS NOT NULL"
    )
    by_installments = aggregate(
        valid_payments, ["installments"], avg_payment_value="avg(payment_value)"
    )
    return select_top_group(by_installments, "avg_payment_value", ["installments"])
