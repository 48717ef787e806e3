"""Revenue uplift and redemption metrics per promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.analytics.orders import get_latest_orders
from tillcast.analytics.questions import CHARGED_AMOUNT
from tillcast.analytics.sales import BASELINE_DAYS
from tillcast.functions.numbers import total
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.intervals import split_intervals_by_month
from tillcast.operators.joins import join_dimension


def uplift(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare a shop's mean revenue during each promotion with its baseline over the preceding 28 days.

    The range join is bucketed by month: each period is split into monthly intervals and equi-joined to one row of sales
    per shop and month. A promotion therefore matches only the months it overlaps, and the join shuffles monthly rather
    than daily rows.
    """
    valid_promos = project(
        promotions, ["promo_id", "shop_id", "start_date", "end_date"]
    ).filter("start_date <= end_date")
    periods = project(
        valid_promos,
        ["promo_id", "shop_id", "start_date"],
        first=f"date_sub(start_date, {BASELINE_DAYS})",
        last="end_date",
    )
    intervals = extend(
        split_intervals_by_month(periods, "first", "last", sales.select("sales_date")),
        month="trunc(first, 'MONTH')",
    )
    sales_by_month = aggregate(
        extend(sales, month="trunc(sales_date, 'MONTH')"),
        ["shop_id", "month"],
        days="collect_list(struct(sales_date, revenue))",
    )
    daily_sales = join_dimension(
        intervals, sales_by_month, ["shop_id", "month"], "inner"
    ).selectExpr("promo_id", "start_date", "first", "last", "inline(days)")
    promo_revenue = "IF(sales_date >= start_date, revenue, NULL)"
    baseline_revenue = "IF(sales_date < start_date, revenue, NULL)"
    revenue_stats = aggregate(
        daily_sales.filter("sales_date BETWEEN first AND last"),
        ["promo_id"],
        promo_days=f"count({promo_revenue})",
        promo_mean_revenue=f"avg({promo_revenue})",
        base_days=f"count({baseline_revenue})",
        base_mean_revenue=f"avg({baseline_revenue})",
    )
    return extend(
        project(valid_promos, ["promo_id", "shop_id"]).join(
            revenue_stats, "promo_id", "left"
        ),
        promo_days="coalesce(promo_days, 0)",
        base_days="coalesce(base_days, 0)",
        revenue_ratio="IF(base_mean_revenue > 0, promo_mean_revenue / base_mean_revenue, NULL)",
    )


def redemptions(
    promotions: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each promotion's line count, order count, revenue and invalid line count.

    A line is invalid if its order is unknown, belongs to another shop or falls outside the promotion period.
    """
    promo_lines = lines.filter("promo_id IS NOT NULL")
    by_order_promo = aggregate(
        promo_lines,
        ["order_id", "promo_id"],
        lines="count(*)",
        revenue=total(CHARGED_AMOUNT),
    )
    latest_orders = project(
        get_latest_orders(orders), ["order_id", "order_date"], order_shop="shop_id"
    )
    promo_terms = project(promotions, ["promo_id", "shop_id", "start_date", "end_date"])
    with_terms = join_dimension(
        by_order_promo, promo_terms, ["promo_id"], "inner", keys_from=promo_lines
    )
    is_valid = "order_shop = shop_id AND order_date BETWEEN start_date AND end_date"
    measures = {
        "line_count": "sum(lines)",
        "order_count": "count(*)",
        "line_revenue": "sum(revenue)",
        "invalid_line_count": f"sum(IF({is_valid}, 0, lines))",
    }
    by_promo = aggregate(
        join_dimension(with_terms, latest_orders, ["order_id"], keys_from=promo_lines),
        ["promo_id"],
        **measures,
    )
    all_promos = promotions.select("promo_id").join(by_promo, "promo_id", "left")
    return extend(all_promos, **{name: f"coalesce({name}, 0)" for name in measures})
