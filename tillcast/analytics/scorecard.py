"""Combined order, promotion and return metrics per shop and year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.analytics.orders import MEDIAN_GAP, get_latest_orders, weighted_gaps
from tillcast.functions.numbers import indicator, total
from tillcast.operators.columns import aggregate, extend
from tillcast.operators.joins import join_dimension

_LINE_COUNTS = {
    "lines": "count(*)",
    "promo_lines": "count(promo_id)",
    "returned_lines": "count(is_returned)",
}


def _lines_per_order(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Count all, promoted and returned lines per order. Returns are matched to lines on order and product."""
    join_keys = ["order_id", "product_id"]
    returned_df = aggregate(returns, join_keys, is_returned="true")
    return aggregate(
        join_dimension(lines, returned_df, join_keys), ["order_id"], **_LINE_COUNTS
    )


def yearly_scorecard(
    orders: DataFrame, lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute order, buyer, cancellation, reorder gap, promotion and return metrics per shop and year.

    Orders are deduplicated to their latest loaded version. A gap is attributed to the year of the later order.
    """
    latest_orders_df = get_latest_orders(orders).filter("order_date IS NOT NULL")
    daily_orders_df = aggregate(
        latest_orders_df.join(_lines_per_order(lines, returns), "order_id", "left"),
        ["shop_id", "customer_id", "order_date"],
        orders="count(*)",
        cancelled="count_if(is_cancelled)",
        **{name: total(name) for name in _LINE_COUNTS},
    )
    gaps_df = extend(
        weighted_gaps(daily_orders_df, ["shop_id", "customer_id"]),
        order_year="year(order_date)",
        gap_days="IF(customer_id IS NULL, NULL, gap_days)",
        # Flag each customer's first order date of the year to count distinct buyers without another shuffle.
        buyers=indicator(
            "customer_id IS NOT NULL AND NOT year(previous_date) <=> year(order_date)"
        ),
    )

    def sum_once_per_day(column: str) -> str:
        return f"sum(IF(opens_day, {column}, 0))"

    return aggregate(
        gaps_df,
        ["shop_id", "order_year"],
        order_count=sum_once_per_day("orders"),
        buyer_count=sum_once_per_day("buyers"),
        cancelled_share=f"{sum_once_per_day('cancelled')} / {sum_once_per_day('orders')}",
        median_gap_days=MEDIAN_GAP,
        line_count=sum_once_per_day("lines"),
        promo_line_pct=f"try_divide(100 * {sum_once_per_day('promo_lines')}, {sum_once_per_day('lines')})",
        returned_line_pct=f"try_divide(100 * {sum_once_per_day('returned_lines')}, {sum_once_per_day('lines')})",
    )
