"""Demand and returns per product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.analytics.orders import get_valid_orders
from tillcast.operators.columns import aggregate, project
from tillcast.operators.joins import join_dimension
from tillcast.operators.series import SeriesSpec
from tillcast.operators.smoothing import EwmSpec, add_lagged_ewm

PER_PRODUCT = SeriesSpec(("product_id",), "order_date")


def daily_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the ``units`` ordered per product and day across all shops, excluding cancelled orders."""
    valid_lines = lines.filter("product_id IS NOT NULL AND quantity IS NOT NULL")
    dated_lines = join_dimension(
        valid_lines,
        project(get_valid_orders(orders), ["order_id", "order_date"]),
        ["order_id"],
        "inner",
    )
    return aggregate(dated_lines, PER_PRODUCT.grain, units="sum(quantity)")


def add_demand_features(demand: DataFrame) -> DataFrame:
    """Add lagged units, days since the previous sale, and rolling and exponentially weighted means of prior sales."""
    with_ewm = add_lagged_ewm(
        PER_PRODUCT.spread(demand), PER_PRODUCT, {"units_ewm7": EwmSpec("units", 7)}
    )
    return project(
        with_ewm,
        demand.columns,
        units_lag1=PER_PRODUCT.lag("units"),
        days_since_sale=f"datediff(order_date, {PER_PRODUCT.lag('order_date')})",
        units_roll_mean_7=f"avg(units) {PER_PRODUCT.previous_rows(7)}",
        units_ewm7="units_ewm7",
    )


def return_rates(
    products: DataFrame, lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each product's units sold and returned, refund total, return rate and most frequent return reason.

    Sales and returns are aggregated separately before the join, so fan-out cannot inflate the totals.
    """
    sales_totals = aggregate(lines, ["product_id"], sold="sum(quantity)")
    by_reason = aggregate(
        returns,
        ["product_id", "return_reason"],
        rows="count(*)",
        returned="sum(return_quantity)",
        refund="sum(refund_amount)",
    )
    return_totals = aggregate(
        by_reason,
        ["product_id"],
        returned="sum(returned)",
        refund="sum(refund)",
        leader="min(IF(return_reason IS NULL, NULL, struct(-rows, return_reason)))",
    )
    return project(
        products.select("product_id")
        .join(sales_totals, "product_id", "left")
        .join(return_totals, "product_id", "left"),
        ["product_id"],
        units_sold="coalesce(sold, 0)",
        units_returned="coalesce(returned, 0)",
        refund_total="coalesce(refund, 0)",
        unit_return_rate="try_divide(coalesce(returned, 0), sold)",
        top_reason="leader.return_reason",
    )
