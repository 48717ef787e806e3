"""Distinct counts, quantiles and top products computed in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.analytics.orders import gap_histogram
from tillcast.analytics.questions import add_age_group
from tillcast.features.shipments import DELIVERY_DAYS, IS_DELIVERED
from tillcast.functions.literals import literal_array
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.series import (
    PER_SHOP,
    SeriesSpec,
    attach_calendar_windows,
    aggregate_daily,
)
from tillcast.operators.sketches import (
    distinct_estimate,
    distinct_sketch_sql,
    find_heavy_hitters,
    merge_sketches_sql,
)

GAP_PERCENTILES = (25, 50, 75, 90, 99)
DELIVERY_PERCENTILES = (50, 90, 99)

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def order_gap_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = GAP_PERCENTILES
) -> DataFrame:
    """Compute percentiles of the days between a customer's orders, as the smallest gap covering ``pct`` percent of gaps.

    Gaps are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    gap_series = SeriesSpec((), "gap_days")
    cumulative = extend(
        gap_histogram(orders),
        covered=f"sum(gaps) {gap_series.so_far}",
        n=f"sum(gaps) {gap_series.whole}",
    )
    candidates = extend(cumulative, pct=f"explode({literal_array(percentiles)})")
    qualifying_gaps = candidates.filter("100 * covered >= pct * n")
    return aggregate(
        qualifying_gaps, ["pct"], gap_count="max(n)", gap_days="min(gap_days)"
    )


def age_group_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct orders, buyers and orders per buyer for every age group. Only sketches are shuffled."""
    by_age_group = aggregate(
        add_age_group(orders, customers),
        ["age_group"],
        row_count="count(*)",
        order_estimate=distinct_estimate(distinct_sketch_sql("order_id")),
        customer_estimate=distinct_estimate(distinct_sketch_sql("customer_id")),
    )
    return extend(
        by_age_group, orders_per_customer="order_estimate / customer_estimate"
    )


def add_rolling_buyers(
    days: DataFrame, orders: DataFrame, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Add the order row count and approximate distinct buyer count for the 30 days before each day.

    Orders are pre-aggregated to one sketch per day, so each window merges at most 30 sketches.
    """
    daily_orders = aggregate_daily(
        orders.filter("customer_id IS NOT NULL"),
        series,
        "order_date",
        _orders="count(*)",
        _buyers=distinct_sketch_sql("customer_id"),
    )
    window_30d = series.previous_days(30)
    features = {
        "order_rows_30d": f"coalesce(sum(_orders) {window_30d}, 0)",
        "buyers_30d": distinct_estimate(
            f"{merge_sketches_sql('_buyers')} {window_30d}"
        ),
    }
    return attach_calendar_windows(days, daily_orders, series, features)


def delivery_quantiles(
    shipments: DataFrame, percentiles: Sequence[int] = DELIVERY_PERCENTILES
) -> DataFrame:
    """Estimate the median and tail delivery times per shop and shipping year."""
    delivered = extend(shipments.filter(IS_DELIVERED), ship_year="year(ship_date)")
    fractions = ", ".join(f"{pct} / 100" for pct in percentiles)
    by_shop_year = aggregate(
        delivered,
        ["shop_id", "ship_year"],
        parcel_count="count(*)",
        quantiles=f"percentile_approx({DELIVERY_DAYS}, array({fractions}), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = {
        f"p{pct}_days": f"quantiles[{index}]" for index, pct in enumerate(percentiles)
    }
    return extend(by_shop_year, **quantile_exprs).drop("quantiles")


def top_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product on at least ``min_share`` of the order lines, and none below half that threshold."""
    heavy_hitters = find_heavy_hitters(lines, "product_id", min_share)
    return project(
        heavy_hitters, product_id="item", line_estimate="estimate", total_lines="total"
    )
