"""Order deduplication and filtering for reports, and gaps in days between a customer's orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.operators.columns import aggregate, extend, fan_out
from tillcast.operators.ranking import get_latest_per_key
from tillcast.operators.series import SeriesSpec

IS_CANCELLED_SQL = "order_status <=> 'cancelled'"

# Weighted median over the output of ``weighted_gaps``. Memory scales with the number of distinct gaps, not orders.
MEDIAN_GAP = "percentile(gap_days, 0.5, gaps)"


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the most recently loaded record of each, and add ``is_cancelled``."""
    return get_latest_per_key(
        extend(orders, is_cancelled=IS_CANCELLED_SQL), ["order_id"], "loaded_at"
    )


def get_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the deduplicated orders that have an order date and are not cancelled."""
    return get_latest_orders(orders).filter(
        "order_date IS NOT NULL AND NOT is_cancelled"
    )


def weighted_gaps(daily_orders: DataFrame, customer_keys: Sequence[str]) -> DataFrame:
    """Convert each customer's daily ``orders`` counts into rows of ``gap_days`` with their frequency in ``gaps``.

    Each day yields up to two rows. The first, flagged ``opens_day``, holds the gap since ``previous_date`` (null on
    the customer's first day). The second represents any additional orders that day, which have a gap of 0. Using daily
    grain bounds each window partition by the number of days, even for hot keys such as a walk-in account.
    """
    with_previous_date = extend(
        daily_orders,
        previous_date=SeriesSpec(tuple(customer_keys), "order_date").lag("order_date"),
    )
    first_order_exprs = {
        "opens_day": "true",
        "gap_days": "datediff(order_date, previous_date)",
        "gaps": "1L",
    }
    same_day_exprs = {"opens_day": "false", "gap_days": "0", "gaps": "orders - 1"}
    return fan_out(
        with_previous_date,
        with_previous_date.columns,
        [first_order_exprs, same_day_exprs],
    ).filter("gaps > 0")


def gap_histogram(orders: DataFrame) -> DataFrame:
    """Count the ``gaps`` between a customer's consecutive order rows by ``gap_days``, pooled over all customers."""
    customer_orders = orders.filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    daily_orders = aggregate(
        customer_orders, ["customer_id", "order_date"], orders="count(*)"
    )
    gaps = weighted_gaps(daily_orders, ["customer_id"]).filter("gap_days IS NOT NULL")
    return aggregate(gaps, ["gap_days"], gaps="sum(gaps)")
