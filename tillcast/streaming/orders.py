"""Live tables over the order and shipment feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators.columns import aggregate, extend, project
from tillcast.streaming.live_table import Ledger, LiveTable

MAX_DAYS_TO_SHIP = 30

_PERIOD_DAYS = 128


def _aggregate_updated_groups(
    rows: DataFrame, key: str, /, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` by ``key``, keeping only groups that contain a new row."""
    return (
        aggregate(rows, [key], **measures, is_new="bool_or(is_new)")
        .filter("is_new")
        .drop("is_new")
    )


def build_latest_orders(orders: DataFrame) -> LiveTable:
    """Track each order's latest version by load time, and its version count. Older versions never replace newer ones."""
    latest_exprs = {
        name: f"max_by({name}, loaded_at)"
        for name in orders.columns
        if name != "order_id"
    }

    def compute_updates(versions_df: DataFrame) -> DataFrame:
        return _aggregate_updated_groups(
            versions_df, "order_id", **latest_exprs, version_count="count(*)"
        )

    return LiveTable(
        orders,
        ("order_id",),
        Ledger(("order_id", "loaded_at"), "order_id", compute_updates),
    )


def build_shipped_orders(
    orders: DataFrame, shipments: DataFrame, max_days: int = MAX_DAYS_TO_SHIP
) -> LiveTable:
    """Join orders to their ship dates within ``max_days`` of the order date, regardless of arrival order.

    Both sides are deduplicated to distinct dates per order before the join, so duplicates neither grow the ledger nor
    fan out the matches. The join key includes a ship date bucket, so an order ID that appears on many dates is not
    compared across all of them.
    """

    def date_bucket_sql(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {_PERIOD_DAYS})"

    def find_new_matches(events_df: DataFrame) -> DataFrame:
        buckets_expr = f"explode(sequence({date_bucket_sql('day')}, {date_bucket_sql(f'day + {max_days}')}))"
        placed_df = project(
            events_df.filter("is_order"),
            ["order_id"],
            order_date="day",
            is_new_order="is_new",
            period=buckets_expr,
        )
        shipped_df = project(
            events_df.filter("NOT is_order"),
            ["order_id", "is_new"],
            ship_date="day",
            period=date_bucket_sql("day"),
        )
        joined_df = placed_df.join(
            shipped_df.hint("merge"), ["order_id", "period"]
        ).filter("is_new_order OR is_new")
        lead_times_df = project(
            joined_df,
            ["order_id", "order_date", "ship_date"],
            days_to_ship="datediff(ship_date, order_date)",
        )
        return lead_times_df.filter(f"days_to_ship BETWEEN 0 AND {max_days}")

    order_events_df = project(orders, ["order_id"], day="order_date", is_order="true")
    all_events_df = order_events_df.union(
        project(shipments, ["order_id"], day="ship_date", is_order="false")
    ).dropna()
    return LiveTable(
        all_events_df,
        ledger=Ledger(tuple(all_events_df.columns), "order_id", find_new_matches),
    )


def build_reorder_gaps(orders: DataFrame) -> LiveTable:
    """Track each customer's order count, last order date, and median and maximum gap between orders.

    Per-customer state is a count and the set of order dates, so it is bounded by the number of calendar days. Each
    additional order on the same date is a gap of 0; these gaps are counted rather than stored, and sort first.
    """
    valid_orders_df = project(
        orders, ["customer_id", "order_id", "order_date"]
    ).dropna()
    return LiveTable(
        valid_orders_df,
        ("customer_id",),
        Ledger(
            tuple(valid_orders_df.columns), "customer_id", _compute_updated_reorder_gaps
        ),
    )


def _compute_updated_reorder_gaps(orders: DataFrame) -> DataFrame:
    order_dates_expr = "sort_array(collect_set(order_date))"
    customers_df = _aggregate_updated_groups(
        orders, "customer_id", order_count="count(*)", days=order_dates_expr
    )
    gaps_df = extend(
        customers_df,
        gaps="sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))",
        zeros="order_count - size(days)",
    )

    def gap_at(index: str) -> str:
        return f"IF({index} < zeros, 0, gaps[int({index} - zeros)])"

    middle_gaps_sum = (
        f"{gap_at('(order_count - 2) DIV 2')} + {gap_at('(order_count - 1) DIV 2')}"
    )
    return project(
        gaps_df,
        ["customer_id", "order_count"],
        last_order_date="array_max(days)",
        median_gap_days=f"IF(order_count > 1, ({middle_gaps_sum}) / 2, NULL)",
        max_gap_days="IF(order_count > 1, coalesce(array_max(gaps), 0), NULL)",
    )
