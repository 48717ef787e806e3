"""Inventory features from stock snapshots, which are taken about once a month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.dates import explode_date_range
from tillcast.functions.numbers import total
from tillcast.operators.columns import aggregate, extend
from tillcast.operators.ranking import get_latest_per_key
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.operators.signals import FeatureSource

_SNAPSHOT_MEASURES = {
    "inv_stock_on_hand": total("stock_on_hand"),
    "inv_units_received": total("units_received"),
    "inv_units_sold": total("units_sold"),
    "inv_fill_rate": "avg(fill_rate)",
    "inv_days_of_supply": "avg(days_of_supply)",
    "inv_sell_through": "avg(sell_through_rate)",
    "inv_n_stockout": total("stockout_flag"),
    "inv_n_overstock": total("overstock_flag"),
    "inv_n_reorder": total("reorder_flag"),
    "inv_stockout_days": total("stockout_days"),
}

INVENTORY_FEATURES = tuple(_SNAPSHOT_MEASURES)


def aggregate_snapshots(
    inventory: DataFrame, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Aggregate product-level inventory to one row per series and ``snapshot_date``."""
    valid_df = inventory.filter("snapshot_date IS NOT NULL")
    return aggregate(valid_df, [*series.keys, "snapshot_date"], **_SNAPSHOT_MEASURES)


def inventory_signal(
    inventory: DataFrame, series: SeriesSpec = PER_SHOP
) -> FeatureSource:
    """Build daily features from the previous calendar month's latest snapshot, or nulls if that month has none."""

    def explode_to_next_month(snapshots_df: DataFrame) -> DataFrame:
        with_month_df = extend(
            snapshots_df, month="add_months(trunc(snapshot_date, 'MONTH'), 1)"
        )
        latest_df = get_latest_per_key(
            with_month_df, [*series.keys, "month"], "snapshot_date"
        )
        return extend(
            latest_df, **{series.date: explode_date_range("month", "last_day(month)")}
        ).drop("month")

    return FeatureSource(aggregate_snapshots(inventory, series), explode_to_next_month)
