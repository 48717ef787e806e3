"""Delivery time, shipping fee and shipment count features, aggregated by ship date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.dates import days_elapsed
from tillcast.operators.series import PER_SHOP, SeriesSpec, aggregate_daily
from tillcast.operators.signals import FeatureSource, fill_defaults, windows

IS_DELIVERED = "ship_date IS NOT NULL AND delivery_date IS NOT NULL"
DELIVERY_DAYS = days_elapsed("ship_date", "delivery_date")

# Default for all delivery features until a series has its first non-null value.
DEFAULT_DELIVERY_DAYS = 3.0

_DELIVERY_FEATURES = (
    "ship_avg_delivery_days_lag1",
    "ship_avg_delivery_days_7d",
    "ship_delivery_std_7d",
)


def _feature_expressions(series: SeriesSpec) -> dict[str, str]:
    week_window = series.previous_rows(7)
    return {
        "ship_avg_delivery_days_lag1": series.lag("mean_days"),
        "ship_avg_delivery_days_7d": f"avg(mean_days) {week_window}",
        "ship_delivery_std_7d": f"avg(deviation) {week_window}",
        "ship_avg_fee_lag1": series.lag("mean_fee"),
        "ship_count_lag1": series.lag("parcels"),
    }


SHIPMENT_FEATURES = tuple(_feature_expressions(PER_SHOP))


def shipment_signal(
    shipments: DataFrame, series: SeriesSpec = PER_SHOP
) -> FeatureSource:
    """Build lag-1 and 7-row rolling shipment features, over days with shipments.

    Delivery times change slowly, so missing values are forward-filled. Null fees and counts are filled with 0.
    """
    daily_shipments = aggregate_daily(
        shipments,
        series,
        "ship_date",
        mean_days=f"avg({DELIVERY_DAYS})",
        deviation=f"coalesce(stddev_samp({DELIVERY_DAYS}), 0)",
        mean_fee="avg(shipping_fee)",
        parcels="count(order_id)",
    )
    forward_fills = {
        name: f"coalesce(last({name}, true) {series.so_far}, {DEFAULT_DELIVERY_DAYS})"
        for name in _DELIVERY_FEATURES
    }
    fills = {**fill_defaults(dict.fromkeys(SHIPMENT_FEATURES, 0)), **forward_fills}
    return FeatureSource(
        daily_shipments,
        windows(series, _feature_expressions(series)),
        fills,
        carries=True,
    )
