"""Exogenous features over calendar-day windows, and point-in-time features that use only data available on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.features.shipments import DELIVERY_DAYS, IS_DELIVERED
from tillcast.functions.numbers import indicator
from tillcast.operators.columns import extend, project, stack
from tillcast.operators.series import (
    PER_SHOP,
    SeriesSpec,
    attach_calendar_windows,
    aggregate_daily,
)

DELIVERY_WINDOW_DAYS = 30


def _daily_sums(event_dfs: list[DataFrame], series: SeriesSpec) -> DataFrame:
    """Union the event DataFrames and sum their measures per series and ``day`` in a single shuffle."""
    unioned_df = stack(event_dfs)
    measure_cols = [
        name for name in unioned_df.columns if name not in (*series.keys, "day")
    ]
    return aggregate_daily(
        unioned_df, series, "day", **{name: f"sum({name})" for name in measure_cols}
    )


def add_calendar_window_features(
    df: DataFrame,
    traffic: DataFrame,
    reviews: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    series: SeriesSpec = PER_SHOP,
) -> DataFrame:
    """Add aggregates over the previous 7 or 30 calendar days, including for days with no events of their own."""
    event_dfs = [
        project(traffic, series.keys, day="traffic_date", _sessions="sessions"),
        project(
            reviews,
            series.keys,
            day="review_date",
            _stars="rating",
            _ratings=indicator("rating IS NOT NULL"),
        ),
        project(shipments, series.keys, day="ship_date", _parcels="1"),
        project(
            returns,
            series.keys,
            day="return_date",
            _returns="1",
            _refund="refund_amount",
        ),
    ]
    window_7d = series.previous_days(7)
    window_30d = series.previous_days(30)
    features = {
        "sessions_7d": f"coalesce(sum(_sessions) {window_7d}, 0)",
        "rating_count_7d": f"coalesce(sum(_ratings) {window_7d}, 0)",
        "avg_rating_7d": f"try_divide(sum(_stars) {window_7d}, sum(_ratings) {window_7d})",
        "shipment_count_7d": f"coalesce(sum(_parcels) {window_7d}, 0)",
        "return_count_30d": f"coalesce(sum(_returns) {window_30d}, 0)",
        "refund_30d": f"coalesce(sum(_refund) {window_30d}, 0)",
    }
    return attach_calendar_windows(df, _daily_sums(event_dfs, series), series, features)


def add_point_in_time_features(
    df: DataFrame,
    reviews: DataFrame,
    shipments: DataFrame,
    series: SeriesSpec = PER_SHOP,
) -> DataFrame:
    """Add the cumulative mean rating and the 30-day mean delivery time, using only records loaded by each day.

    A record takes effect on its load date or the day after its event date, whichever is later. Each delivery also
    emits a negated row on the day it leaves the window, so a running sum gives the sliding-window total.
    """
    load_date = "CAST(loaded_at AS DATE)"
    ratings_df = project(
        reviews.filter("rating IS NOT NULL AND review_date IS NOT NULL"),
        series.keys,
        day=f"greatest({load_date}, date_add(review_date, 1))",
        _stars="rating",
        _ratings="1",
    )
    delivery_intervals_df = extend(
        shipments.filter(IS_DELIVERED),
        enters=f"greatest({load_date}, date_add(delivery_date, 1))",
        leaves=f"date_add(delivery_date, {DELIVERY_WINDOW_DAYS + 1})",
    ).filter("enters < leaves")
    delivery_deltas_df = project(
        extend(delivery_intervals_df, sign="explode(array(1, -1))"),
        series.keys,
        day="IF(sign = 1, enters, leaves)",
        _deliveries="sign",
        _delivery_days=f"sign * {DELIVERY_DAYS}",
    )
    running_window = series.to_date
    features = {
        "known_rating_count": f"coalesce(sum(_ratings) {running_window}, 0)",
        "known_avg_rating": f"try_divide(sum(_stars) {running_window}, sum(_ratings) {running_window})",
        "known_delivery_count_30d": f"coalesce(sum(_deliveries) {running_window}, 0)",
        "known_delivery_days_30d": f"try_divide(sum(_delivery_days) {running_window}, sum(_deliveries) {running_window})",
    }
    return attach_calendar_windows(
        df, _daily_sums([ratings_df, delivery_deltas_df], series), series, features
    )
