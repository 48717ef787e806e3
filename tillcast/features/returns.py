"""Return count and refund features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.numbers import total
from tillcast.operators.series import PER_SHOP, SeriesSpec, aggregate_daily
from tillcast.operators.signals import FeatureSource, fill_defaults, windows

# Size of the longest rolling window, counted in days with returns rather than calendar days.
RETURN_LOOKBACK_DAYS = 30


def return_columns(series: SeriesSpec) -> dict[str, str]:
    """Map each feature name to its window expression over the output of ``daily_returns``."""
    week_window = series.previous_rows(7)
    month_window = series.previous_rows(RETURN_LOOKBACK_DAYS)
    return {
        "ret_count_lag1": series.lag("return_count"),
        "ret_refund_lag1": series.lag("refund"),
        "ret_count_roll7": f"sum(return_count) {week_window}",
        "ret_count_roll30": f"sum(return_count) {month_window}",
        "ret_refund_roll30": f"sum(refund) {month_window}",
    }


RETURN_FEATURES = tuple(return_columns(PER_SHOP))


def daily_returns(returns: DataFrame, series: SeriesSpec = PER_SHOP) -> DataFrame:
    """Aggregate returns by series and day. Rows with a null ``return_id`` add to the refund but not the count."""
    measures = {"return_count": "count(return_id)", "refund": total("refund_amount")}
    return aggregate_daily(returns, series, "return_date", **measures)


def return_signal(
    daily_returns_df: DataFrame, series: SeriesSpec = PER_SHOP
) -> FeatureSource:
    """Build lag-1 features and 7- and 30-row rolling sums from ``daily_returns``. All are 0 on days with no returns."""
    return FeatureSource(
        daily_returns_df,
        windows(series, return_columns(series)),
        fill_defaults(dict.fromkeys(RETURN_FEATURES, 0)),
    )
