"""Review rating and volume features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators.columns import aggregate
from tillcast.operators.series import PER_SHOP, SeriesSpec, aggregate_daily
from tillcast.operators.signals import FeatureSource, fill_defaults, windows

LOW_RATING_THRESHOLD = 2

RATING_MEASURES = {
    "rating_count": "count(rating)",
    "avg_rating": "avg(rating)",
    "low_rating_share": f"count_if(rating <= {LOW_RATING_THRESHOLD}) / greatest(count(rating), 1)",
}


def _feature_expressions(series: SeriesSpec) -> dict[str, str]:
    week_window = series.previous_rows(7)
    return {
        "rev_avg_rating_lag1": series.lag("avg_rating"),
        "rev_count_lag1": series.lag("rating_count"),
        "rev_avg_rating_7d": f"avg(avg_rating) {week_window}",
        "rev_count_roll7": f"sum(rating_count) {week_window}",
        "rev_low_rating_rate7d": f"avg(low_rating_share) {week_window}",
    }


REVIEW_FEATURES = tuple(_feature_expressions(PER_SHOP))


def review_signal(reviews: DataFrame, series: SeriesSpec = PER_SHOP) -> FeatureSource:
    """Build lag-1 and 7-row rolling features for rating and volume, over days with reviews.

    Null average ratings are imputed with the series' overall mean, which includes future ratings. Other nulls are
    filled with 0. Use ``add_point_in_time_features`` for an average without look-ahead leakage.
    """
    rating_fills = {
        name: f"coalesce({name}, usual_rating)"
        for name in ("rev_avg_rating_lag1", "rev_avg_rating_7d")
    }
    return FeatureSource(
        aggregate_daily(reviews, series, "review_date", **RATING_MEASURES),
        windows(series, _feature_expressions(series)),
        fills={**fill_defaults(dict.fromkeys(REVIEW_FEATURES, 0)), **rating_fills},
        per_series=aggregate(reviews, series.keys, usual_rating="avg(rating)"),
    )
