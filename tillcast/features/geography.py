"""Customer region lookups and features for the regional concentration of daily reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.literals import is_in, literal
from tillcast.functions.numbers import indicator
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.operators.series import PER_SHOP, SeriesSpec, aggregate_daily
from tillcast.operators.signals import FeatureSource, fill_defaults, windows

UNKNOWN = "Unknown"

# Region name variants for the two largest cities. They are matched exactly.
TOP_CITIES = ("Ho Chi Minh City", "Hanoi", "HCM", "Hà Nội", "TP.HCM")

# The top cities are flagged as dominant when their share of a day's reviews exceeds this threshold.
DOMINANT_SHARE = 0.6

# Feature names and their neutral defaults for days without reviews.
_DEFAULTS = {
    "geo_hhi_lag1": 0.5,
    "geo_top_region_share_lag1": 0.5,
    "geo_n_active_regions_lag1": 0,
    "geo_top_city_share_lag1": 0.5,
    "geo_is_top_city_dominant_lag1": 0,
    "geo_hhi_7d": 0.5,
}

GEOGRAPHY_FEATURES = tuple(_DEFAULTS)


def coalesce_unknown(column: str) -> str:
    return f"coalesce({column}, {literal(UNKNOWN)})"


def add_zip_region(
    df: DataFrame, zip_regions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``region`` by joining on ``zip``. The lookup is deduplicated to the lowest ``entry_no`` per zip."""
    lookup_df = aggregate(zip_regions, ["zip"], region="min_by(region, entry_no)")
    return extend(
        join_dimension(df, lookup_df, ["zip"], keys_from=keys_from),
        region=coalesce_unknown("region"),
    )


def customer_regions(customers: DataFrame, zip_regions: DataFrame) -> DataFrame:
    """Return the ``region`` of every ``customer_id``."""
    return add_zip_region(project(customers, ["customer_id", "zip"]), zip_regions).drop(
        "zip"
    )


def add_customer_region(
    df: DataFrame, regions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``region`` by joining the output of ``customer_regions`` on ``customer_id``."""
    return extend(
        join_dimension(df, regions, ["customer_id"], keys_from=keys_from),
        region=coalesce_unknown("region"),
    )


def reviews_by_region(
    reviews: DataFrame, regions: DataFrame, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Compute ``review_count`` per series, day and region, including reviews without a rating."""
    region_series = SeriesSpec((*series.keys, "region"), series.date)
    # Filter before the join: predicates cannot be pushed down to the scan through a salted join.
    with_region_df = add_customer_region(
        reviews.filter("review_date IS NOT NULL"), regions
    )
    counts_df = aggregate_daily(
        with_region_df, region_series, "review_date", review_count="count(*)"
    )
    return project(counts_df, [*series.grain, "region", "review_count"])


def add_region_share(counts_df: DataFrame, series: SeriesSpec = PER_SHOP) -> DataFrame:
    """Add each region's ``share`` of the day's reviews to the output of ``reviews_by_region``."""
    return extend(
        counts_df,
        share=f"review_count / sum(review_count) OVER (PARTITION BY {', '.join(series.grain)})",
    )


def daily_concentration(
    counts_df: DataFrame,
    series: SeriesSpec = PER_SHOP,
    top_cities: Sequence[str] = TOP_CITIES,
) -> DataFrame:
    """Aggregate the output of ``reviews_by_region`` to daily concentration metrics.

    ``geo_hhi`` is the Herfindahl-Hirschman index: the sum of the squared region shares.
    """
    total_reviews = "sum(review_count)"
    city_share = (
        f"sum(IF({is_in('region', top_cities)}, review_count, 0)) / {total_reviews}"
    )
    return aggregate(
        counts_df,
        series.grain,
        geo_hhi=f"sum(pow(review_count, 2)) / pow({total_reviews}, 2)",
        geo_top_region_share=f"max(review_count) / {total_reviews}",
        geo_n_active_regions="count(*)",
        geo_top_city_share=city_share,
        geo_is_top_city_dominant=indicator(f"{city_share} > {literal(DOMINANT_SHARE)}"),
    )


def geography_signal(
    reviews: DataFrame,
    regions: DataFrame,
    series: SeriesSpec = PER_SHOP,
    top_cities: Sequence[str] = TOP_CITIES,
) -> FeatureSource:
    """Build features for the previous review day's concentration and the mean ``geo_hhi`` of the previous seven."""
    daily_df = daily_concentration(
        reviews_by_region(reviews, regions, series), series, top_cities
    )
    features = {
        f"{name}_lag1": series.lag(name)
        for name in daily_df.columns
        if name not in series.grain
    }
    features["geo_hhi_7d"] = f"avg(geo_hhi) {series.previous_rows(7)}"
    return FeatureSource(daily_df, windows(series, features), fill_defaults(_DEFAULTS))
