"""Web traffic features, in total and per traffic source."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal, quoted
from tillcast.functions.numbers import total
from tillcast.operators.series import PER_SHOP, SeriesSpec, aggregate_daily
from tillcast.operators.signals import FeatureSource, windows

# Sources that are pivoted into their own columns. Unlisted and null sources count only toward the totals.
TRAFFIC_SOURCES = (
    "direct",
    "email",
    "organic search",
    "paid search",
    "referral",
    "social",
)

# Limits the table width, since each source adds two columns.
MAX_SOURCES = 500

TRAFFIC_TOTALS = {
    "wt_sessions": total("sessions"),
    "wt_unique_visitors": total("unique_visitors"),
    "wt_page_views": total("page_views"),
    "wt_bounce_rate": "avg(bounce_rate)",
    "wt_session_duration": "avg(avg_session_duration_sec)",
}


def source_column_name(source: str) -> str:
    return "wt_src_" + source.replace(" ", "_")


def source_columns(sources: Sequence[str]) -> dict[str, str]:
    """Map each source to a unique column name. On a case-insensitive collision, the later name gets a numeric suffix."""
    columns, used_names = {}, set()
    for source in sources:
        candidates = chain(
            [source_column_name(source)],
            (f"{source_column_name(source)}_{suffix}" for suffix in count(2)),
        )
        columns[source] = next(
            name
            for name in candidates
            if used_names.isdisjoint({name.lower(), f"{name.lower()}_roll7"})
        )
        used_names |= {columns[source].lower(), f"{columns[source].lower()}_roll7"}
    return columns


def _daily_aggregates(sources: Sequence[str]) -> dict[str, str]:
    """Return the daily aggregate expressions. A source's session count is null on days when it has no rows."""
    return TRAFFIC_TOTALS | {
        column: f"sum(IF(traffic_source = {literal(source)}, nvl(sessions, 0), NULL))"
        for source, column in source_columns(sources).items()
    }


def _feature_expressions(series: SeriesSpec, sources: Sequence[str]) -> dict[str, str]:
    measures = _daily_aggregates(sources)
    return {
        **{name: f"CAST({series.lag(quoted(name))} AS DOUBLE)" for name in measures},
        **{
            f"{name}_roll7": f"avg({quoted(name)}) {series.previous_rows(7)}"
            for name in measures
        },
    }


def traffic_feature_names(sources: Sequence[str]) -> tuple[str, ...]:
    return tuple(_feature_expressions(PER_SHOP, sources))


def find_sources(traffic: DataFrame) -> tuple[str, ...]:
    """Discover the distinct traffic sources in the data, sorted. Rows with a null date or source are ignored."""
    valid_traffic = traffic.dropna(subset=["traffic_date", "traffic_source"])
    source_rows = (
        valid_traffic.select("traffic_source").distinct().take(MAX_SOURCES + 1)
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} traffic sources: name the ones that should get a column"
        )
    return tuple(sorted(source for (source,) in source_rows))


def daily_traffic(
    traffic: DataFrame,
    series: SeriesSpec = PER_SHOP,
    sources: Sequence[str] = TRAFFIC_SOURCES,
) -> DataFrame:
    """Aggregate traffic to one row per series and day, with a sessions column for each source."""
    return aggregate_daily(
        traffic, series, "traffic_date", **_daily_aggregates(sources)
    )


def traffic_signal(
    traffic: DataFrame,
    series: SeriesSpec = PER_SHOP,
    sources: Sequence[str] = TRAFFIC_SOURCES,
) -> FeatureSource:
    """Build the lag-1 value and 7-row rolling mean of each daily measure, over days with traffic.

    The lagged column keeps the measure's name. All features are null on days with no traffic.
    """
    return FeatureSource(
        daily_traffic(traffic, series, sources),
        windows(series, _feature_expressions(series, sources)),
    )
