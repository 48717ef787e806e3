"""Enrich a daily series with features from any number of other daily series."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal, struct_of
from tillcast.operators.columns import Expressions, aggregate, extend, project, stack
from tillcast.operators.series import SeriesSpec, join_series_values
from tillcast.operators.sizes import count_input_splits, get_shuffle_partitions

# Sorting this much stored sales data (about 280,000 rows) takes a few hundred MB once all features are attached.
_MERGED_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class FeatureSource:
    """A source of daily features.

    ``daily`` has one row per series and day for which the source has data, and ``derive`` computes features from those
    rows. A lag therefore refers to the previous day *with a row*, and days without one get nulls. The ``fills``
    expressions then replace feature columns on every day; they may reference the columns of ``per_series``, which has
    one row per series. Set ``carries`` if the fills also read earlier days, as in a forward fill.
    """

    daily: DataFrame
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    fills: Expressions = field(default_factory=dict)
    per_series: DataFrame | None = None
    carries: bool = False

    def only_on(self, date_condition: str) -> FeatureSource:
        """Return this source with its derived rows filtered by ``date_condition``, unless its fills read earlier days."""
        return (
            self
            if self.carries
            else replace(self, derive=lambda df: self.derive(df).filter(date_condition))
        )


def windows(
    series: SeriesSpec, features: Expressions
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``derive`` function that computes features from window expressions."""
    return lambda df: project(df, series.grain, **features)


def fill_defaults(defaults: Mapping[str, int | float]) -> Expressions:
    """Return expressions that fill null features with constants."""
    return {
        name: f"coalesce({name}, {literal(value)})" for name, value in defaults.items()
    }


def _choose_merge_partitions(df: DataFrame) -> int:
    """Return the smallest partition count that keeps the cores busy and the sorts in memory.

    The stage can generate more classes than Spark's default codegen cache holds, and then every task recompiles them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_cores, get_shuffle_partitions(df)),
        count_input_splits(df, _MERGED_BYTES),
    )


def attach_feature_sources(
    daily_df: DataFrame,
    series: SeriesSpec,
    *sources: FeatureSource,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the sources' features to ``daily_df``, which has one row per series and day, without adding or dropping rows.

    ``daily_df`` and each source's daily rows are shuffled once by series, while they are still narrow. In the single
    stage that follows, each source derives its features and packs them into a struct, and the rows of each day are
    merged by a group-by. The wide result is therefore never shuffled, and nothing is broadcast. ``enrich`` can add
    features computed from ``daily_df`` itself in that stage, which avoids a second scan.
    """
    num_partitions = _choose_merge_partitions(daily_df)

    def pack_into_struct(df: DataFrame, struct_col: str) -> DataFrame:
        feature_cols = [name for name in df.columns if name not in series.grain]
        return project(df, series.grain, **{struct_col: struct_of(feature_cols)})

    sources_by_col = {f"_signal{i}": source for i, source in enumerate(sources)}
    packed_dfs = [
        pack_into_struct(
            source.derive(series.spread(source.daily, num_partitions)), struct_col
        )
        for struct_col, source in sources_by_col.items()
    ]
    enriched_df = enrich(series.spread(daily_df, num_partitions))
    input_cols = [name for name in daily_df.columns if name not in series.grain]
    enriched_cols = [
        name for name in enriched_df.columns if name not in daily_df.columns
    ]
    timeline_df = stack(
        [
            project(
                enriched_df,
                series.grain,
                _day=struct_of(input_cols),
                _own=struct_of(enriched_cols),
            ),
            *packed_dfs,
        ]
    )
    merged_df = aggregate(
        timeline_df,
        series.grain,
        **{
            struct_col: f"first({struct_col}, true)"
            for struct_col in ("_day", "_own", *sources_by_col)
        },
    )

    result_df = merged_df.filter("_day IS NOT NULL").selectExpr(
        *series.grain, "_day.*", "_own", *sources_by_col
    )
    for struct_col, source in sources_by_col.items():
        result_df = _unpack_source_features(
            result_df, series, struct_col, source, num_partitions
        )
    return result_df.selectExpr("* EXCEPT (_own)", "_own.*")


def _unpack_source_features(
    daily_df: DataFrame,
    series: SeriesSpec,
    struct_col: str,
    source: FeatureSource,
    num_partitions: int,
) -> DataFrame:
    def unpack_and_fill(df: DataFrame) -> DataFrame:
        return extend(
            df.selectExpr(f"* EXCEPT ({struct_col})", f"{struct_col}.*"), **source.fills
        )

    if source.per_series is None:
        return unpack_and_fill(daily_df)
    helper_cols = [
        name for name in source.per_series.columns if name not in series.keys
    ]
    # Co-partition the per-series table with the daily rows; otherwise Spark may shuffle the wide side to match it.
    return unpack_and_fill(
        join_series_values(
            daily_df, series.spread(source.per_series, num_partitions), series
        )
    ).drop(*helper_cols)
