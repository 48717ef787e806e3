"""Rolling means and standard deviations over long trailing windows.

Spark recomputes a sliding window frame for every row, so a 91-row window costs 91 updates per row. This module
aggregates only short chunks that way and builds long windows by merging lagged partial aggregates. Unlike subtracting
cumulative sums, this loses no precision to values outside the window.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.operators.columns import extend, project
from tillcast.operators.series import SeriesSpec

ROWS_PER_CHUNK = 7


@dataclass(frozen=True)
class RollingStat:
    """The mean of an expression's non-null values over up to ``rows`` preceding rows, or null if there are none.

    If ``deviation`` is set, the sample standard deviation is computed instead, which is 0 for fewer than two values.
    """

    value: str
    rows: int
    deviation: bool = False

    @property
    def pieces(self) -> list[tuple[int, int]]:
        """The ``(size, lag offset)`` of each chunk in the window, in rows."""
        return [
            (min(ROWS_PER_CHUNK, self.rows - offset), offset)
            for offset in range(0, self.rows, ROWS_PER_CHUNK)
        ]


def _build_moment_expressions(
    exprs: Sequence[str], stddev_exprs: Collection[str], over_clause: str
) -> dict[str, str]:
    """Build a chunk's partial aggregates for each expression: count, mean and, if needed, sum of squared deviations."""
    moments = {}
    for i, expr in enumerate(exprs):
        count = f"count({expr}) {over_clause}"
        moments |= {
            f"n{i}": count,
            f"mean{i}": f"try_divide(sum({expr}) {over_clause}, {count})",
        }
        if expr in stddev_exprs:
            moments[f"squares{i}"] = f"regr_sxx({expr}, {expr}) {over_clause}"
    return moments


def _moments_struct_sql(moments: Mapping[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"coalesce({sql}, 0D) AS {name}" for name, sql in moments.items())
        + ")"
    )


def add_rolling_stats(
    df: DataFrame, series: SeriesSpec, stats: Mapping[str, RollingStat]
) -> DataFrame:
    """Add one column per named rolling statistic."""
    exprs = list(dict.fromkeys(stat.value for stat in stats.values()))
    stddev_exprs = {stat.value for stat in stats.values() if stat.deviation}

    base_chunks, lagged_chunks = {}, {}
    for size, offset in sorted(
        {chunk for stat in stats.values() for chunk in stat.pieces}
    ):
        moments = _build_moment_expressions(
            exprs, stddev_exprs, series.previous_rows(size)
        )
        empty_chunk = _moments_struct_sql(dict.fromkeys(moments, "NULL"))
        base_chunks[f"_piece{size}"] = _moments_struct_sql(moments)
        lagged_chunks[f"_piece{size}_{offset}"] = (
            series.lag(f"_piece{size}", offset, empty_chunk)
            if offset
            else f"_piece{size}"
        )

    window_aggs, results = {}, {}
    for name, stat in stats.items():
        i = exprs.index(stat.value)
        chunk_cols = [f"_piece{size}_{offset}" for size, offset in stat.pieces]
        count_col, mean_col = f"_count{i}_{stat.rows}", f"_mean{i}_{stat.rows}"
        total = " + ".join(f"{col}.n{i} * {col}.mean{i}" for col in chunk_cols)
        sum_squares = " + ".join(
            f"{col}.squares{i} + {col}.n{i} * pow({col}.mean{i} - {mean_col}, 2)"
            for col in chunk_cols
        )
        window_aggs[count_col] = " + ".join(f"{col}.n{i}" for col in chunk_cols)
        window_aggs[mean_col] = f"try_divide({total}, {window_aggs[count_col]})"
        results[name] = (
            f"IF({count_col} > 1, sqrt(({sum_squares}) / ({count_col} - 1)), 0)"
            if stat.deviation
            else mean_col
        )

    return project(
        extend(extend(extend(df, **base_chunks), **lagged_chunks), **window_aggs),
        df.columns,
        **results,
    )
