"""Mergeable quantile sketches of non-negative values, stored as rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically, so every quantile is within ``RELATIVE_ERROR`` of
the true value and a sketch has at most a few thousand rows regardless of input size. Merging sums the bucket counts,
so the result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal, quoted
from tillcast.operators.columns import aggregate, extend, project

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_POSITIVE_VALUE = 1e-9
_ZERO_BUCKET = -(2**31) + 1


def build_sketch(
    df: DataFrame, group_cols: Sequence[str], value_expr: str
) -> DataFrame:
    """Build one sketch per group, as rows of ``group_cols``, ``bucket`` and ``weight``. Null values are ignored."""
    bucket_expr = f"CAST(ceil(ln({value_expr}) / {literal(math.log(_GAMMA))}) AS INT)"
    bucketed_df = project(
        df,
        group_cols,
        bucket=f"IF({value_expr} < {literal(_MIN_POSITIVE_VALUE)}, {_ZERO_BUCKET}, {bucket_expr})",
    )
    return aggregate(
        bucketed_df.filter("bucket IS NOT NULL"),
        [*group_cols, "bucket"],
        weight="count(*)",
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, for example to roll up finer groups or combine separate batches."""
    return aggregate(sketches, [*group_cols, "bucket"], weight="sum(weight)")


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return per group ``n_values`` and, for each named probability, the smallest value whose CDF reaches it."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, group_cols))}"
    cdf_df = extend(
        merge(sketches, group_cols),
        reached=f"sum(weight) OVER ({partition_clause} ORDER BY bucket) / sum(weight) OVER ({partition_clause})",
        value=f"IF(bucket = {_ZERO_BUCKET}, 0, {literal(1 - RELATIVE_ERROR)} * pow({literal(_GAMMA)}, bucket))",
    )
    quantile_exprs = {
        name: f"min(IF(reached >= {literal(prob)}, value, NULL))"
        for name, prob in probabilities.items()
    }
    return aggregate(cdf_df, group_cols, n_values="sum(weight)", **quantile_exprs)
