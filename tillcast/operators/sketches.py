"""Bounded-memory sketches for approximate distinct counts and heavy hitter detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal
from tillcast.operators.columns import aggregate, project
from tillcast.operators.sizes import (
    fits_in_one_task,
    get_input_bytes,
    get_max_partition_bytes,
)

# A theta sketch of 2**14 hashes is exact up to that cardinality and has a standard error of 0.8% beyond it.
# It retains the smallest hashes, so the estimate is unaffected by row order or duplicates.
DISTINCT_PRECISION = 14

# A key is hot if its rows would fill a task. That threshold, as a fraction of all rows, is clamped to these bounds, so
# there are at most 20,000 hot keys. Skew from less frequent keys is left to adaptive query execution (AQE).
LEAST_HOT_SHARE, MOST_HOT_SHARE = 0.0001, 0.002


def distinct_sketch_sql(expr: str) -> str:
    """Return a SQL aggregate that builds a mergeable sketch of the distinct non-null values."""
    return f"theta_sketch_agg({expr}, {DISTINCT_PRECISION})"


def merge_sketches_sql(sketch: str) -> str:
    """Return a SQL aggregate that computes the union of theta sketches."""
    return f"theta_union_agg({sketch}, {DISTINCT_PRECISION})"


def distinct_estimate(sketch: str) -> str:
    return f"theta_sketch_estimate({sketch})"


def find_heavy_hitters(df: DataFrame, expr: str, share: float) -> DataFrame:
    """Return the frequent non-null values of an expression as ``item``, ``estimate`` and the exact row count ``total``.

    The result includes every value with a relative frequency of at least ``share`` and none below half of that, so it
    has at most ``2 / share`` rows. The estimation error is less than ``share * total / 8``. Runs in a single pass and
    shuffles one small sketch per partition.
    """
    max_items = math.ceil(2 / share)
    non_null_df = project(df, item=expr).filter("item IS NOT NULL")
    top_k_df = aggregate(
        non_null_df,
        top=f"approx_top_k(item, {max_items}, {12 * max_items})",
        total="count(*)",
    )
    counts_df = top_k_df.selectExpr("inline(top) AS (item, estimate)", "total")
    return counts_df.filter(f"estimate >= {literal(0.75 * share)} * total")


def find_hot_keys(df: DataFrame, key_expr: str) -> list:
    """Return the skewed keys that would overload a task if the DataFrame were shuffled by ``key_expr``.

    Returns an empty list without scanning the data if the DataFrame is streaming or fits in a single task.
    """
    if df.isStreaming or fits_in_one_task(df):
        return []
    share = min(
        max(get_max_partition_bytes(df) / get_input_bytes(df), LEAST_HOT_SHARE),
        MOST_HOT_SHARE,
    )
    return [row["item"] for row in find_heavy_hitters(df, key_expr, share).collect()]
