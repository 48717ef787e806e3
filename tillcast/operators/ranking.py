"""Ranking of aggregated rows and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number
from pyspark.sql.types import DoubleType

from tillcast.functions.literals import quoted
from tillcast.functions.numbers import round_for_comparison
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sketches import find_hot_keys

_FINAL_STAGE_ID = "-1"


def _build_sort_order(
    df: DataFrame, metric_col: str, label_cols: Sequence[str], lowest: bool
) -> list[Column]:
    is_double = isinstance(df.schema[metric_col].dataType, DoubleType)
    sort_key = expr(round_for_comparison(metric_col) if is_double else metric_col)
    return [
        sort_key.asc_nulls_last() if lowest else sort_key.desc_nulls_last(),
        *map(asc_nulls_last, label_cols),
    ]


def select_top_group(
    df: DataFrame, metric_col: str, label_cols: Sequence[str], *, lowest: bool = False
) -> DataFrame:
    """Return the group with the highest (or lowest) metric. Ties are broken by ascending labels, nulls last."""
    return df.orderBy(*_build_sort_order(df, metric_col, label_cols, lowest)).limit(1)


def rank_groups(df: DataFrame, metric_col: str, label_cols: Sequence[str]) -> DataFrame:
    """Rank report rows, one per category, by descending metric and prepend the rank as ``rank_no``."""
    rank = row_number().over(
        Window.orderBy(*_build_sort_order(df, metric_col, label_cols, lowest=False))
    )
    return df.select(rank.alias("rank_no"), "*")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, dropping that column. Tied rows must be identical.

    This uses an aggregation instead of a window, so the rows of a hot key are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, version_col)]
    return aggregate(
        df,
        key_cols,
        **{name: f"max_by({quoted(name)}, {version_col})" for name in value_cols},
    )


def flag_duplicates(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``is_repeat``, which is true for all but the earliest of the rows that differ only in ``order_col``.

    If a row is heavily duplicated, duplicates are first ranked within each input partition, and only the first from
    each partition is ranked globally. This avoids sending all of them to a single task.
    """
    dedup_cols_sql = ", ".join(quoted(name) for name in df.columns if name != order_col)
    is_first = f"row_number() OVER (PARTITION BY _hash, _heat, {dedup_cols_sql} ORDER BY {order_col}) = 1"
    hashed_df = extend(df, _hash=f"xxhash64({dedup_cols_sql})", _heat=_FINAL_STAGE_ID)
    if find_hot_keys(hashed_df, "_hash"):
        hashed_df = extend(
            extend(hashed_df, _heat="spark_partition_id()"),
            _heat=f"IF({is_first}, {_FINAL_STAGE_ID}, _heat)",
        )
    return project(
        hashed_df,
        df.columns,
        is_repeat=f"NOT (_heat = {_FINAL_STAGE_ID} AND {is_first})",
    )
