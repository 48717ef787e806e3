"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillcast.functions.literals import is_in, quoted
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sizes import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_task_count_by_size,
)
from tillcast.operators.sketches import find_hot_keys

# Input of this size on disk can hold a million distinct keys, whose counts take about 100 MB of memory.
_COUNTED_BYTES = 4 * 1024**2


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that has one row per key; ``how`` is ``left`` or ``inner``.

    The dimension is broadcast if its source tables are under the session's broadcast threshold. Otherwise both sides
    are shuffled, and any hot keys in the fact table are salted.

    Detecting hot keys scans the key columns once. If ``fact_df`` is expensive to compute, pass the source table of its
    keys as ``keys_from``. A streaming DataFrame is salted only if ``keys_from`` is given.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(broadcast(dim_df), list(join_keys), how)

    # Compare keys by hash so that a null key can also be detected as hot.
    cast_keys = (
        f"try_cast({quoted(name)} AS {fact_df.schema[name].dataType.simpleString()})"
        for name in join_keys
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    hot_keys = find_hot_keys(fact_df if keys_from is None else keys_from, key_hash)
    if not hot_keys:
        return fact_df.join(dim_df.hint("merge"), list(join_keys), how)
    return _salted_join(
        fact_df, dim_df, join_keys, how, is_hot=is_in(key_hash, hot_keys)
    )


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    is_hot: str,
) -> DataFrame:
    """Join with hot keys salted across many tasks, replicating only the dimension rows of those keys.

    The salt is based on the input partition ID, which separates even identical rows and is stable across task retries.
    """
    num_salts = get_shuffle_partitions(fact_df)
    salted_df = extend(
        fact_df, _salt=f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)"
    )
    replicated_df = extend(
        dim_df, _salt=f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def count_rows_per_key(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for every key in either DataFrame, including null keys.

    This profiles a many-to-many join with one shuffle of counts, without materializing the join. Spark's own partial
    aggregation holds all keys of an input split in memory. Pre-aggregating each Arrow batch instead reduces hot keys in
    bounded memory, and larger inputs get more post-shuffle tasks rather than larger ones.
    """
    key_cols = list(join_keys)
    count_cols = ("left_rows", "right_rows")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate([(name, "sum") for name in count_cols])
            )
            yield from sums.rename_columns(
                {f"{name}_sum": name for name in count_cols}
            ).to_batches()

    left_keys_df = project(left_df, join_keys, left_rows="1L", right_rows="0L")
    all_keys_df = left_keys_df.union(
        project(right_df, join_keys, left_rows="0L", right_rows="1L")
    )
    partial_counts_df = all_keys_df.mapInArrow(count_batches, all_keys_df.schema)
    repartitioned_df = partial_counts_df.repartition(
        estimate_task_count_by_size(all_keys_df, _COUNTED_BYTES),
        *map(quoted, join_keys),
    )
    return aggregate(
        repartitioned_df, join_keys, **{name: f"sum({name})" for name in count_cols}
    )
