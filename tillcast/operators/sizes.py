"""DataFrame size estimates from query plan statistics, and the related session limits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables in bytes."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def get_max_partition_bytes(df: DataFrame) -> int:
    """Return the maximum number of input bytes that Spark assigns to a single task."""
    return _get_sql_conf(df).filesMaxPartitionBytes()


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within ``spark.sql.files.maxPartitionBytes``."""
    return get_input_bytes(df) <= get_max_partition_bytes(df)


def count_input_splits(df: DataFrame, split_bytes: int) -> int:
    """Return the number of full splits of ``split_bytes`` in the DataFrame's input, or 0 if its size is unknown."""
    input_bytes = get_input_bytes(df)
    return (
        input_bytes // split_bytes
        if input_bytes < _get_sql_conf(df).defaultSizeInBytes()
        else 0
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for the input: the shuffle partition count, or more if partitions would be too large."""
    input_bytes = get_input_bytes(df)
    is_size_known = input_bytes < _get_sql_conf(df).defaultSizeInBytes()
    return max(
        get_shuffle_partitions(df),
        input_bytes // get_max_partition_bytes(df) if is_size_known else 0,
    )


def estimate_task_count_by_size(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count that gives each task about ``bytes_per_task`` of input, with at least one task per core."""
    input_bytes = get_input_bytes(df)
    if input_bytes >= _get_sql_conf(df).defaultSizeInBytes():
        return get_shuffle_partitions(df)
    return max(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // bytes_per_task
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all of a frame's input is within ``spark.sql.autoBroadcastJoinThreshold``.

    Unlike Spark's estimate of the result, this is a measured size. It bounds any frame that does not multiply rows.
    """
    return get_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()
