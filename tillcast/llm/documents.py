"""Helpers for the documents table, and the conventions that every corpus operator follows.

- A null ``text`` is treated as an empty string.
- A row's key is its ``doc_id`` plus a hash of its text. Rows with the same id but different texts therefore get
  separate results, and duplicate rows get identical results. Null ids sort last.
- An operator reads only the columns it documents. Reports omit all other columns, and filters pass them through
  unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.columns import project
from tillcast.operators.sizes import fits_in_one_task

MAX_DOC_ID = 2**63 - 1

TEXT_EXPR = "coalesce(text, '')"
SORT_ID_EXPR = f"coalesce(CAST(doc_id AS BIGINT), {MAX_DOC_ID})"
KEY_TYPE = "struct<id: bigint, variant: bigint>"
# The cast makes the fields nullable, matching their type once stored. Otherwise a join would insert its own cast, and
# a subsequent group by the key could not reuse the join's partitioning.
KEY_EXPR = f"CAST(struct({SORT_ID_EXPR}, xxhash64({TEXT_EXPR})) AS {KEY_TYPE})"

# Packs all columns into a struct to avoid name collisions with an operator's columns; ``unpack_rows`` restores them.
ROW_STRUCT_EXPR = "struct(*)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of test items from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def spread(docs: DataFrame) -> DataFrame:
    """Repartition input that would run as a single task across all cores, since text processing is CPU-intensive."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(parallelism, "doc_id") if fits_in_one_task(docs) else docs


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``key`` and ``text`` for each row. ``key`` and ``text`` are never null."""
    return project(docs, ["doc_id"], key=KEY_EXPR, text=TEXT_EXPR)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with all its columns packed into a ``row`` struct."""
    return project(docs, key=KEY_EXPR, row=ROW_STRUCT_EXPR)


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")
