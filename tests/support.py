"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.trees import TreeSettings
from tillcast.models.tuning import Effort
from tillcast.sources.schemas import FEED_COLUMNS, TABLE_COLUMNS

FAST_TUNING_CONFIG = Effort(
    trials=2,
    tree_counts=(2, 3),
    fixed=TreeSettings(tree_count=4, learning_rate=0.5, max_depth=4),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2022."""
    return date(2022, 2, 28) + timedelta(number)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = (TABLE_COLUMNS | FEED_COLUMNS)[table_name]
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, table_name: str, columns: str, *rows: tuple
) -> DataFrame:
    """Build an input DataFrame from tuples of values for the space-separated ``columns``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table_name].items()
    )
    return spark.createDataFrame(
        arrow_table(table_name, [dict(zip(columns.split(), row)) for row in rows]),
        schema,
    )


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all twelve input tables as Parquet. Tables missing from ``tables`` are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


@contextmanager
def shuffled_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def column(df: DataFrame, name: str, order_by: str = "sales_date") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def read_export(export_dir: str | Path) -> pd.DataFrame:
    """Read the latest version of a CSV export, with all columns as strings."""
    latest_dir = max(Path(export_dir).iterdir())
    return pd.concat(
        [
            pd.read_csv(part, dtype=str)
            for part in sorted(latest_dir.glob("part-*.csv"))
        ],
        ignore_index=True,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if name in exact_cols:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
