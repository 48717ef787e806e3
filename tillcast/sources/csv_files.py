"""Discover, read and write CSV exports, using declared or inferred schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import literal, quoted
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.concurrency import map_in_parallel
from tillcast.sources.csv_records import (
    CSV_OPTIONS,
    SOURCE_FILE_COLUMN,
    read_fields,
    read_header,
)
from tillcast.sources.files import Folder
from tillcast.sources.schemas import TABLE_COLUMNS, STRING_DATE_COLUMNS

SUFFIX = ".csv"

COMPRESSED_PART_ROWS = 500_000

_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_OR_MIDNIGHT_PATTERN = (
    r"^ *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T]00:00(:00(\.0+)?)?)? *\z"
)
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Candidate (kind, Spark SQL type) pairs for schema inference, from narrowest to widest.
_TYPE_WIDENING_ORDER = (
    ("integer", "BIGINT"),
    ("integer", "DECIMAL(38, 0)"),
    ("integer", "DOUBLE"),
    ("number", "DOUBLE"),
    ("text", "STRING"),
)
_EMPTY_COLUMN_TYPE_RANK = 3


@dataclass(frozen=True)
class InferredColumn:
    """A column's type, inferred from all of its values. ``kind`` is ``integer``, ``number`` or ``text``."""

    name: str
    kind: str
    data_type: str
    filled_count: int


@dataclass(frozen=True)
class InferredTable:
    rows: DataFrame
    columns: list[InferredColumn]


def find_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to their ``<name>.csv`` paths in a folder. Large exports are directories of part files."""
    export_dir = Folder(spark, folder)
    visible_names = [
        name for name in export_dir.names() if not name.startswith((".", "_"))
    ]
    return {
        name.removesuffix(SUFFIX): export_dir / name
        for name in visible_names
        if name.endswith(SUFFIX)
    }


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new directory of CSV part files, each with a header. Nulls and empty strings become empty fields.

    Files compressed with a codec such as ``gzip`` are not splittable, so ``compression`` also caps the rows per file.
    """
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    if compression:
        writer = writer.options(
            compression=compression, maxRecordsPerFile=COMPRESSED_PART_ROWS
        )
    writer.csv(path, header=True)


def cast_field_expr(field: str, data_type: str) -> str:
    """Build a SQL expression that casts a ``read_fields`` column, failing the job on malformed non-empty values.

    Integers may be formatted like ``3.0``, since some tools store nullable integer columns as floating point.
    """
    if data_type == "string":
        return field
    strip_zeros_expr = (
        f"IF(contains({field}, '.'), regexp_replace({field}, '[.]0*$', ''), {field})"
    )
    pre_cast_exprs = {
        "int": strip_zeros_expr,
        "bigint": strip_zeros_expr,
        "date": f"IF({field} RLIKE {literal(_DATE_OR_MIDNIGHT_PATTERN)}, {field}, NULL)",
    }
    error_expr = f"raise_error(concat('Cannot read ', {field}, {literal(f' as the {data_type} {field} in ')}, {SOURCE_FILE_COLUMN}))"
    return f"IF({field} IS NULL, NULL, coalesce(try_cast({pre_cast_exprs.get(data_type, field)} AS {data_type}), {error_expr}))"


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read an export whose header must match the schema. Empty fields become null and malformed values fail the job."""
    raw_df = read_fields(
        spark, [path], list(schema), has_text="string" in schema.values()
    )
    return project(
        raw_df,
        **{
            name: cast_field_expr(quoted(name), data_type)
            for name, data_type in schema.items()
        },
    )


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of an export as strings, taking column names from the header."""
    column_names = read_header(spark, [path])
    return (
        read_fields(spark, [path], column_names).drop(SOURCE_FILE_COLUMN)
        if column_names
        else spark.range(0).select()
    )


def parse_date_expr(column: str) -> str:
    """Build a SQL expression that trims and parses a yyyy-MM-dd string. Other formats and invalid dates become null."""
    return f"IF(trim({column}) RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast(trim({column}) AS DATE), NULL)"


def read_with_inferred_schema(spark: SparkSession, path: str) -> InferredTable:
    """Read an export, inferring each column's type from all of its values in a single pass."""
    raw_df = read_as_text(spark, path)
    if not raw_df.columns:
        return InferredTable(raw_df, [])
    fields = [quoted(name) for name in raw_df.columns]
    type_ranks, non_null_counts = aggregate(
        raw_df,
        widths="array("
        + ", ".join(f"max({_type_rank_expr(field)})" for field in fields)
        + ")",
        counts="array(" + ", ".join(f"count({field})" for field in fields) + ")",
    ).first()
    columns = [
        InferredColumn(
            name,
            *_TYPE_WIDENING_ORDER[type_rank if count else _EMPTY_COLUMN_TYPE_RANK],
            count,
        )
        for name, type_rank, count in zip(raw_df.columns, type_ranks, non_null_counts)
    ]
    cast_exprs = {
        column.name: f"CAST({quoted(column.name)} AS {column.data_type})"
        for column in columns
    }
    return InferredTable(project(raw_df, **cast_exprs), columns)


def _type_rank_expr(field: str) -> str:
    return f"""CASE
        WHEN {field} IS NULL THEN NULL
        WHEN {field} RLIKE {literal(_INTEGER_PATTERN)} THEN CASE
            WHEN try_cast({field} AS BIGINT) IS NOT NULL THEN 0
            WHEN try_cast({field} AS DECIMAL(38, 0)) IS NOT NULL THEN 1
            ELSE 2 END
        WHEN {field} RLIKE {literal(_NUMBER_PATTERN)} THEN 3
        ELSE 4 END"""


def load_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load every export in a folder and register it as a temporary view under its name.

    Known tables use their declared schema and have their string date columns parsed; other schemas are inferred.
    """

    def load_export(export: tuple[str, str]) -> tuple[str, DataFrame]:
        name, path = export
        if name in TABLE_COLUMNS:
            date_exprs = {
                column: parse_date_expr(column)
                for column in STRING_DATE_COLUMNS.get(name, ())
            }
            df = extend(
                read_with_schema(spark, path, TABLE_COLUMNS[name]), **date_exprs
            )
        else:
            df = read_with_inferred_schema(spark, path).rows
        df.createOrReplaceTempView(quoted(name))
        return name, df

    return dict(
        map_in_parallel(spark, load_export, find_exports(spark, folder).items())
    )


def load_folder_inferred(spark: SparkSession, folder: str) -> dict[str, InferredTable]:
    """Load every export in a folder with an inferred schema and register it as a temporary view under its name."""
    exports = find_exports(spark, folder)
    tables = dict(
        zip(
            exports,
            map_in_parallel(
                spark,
                lambda path: read_with_inferred_schema(spark, path),
                exports.values(),
            ),
        )
    )
    for name, table in tables.items():
        table.rows.createOrReplaceTempView(quoted(name))
    return tables


def describe_inferred(
    spark: SparkSession, tables: Mapping[str, InferredTable]
) -> DataFrame:
    """Return one row per column with its inferred type and non-null count."""
    rows = [
        (name, column.name, column.kind, column.filled_count)
        for name, table in tables.items()
        for column in table.columns
    ]
    schema = "table_name string, column_name string, inferred_type string, filled_count bigint"
    return spark.createDataFrame(rows, schema)
