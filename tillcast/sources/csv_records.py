"""Lossless, parallel reading of CSV files as string columns, regardless of file size.

Spark's CSV reader either splits a file at any newline or, in multiline mode, reads it in a single task and normalizes
newlines inside quoted fields. The files are therefore scanned for quoted newlines first. If there are none, Spark's
splittable reader is used. Otherwise they are read as lines, still in splits, and only multiline records are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from tillcast.functions.literals import literal, quoted
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.sources.scratch import materialize

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Column holding the path of each row's source file.
SOURCE_FILE_COLUMN = "_file"

_HAS_ODD_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 = 1"""
)
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z'
)


def read_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the first file's column names, falling back to the other files, or an empty list if all are empty."""

    def read_column_names(csv_paths: Sequence[str]) -> list[str]:
        return (
            spark.read.options(**CSV_OPTIONS, header=True, multiLine=True)
            .csv(list(csv_paths))
            .columns
            if csv_paths
            else []
        )

    return read_column_names(paths[:1]) or read_column_names(paths[1:])


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    has_text: bool = True,
) -> DataFrame:
    """Read all records as string columns plus ``SOURCE_FILE_COLUMN``, with empty fields as null.

    Every file's header must match ``columns``, and a record with too many or too few fields fails the read. Pass
    ``has_text=False`` for files without text columns to skip the scan for quoted newlines.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    has_unclosed_quote = (
        f"{_HAS_ODD_QUOTES} AND value RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)}"
    )
    if (
        not has_text
        or spark.read.text(list(paths)).filter(has_unclosed_quote).isEmpty()
    ):
        reader = spark.read.options(
            **CSV_OPTIONS,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            columnPruning=False,
        )
        return project(
            reader.schema(schema).csv(list(paths)),
            columns,
            **{SOURCE_FILE_COLUMN: "_metadata.file_path"},
        )

    parsed_df = _read_records(spark, paths).withColumn(
        "fields", from_csv("record", schema, {**CSV_OPTIONS, "mode": "FAILFAST"})
    )
    header_matches = " AND ".join(
        f"nvl(lower(fields.{quoted(name)}) = lower({literal(name)}), true)"
        for name in columns
    )
    header_error = f"raise_error(concat('The header of ', {SOURCE_FILE_COLUMN}, {literal(' is not ' + ','.join(columns))}))"
    return parsed_df.filter(
        f"IF(is_header, IF({header_matches}, false, {header_error} IS NULL), true)"
    ).select("fields.*", SOURCE_FILE_COLUMN)


def _read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each non-empty ``record`` without its line ending, with ``SOURCE_FILE_COLUMN`` and an ``is_header`` flag.

    A multiline record runs from one line with an odd number of quotes to the next. A running count of those lines,
    computed first across splits and then within each split, therefore numbers the multiline records in a file.
    """
    split_keys = [SOURCE_FILE_COLUMN, "first_byte"]
    lines_df = project(
        spark.read.text(list(paths), lineSep="\n"),
        ["value"],
        **{SOURCE_FILE_COLUMN: "_metadata.file_path"},
        first_byte="_metadata.file_block_start",
        is_odd=_HAS_ODD_QUOTES,
    )
    file_partition = f"PARTITION BY {SOURCE_FILE_COLUMN}"
    quote_error = (
        f"raise_error(concat('A quote is never closed in ', {SOURCE_FILE_COLUMN}))"
    )
    prior_odd_count = f"IF(sum(odd) OVER ({file_partition}) % 2 = 1, {quote_error}, sum(odd) OVER ({file_partition} ORDER BY first_byte) - odd)"
    splits_df = materialize(
        project(
            aggregate(lines_df, split_keys, odd="count_if(is_odd)"),
            split_keys,
            earlier=prior_odd_count,
        ),
        "csv-splits",
    )

    split_window = f"OVER ({file_partition}, first_byte ORDER BY line_no)"
    indexed_df = extend(
        join_dimension(
            extend(lines_df, line_no="monotonically_increasing_id()"),
            splits_df,
            split_keys,
            keys_from=splits_df,
        ),
        odd_before=f"earlier + count_if(is_odd) {split_window} - int(is_odd)",
        is_header=f"first_byte = 0 AND row_number() {split_window} = 1",
    )
    is_multiline = "is_odd OR odd_before % 2 = 1"
    multiline_df = aggregate(
        extend(indexed_df.filter(is_multiline), record_no="odd_before DIV 2"),
        [SOURCE_FILE_COLUMN, "record_no"],
        is_header="bool_or(is_header)",
        value=r"array_join(sort_array(collect_list(struct(first_byte, line_no, value))).value, '\n')",
    )
    records_df = (
        indexed_df.filter(f"NOT ({is_multiline})")
        .select(SOURCE_FILE_COLUMN, "is_header", "value")
        .unionByName(multiline_df.drop("record_no"))
    )
    record_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return project(
        records_df, [SOURCE_FILE_COLUMN, "is_header"], record=record_expr
    ).filter("record <> ''")
