"""Helpers for building and checking small document tables. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "id",
        "node",
        "label",
        "group",
        "kept",
        "size",
        "n_words",
        "counts",
        "spans",
        "lines",
        "blob",
    ),
    *(
        "place",
        "origin",
        "part",
        "start",
        "edits",
        "tree",
        "set",
        "item_id",
        "shard",
        "a.b c",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, ten per line. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrstdgé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
    )


# Covers nulls in every column; empty, blank, short and very long texts; a duplicate row; and duplicate or extreme IDs.
EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", None, "web"),
    (902, " \t\r\n\x0b\x0c\n", "en", None),
    (903, "One", None, None),
    (904, "Ünï\xa0cöde 字字 😀 İ\x1fK ΟΣ.\r\n  It's  2 <|endoftext|>\n\n", "xx", "é"),
    (905, generate_text(905, 40_000), "en", "web"),
    (906, "x" * 3000, "en", "web"),
    (907, generate_text(907, 90), "en", "web"),
    (907, generate_text(907, 90), "en", "web"),
    (908, generate_text(908, 30), "en", "web"),
    (908, generate_text(909, 30), "en", "web"),
    (None, generate_text(910, 30), "en", "web"),
    (None, None, None, None),
    (-(2**62), generate_text(911, 30), "en", "web"),
]


def make_document_rows(*texts: str) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from the rows, with extra columns that operators must not modify."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(rows)))
    return spark.createDataFrame(table).repartition(3)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    return sorted_rows(frame.select(*columns).collect())


def filtered_rows(frame: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the extra columns, then return its sorted rows without them."""
    rows = frame.collect()
    assert frame.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
    assert all(set(row[len(SCHEMA) :]) == {"extra"} for row in rows)
    return sorted_rows(row[: len(SCHEMA)] for row in rows)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
