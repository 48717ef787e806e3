"""Incrementally deduplicate lines across documents, using only DataFrame functions.

The hashes of all lines seen so far are stored in a log-structured merge (LSM) tree. Each batch adds one run containing
its new hashes. When a level reaches ``fan_in`` runs, they are compacted into one run on the next level, so each hash is
rewritten only a logarithmic number of times. Runs are bucketed and sorted by hash, so a batch is sort-merge joined
with all of them in a single stage, without shuffling the stored hashes.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import literal
from tillcast.llm.documents import keyed_texts
from tillcast.operators.columns import aggregate, extend, project, stack
from tillcast.operators.sizes import get_shuffle_partitions
from tillcast.sources.scratch import materialize, new_scratch_path
from tillcast.sources.stored import CHANGES, VersionedFolder

MIN_LINE_CHARS = 10

_HASH_COLUMNS = ["high", "low"]
_MANIFEST_FILE = "_runs.json"
_LINES_EXPR = r"split(text, '\n', -1)"


def line_hashes(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return the ``key``, ``line_no`` and 128-bit hash of every line with at least ``min_chars`` characters.

    Lines are normalized first by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    lines = keyed_texts(docs).selectExpr(
        "key", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    )
    trimmed = project(
        lines, ["key", "line_no"], line=f"btrim(line, {literal(string.whitespace)})"
    )
    # ``lower`` is much faster than ``translate``, and is equivalent for ASCII text.
    translate_args = (
        f"{literal(string.ascii_uppercase)}, {literal(string.ascii_lowercase)}"
    )
    lowercase_expr = f"IF(octet_length(line) = length(line), lower(line), translate(line, {translate_args}))"
    normalized = extend(
        trimmed.filter(f"length(line) >= {min_chars}"), line=lowercase_expr
    )
    return project(
        normalized, ["key", "line_no"], high="xxhash64(line)", low="xxhash64(1, line)"
    )


class LineHashStore(VersionedFolder):
    """A folder of sorted runs of line hashes. A batch's run and any resulting compaction are committed atomically.

    The number of ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("A compaction must merge at least two runs")
        super().__init__(spark, path)
        self.fan_in = fan_in
        self.buckets = self._manifest().get("buckets", buckets)

    def levels(self) -> list[list[str]]:
        """Return the names of the live runs on each level, newest level first."""
        return self._manifest().get("levels", [])

    def admit(self, lines: DataFrame, label: str) -> DataFrame:
        """Ingest a batch of ``line_hashes`` and return the ``key`` and ``line_no`` of its duplicate lines.

        A line is a duplicate if it occurs in an earlier batch, or under a smaller ``doc_id`` in this batch. Ingestion
        is idempotent: replaying a ``label`` leaves the store unchanged and returns the same result.
        """
        self.buckets = self.buckets or get_shuffle_partitions(lines)
        lines = extend(lines, owner="key.id")
        if not self.has(label):
            self._add_run(aggregate(lines, _HASH_COLUMNS, owner="min(owner)"), label)
        batch_run = next(
            f"{version.name}/level-0"
            for version in self.current()
            if version.label == label
        )
        # Including the document id in the join key avoids skew from lines that occur in most documents.
        return lines.join(
            self._read(batch_run), [*_HASH_COLUMNS, "owner"], "left_anti"
        ).select("key", "line_no")

    def _add_run(self, hashes: DataFrame, label: str) -> None:
        levels = self.levels()
        new_hashes = (
            hashes
            if self.buckets == get_shuffle_partitions(hashes)
            else hashes.repartition(self.buckets, *_HASH_COLUMNS)
        )
        for name in (name for level in levels for name in level):
            new_hashes = new_hashes.join(
                self._read(name).hint("merge"), _HASH_COLUMNS, "left_anti"
            )

        with self.new_version(CHANGES, label) as version:
            run_df, levels = new_hashes, [*levels, []]
            for depth, level in enumerate(levels):
                level.append(f"{version.name}/level-{depth}")
                self._write(run_df, level[-1])
                if len(level) < self.fan_in:
                    break
                run_df = stack(map(self._read, level)).repartition(
                    self.buckets, *_HASH_COLUMNS
                )
                level.clear()
            manifest = {
                "buckets": self.buckets,
                "levels": levels if levels[-1] else levels[:-1],
            }
            self.folder.write_json(f"{version.name}/{_MANIFEST_FILE}", manifest)

    def _manifest(self) -> dict:
        versions = self.current()
        return (
            self.folder.read_json(f"{versions[-1].name}/{_MANIFEST_FILE}")
            if versions
            else {}
        )

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in the catalog, so a run needs a table while it is written or opened.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, df: DataFrame, run: str) -> None:
        with self._external_table() as table:
            writer = df.write.bucketBy(self.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            writer.saveAsTable(table, "parquet", path=self.folder / run)

    def _read(self, run: str) -> DataFrame:
        with self._external_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (high BIGINT, low BIGINT, owner BIGINT) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION {literal(self.folder / run)}"
            )
            return self.spark.table(table).select(*_HASH_COLUMNS, "owner")


def _remove_seen_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = keyed_texts(docs).join(
        aggregate(duplicates, ["key"], dropped="collect_set(line_no)"), "key", "left"
    )
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return project(
        extend(joined, lines=_LINES_EXPR),
        ["doc_id"],
        text=rf"IF(dropped IS NULL, text, array_join({retained_expr}, '\n'))",
        n_lines="CAST(size(lines) AS BIGINT)",
        n_dropped="CAST(coalesce(array_size(dropped), 0) AS BIGINT)",
    )


def dedup_batch(
    docs: DataFrame, store: LineHashStore, label: str, min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Deduplicate one batch against ``store`` and record its line hashes. See ``dedup_lines`` for the output."""
    return _remove_seen_lines(
        docs,
        store.admit(materialize(line_hashes(docs, min_chars), "line-hashes"), label),
    )


def dedup_lines(
    docs: DataFrame,
    store: LineHashStore | None = None,
    n_batches: int = 4,
    min_chars: int = MIN_LINE_CHARS,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for each row.

    A line is kept only in the smallest ``doc_id`` that contains it, including any repeats within that document; rows
    that share that id all keep it. Lines shorter than ``min_chars`` code points are always kept. A null or empty text
    counts as one empty line.

    The corpus is ingested into ``store`` (by default a new store in scratch space) as ``n_batches`` ascending id
    ranges. The number of batches does not affect the result, and a failed job resumes after its last completed batch.
    """
    store = store or LineHashStore(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-runs")
    )
    lines = extend(
        materialize(line_hashes(docs, min_chars), "line-hashes"), id="key.id"
    )
    min_id, max_id = (
        value or 0
        for value in aggregate(lines, lowest="min(id)", highest="max(id)").first()
    )
    batch_starts = sorted(
        {
            min_id + (max_id - min_id + 1) * batch // n_batches
            for batch in range(n_batches)
        }
    )
    duplicates = (
        store.admit(
            lines.filter(f"key.id BETWEEN {start} AND {end - 1}"),
            f"ids-{start}-to-{end - 1}",
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], max_id + 1])
    )
    return _remove_seen_lines(docs, reduce(DataFrame.unionByName, duplicates))
