"""Store a tokenized corpus as a single sequence of token ids with random access to any position.

The sequence is split at document boundaries into segments, each encoded as a directly addressable code (see
``direct_codes``). A segment is one row of uncompressed Parquet, so Spark can write it to any file system and commits
each task's file only once. ``segments`` holds those rows, and ``parts`` holds the start position of each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm import direct_codes
from tillcast.llm.batches import (
    arrow_schema,
    counts_to_offsets,
    slice_bounds,
    text_slices,
)
from tillcast.llm.direct_codes import LEVEL_TYPE, Level
from tillcast.llm.documents import keyed_texts
from tillcast.llm.tokenizer import SharedTokenizer
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.operators.sizes import estimate_task_count
from tillcast.sources.stored import VersionedFolder

SEGMENT_TOKENS = 1 << 18

_SEGMENT_SCHEMA = f"""
    part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, levels array<{LEVEL_TYPE}>
"""
_PART_SCHEMA = "part int, part_start bigint"

# Small row groups limit reader memory. By default, the writer would only check their size every 100 rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _parse_levels(segment: pa.StructScalar) -> list[Level]:
    return [Level.from_row(level) for level in segment["levels"].as_py()]


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (segment for batch in batches for segment in batch.to_struct_array())


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        lengths = segment["lengths"].values
        offsets = counts_to_offsets(lengths.to_numpy())
        ids = direct_codes.decode(_parse_levels(segment), offsets[-1]).astype(
            "<u4", copy=False
        )
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        positions = segment["positions"].values.to_numpy()
        ids = direct_codes.access(
            _parse_levels(segment), positions - segment["start"].as_py()
        )
        yield pa.record_batch({"position": positions, "token_id": ids.astype(np.int64)})


class TokenStore(VersionedFolder):
    """A versioned folder of token files. Each write atomically replaces the previous version."""

    def write(
        self,
        docs: DataFrame,
        tokenizer: SharedTokenizer,
        end_id: int,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> None:
        """Tokenize each ``text``, append ``end_id``, and store the token ids in ascending ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Rows are not deduplicated: rows with the same ``doc_id`` are
        ordered by a hash of their text, and null ids sort last. A very long text produces an oversized segment.
        """
        schema = arrow_schema(_SEGMENT_SCHEMA)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in text_slices(batches):
                encoded = tokenizer.encoder().encode(batch["text"]).ids_per_text()
                ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
                )
                lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
                offsets = counts_to_offsets(lengths)
                for row_slice in slice_bounds(lengths, segment_tokens):
                    token_ids = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
                    segment = {
                        "part": batch["part"][0].as_py(),
                        "offset": tokens_written,
                        "n_tokens": len(token_ids),
                        "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                        "lengths": lengths[row_slice],
                        "levels": [
                            level.to_row() for level in direct_codes.encode(token_ids)
                        ],
                    }
                    tokens_written += len(token_ids)
                    yield pa.RecordBatch.from_pylist([segment], schema)

        sort_keys = ["key.id", "key.variant"]
        sorted_df = (
            keyed_texts(docs)
            .repartitionByRange(estimate_task_count(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        partitioned_df = project(
            sorted_df, ["doc_id", "text"], part="spark_partition_id()"
        )
        with self.new_version() as version:
            path = self.folder / version.name
            partitioned_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
                **_PARQUET_OPTIONS
            ).parquet(f"{path}/segments")
            segments = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
                f"{path}/segments"
            )
            sizes = aggregate(segments, ["part"], size="sum(n_tokens)")
            project(
                sizes, ["part"], part_start="sum(size) OVER (ORDER BY part) - size"
            ).write.parquet(f"{path}/parts")

    def segments(self) -> DataFrame:
        """Return the stored segments, with the global position of each one's first token as ``start``."""
        path = self.newest_path()
        segments = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
        joined_df = join_dimension(
            segments,
            self.spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"),
            ["part"],
        )
        return project(
            joined_df,
            ["n_tokens", "doc_ids", "lengths", "levels"],
            start="part_start + offset",
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
        return self.segments().mapInArrow(
            _decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
        segments = self.segments()
        pages_sql = f"explode(sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS}))"
        distinct_positions = project(
            positions, position="CAST(position AS BIGINT)"
        ).distinct()
        candidates_df = extend(
            distinct_positions, page=f"position DIV {SEGMENT_TOKENS}"
        ).join(project(segments, ["start", "n_tokens"], page=pages_sql), "page")
        matched_df = candidates_df.filter(
            "position >= start AND position < start + n_tokens"
        )
        lookups_df = segments.join(
            aggregate(matched_df, ["start"], positions="collect_list(position)"),
            "start",
        )
        return lookups_df.drop("doc_ids", "lengths").mapInArrow(
            _read_positions, "position bigint, token_id bigint"
        )
