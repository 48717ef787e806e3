"""Exact substring deduplication: remove all long repeated spans using a distributed suffix sort.

1. Only suffixes that start at anchors (see ``anchors``) are needed, and only those whose core occurs more than once,
   which is determined by shuffling core hashes. A suffix extends to the end of the last window that selected its
   anchor, and its left context extends back to the start of the first such window.
2. Each task sorts its suffixes into runs, which are range-partitioned on shared splitters, front-coded and shuffled.
   A task merges the blocks of one range with a loser tree (see ``suffix_runs``). With more ranges than ``fan_out``,
   the merge uses multiple levels to avoid tiny blocks.
3. The merge yields the suffixes in sorted order with their longest common prefix (LCP) lengths. Two suffixes mark a
   repeat if the bytes that match before and after their anchors add up to at least the minimum repeat length.

Hashes are only used to rule out repeats, so the result is exact. The splitters and frequent cores are chosen from a
sample, which only affects load balancing.
"""

from __future__ import annotations

import math
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tillcast.llm import suffix_runs
from tillcast.llm.anchors import (
    core_hashes,
    core_length,
    find_anchors,
    build_frequent_hash_filter,
)
from tillcast.llm.batches import arrow_schema, raw_bytes, text_slices
from tillcast.llm.documents import keyed_texts
from tillcast.llm.suffix_runs import Item, common_prefix
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sizes import get_shuffle_partitions
from tillcast.sources.scratch import materialize

# An anchor's location: the two fields of its document key, then its byte offset in that document.
_LOCATION_FORMAT = "<qqq"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)

_ANCHOR_SCHEMA = "core bigint, id bigint, variant bigint, position bigint, before int, after int, head binary"

# A row is either a block of a run, to be merged within its ``range`` by one ``merger``, or a repeated span.
_BLOCK_COLUMNS = ["range", "merger", "block"]
_SPAN_COLUMNS = ["id", "variant", "start", "end"]
_SORT_ROW_SCHEMA = "range bigint, merger bigint, block binary, id bigint, variant bigint, start bigint, end bigint"

# Search for anchors in chunks of this size so the working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 17

# A splitter is a prefix of a core, so suffixes with equal cores always land in the same range.
_SPLITTER_BYTES = 16

Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class SortConfig:
    """Tuning options for the distributed sort. None of them affect the result.

    Each run and range holds about ``run_suffixes`` suffixes, and a suffix uses about three times the minimum repeat
    length in memory. A run is split into at most ``fan_out`` blocks. ``sample_share`` is the fraction of documents to
    sample. Of the cores that occur at least ``frequent_from`` times in the sample, the top ``most_frequent`` are
    broadcast.
    """

    run_suffixes: int = 50_000
    fan_out: int = 256
    sample_share: float = 1 / 256
    frequent_from: int = 4
    most_frequent: int = 1_000_000


def _find_anchors(
    texts_df: DataFrame, length: int, frequent_cores: Broadcast
) -> DataFrame:
    """Return each anchor's location, window extent ``before`` and ``after`` it, core hash and core prefix (``head``).

    Chunks overlap by ``length - 1`` bytes, so each window falls in exactly one chunk regardless of text length.
    """
    core_len = core_length(length)
    schema = arrow_schema(_ANCHOR_SCHEMA)

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_frequent = build_frequent_hash_filter(frequent_cores.value)
        for batch in batches:
            data, offsets = raw_bytes(batch["text"])
            for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
                chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
                low = np.searchsorted(offsets, chunk_start, "right") - 1
                high = np.searchsorted(offsets, chunk_start + len(chunk))
                anchors = find_anchors(
                    chunk, offsets[low : high + 1] - chunk_start, length, is_frequent
                )
                rows, content = anchors.text + low, chunk.tobytes()
                cores = [
                    content[position : position + core_len]
                    for position in anchors.position.tolist()
                ]
                columns = {
                    "core": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, cores), np.uint64
                    ).view(np.int64),
                    "id": batch["id"].take(rows),
                    "variant": batch["variant"].take(rows),
                    "position": chunk_start
                    + anchors.position.astype(np.int64)
                    - offsets[rows],
                    "before": anchors.position - anchors.start,
                    "after": anchors.end - anchors.position,
                    "head": [core[:_SPLITTER_BYTES] for core in cores],
                }
                yield pa.record_batch(columns, schema)

    return texts_df.select("key.*", "text").mapInArrow(
        find_in_partition, _ANCHOR_SCHEMA
    )


def _iter_suffixes(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(suffix, payload)`` per anchor. The payload is the reversed left context plus the packed location."""
    for key, text, anchors in zip(
        batch["key"].to_pylist(), batch["text"].cast(pa.binary()), batch["anchors"]
    ):
        content = text.as_py()
        for pos, before, after in zip(
            *(column.to_numpy().tolist() for column in anchors.values.flatten())
        ):
            yield content[pos : pos + after], content[pos - before : pos][
                ::-1
            ] + struct.pack(_LOCATION_FORMAT, *key.values(), pos)


def _decode_span(payload: bytes, before: int, after: int) -> Span:
    doc_id, variant, position = struct.unpack(
        _LOCATION_FORMAT, payload[-_LOCATION_BYTES:]
    )
    return doc_id, variant, position - before, position + after


def _deduplicate_anchors(run: Iterable[Item], spans: list[Span]) -> Iterator[Item]:
    """Deduplicate anchors by suffix and left context, yielding the first and adding all duplicates to ``spans``.

    The span of the first occurrence is also added if it has any duplicates.
    """
    seen: dict[bytes, bytes | None] = {}
    for item in run:
        lcp, suffix, payload = item
        left_context = payload[:-_LOCATION_BYTES]
        if lcp < len(suffix):
            seen = {}
        if left_context in seen:
            spans += [
                _decode_span(duplicate, len(left_context), len(suffix))
                for duplicate in (seen[left_context], payload)
                if duplicate
            ]
            seen[left_context] = None
        else:
            seen[left_context] = payload
            yield item


def _merge_anchor_groups(
    group: list[list], other_group: list[list], after: int, length: int
) -> list[list]:
    """Merge two anchor groups whose suffixes share ``after`` bytes, updating each anchor's known repeat extent.

    An anchor is ``[left_context, location, before, after]``. Groups are sorted by reversed left context, so an
    anchor's longest backward match is always with a neighbour. Merging the smaller group into the larger one limits
    how often each anchor moves.
    """
    smaller, larger = sorted((group, other_group), key=len)
    for anchor in smaller:
        index = bisect_left(larger, anchor)
        for neighbour in larger[max(index - 1, 0) : index + 1]:
            before = common_prefix(anchor[0], neighbour[0])
            if before + after >= length:
                for matched in (anchor, neighbour):
                    matched[2:] = max(matched[2], before), max(matched[3], after)
        larger.insert(index, anchor)
    return larger


def _find_repeats_in_run(run: Iterable[Item], length: int) -> Iterator[Span]:
    """Yield the repeated span around each anchor, if any, by traversing the run's implicit suffix tree bottom-up."""
    core_len = core_length(length)
    stack: list[tuple[int, list[list]]] = []
    prev_payload = None
    for lcp, _, payload in chain(run, [(0, b"", b"")]):
        if lcp >= core_len or stack:
            group = [
                [prev_payload[:-_LOCATION_BYTES], prev_payload[-_LOCATION_BYTES:], 0, 0]
            ]
            while stack and stack[-1][0] >= lcp:
                depth, prev_group = stack.pop()
                group = _merge_anchor_groups(prev_group, group, depth, length)
            if lcp >= core_len:
                stack.append((lcp, group))
            else:
                yield from (
                    _decode_span(location, before, after)
                    for _, location, before, after in group
                    if after
                )
        prev_payload = payload


@dataclass(frozen=True)
class _MergeSort:
    """The stages of the multi-level merge sort.

    Level 0 has one range between each pair of adjacent splitters. Each higher level combines ``fan_out`` ranges.
    """

    length: int
    sorting: SortConfig
    splitters: Broadcast
    levels: int
    schema: pa.Schema

    def _rows(
        self, column_names: Sequence[str], rows: Sequence[tuple]
    ) -> pa.RecordBatch:
        columns = dict(zip(column_names, zip(*rows)))
        return pa.record_batch(
            [columns.get(name) or pa.nulls(len(rows)) for name in self.schema.names],
            self.schema,
        )

    def _send(
        self, run: Iterable[Item], run_id: int, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition a run into the ranges of ``level``. At level 0, all blocks of a range go to a single merger."""
        splitters = self.splitters.value
        fan_out = self.sorting.fan_out
        spans = []
        range_width = fan_out**level
        merger_id = run_id // fan_out if level else 0
        deduped_run = _deduplicate_anchors(run, spans)
        for range_id, items in groupby(
            deduped_run, lambda item: bisect_right(splitters, item[1]) // range_width
        ):
            yield self._rows(
                _BLOCK_COLUMNS,
                [(range_id, merger_id, suffix_runs.encode_block(list(items)))],
            )
        yield self._rows(_SPAN_COLUMNS, spans)

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = chain.from_iterable(map(_iter_suffixes, batches))
        while pending := list(islice(suffixes, self.sorting.run_suffixes)):
            # There are about as many runs as ranges. A content-based run ID is deterministic across task retries.
            run_id = xxhash.xxh3_64_intdigest(pending[0][1]) % (
                len(self.splitters.value) + 1
            )
            yield from self._send(
                suffix_runs.build_sorted_run(pending), run_id, self.levels - 1
            )

    def merge(
        self, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pass through the spans found so far, then merge the blocks of each range and merger, which are contiguous."""
        for batch in batches:
            is_span = batch["block"].is_null()
            yield batch.filter(is_span)
            if is_span.false_count:
                block_batches = chain([batch[is_span.true_count :]], batches)
                block_rows = (
                    row.as_py()
                    for block_batch in block_batches
                    for row in block_batch.select(_BLOCK_COLUMNS).to_struct_array()
                )
                for (_, merger_id), group in groupby(
                    block_rows, lambda row: (row["range"], row["merger"])
                ):
                    run = suffix_runs.merge(
                        [suffix_runs.decode_block(row["block"]) for row in group]
                    )
                    yield from (
                        self._send(run, merger_id, level - 1)
                        if level
                        else self._report(run)
                    )

    def _report(self, run: Iterable[Item]) -> Iterator[pa.RecordBatch]:
        duplicate_spans: list[Span] = []
        yield self._rows(
            _SPAN_COLUMNS,
            list(
                _find_repeats_in_run(
                    _deduplicate_anchors(run, duplicate_spans), self.length
                )
            ),
        )
        yield self._rows(_SPAN_COLUMNS, duplicate_spans)


def _find_frequent_cores(
    sample_df: DataFrame, length: int, config: SortConfig
) -> np.ndarray:
    """Return the hashes of the most frequent cores in the sample."""
    core_len = core_length(length)

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 * _CHUNK_BYTES):
            data, _ = raw_bytes(batch["text"])
            # Also hash the reversed bytes to distinguish cores whose 32-bit hashes collide.
            combined_hashes = core_hashes(data[::-1], core_len)[::-1].astype(
                np.int64
            ) << 32 | core_hashes(data, core_len)
            yield pa.record_batch(
                list(np.unique(combined_hashes, return_counts=True)), ["core", "times"]
            )

    counts_df = aggregate(
        sample_df.mapInArrow(count_cores, "core bigint, times bigint"),
        ["core"],
        times="sum(times)",
    )
    frequent_df = counts_df.filter(f"times >= {config.frequent_from}")
    top_df = frequent_df.orderBy(desc("times"), "core").limit(config.most_frequent)
    return top_df.select("core").toArrow()["core"].to_numpy().astype(np.uint32)


def _choose_splitters(anchors_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Return up to ``num_ranges - 1`` splitters that partition the given anchors' suffixes evenly."""
    partitioned_df = (
        anchors_df.select("head").distinct().repartitionByRange(num_ranges, "head")
    )
    lower_bounds_df = aggregate(
        extend(partitioned_df, part="spark_partition_id()"), ["part"], head="min(head)"
    )
    return sorted(lower_bounds_df.select("head").toArrow()["head"].to_pylist())[1:]


def find_repeated_spans(
    docs: DataFrame, length: int = 400, config: SortConfig = SortConfig()
) -> DataFrame:
    """Return ``start`` to ``end`` byte ranges per ``key`` that together cover exactly the repeated windows."""
    if length < 1 or config.fan_out < 2:
        raise ValueError("The length must be at least 1 and the fan-out at least 2")
    sc = docs.sparkSession.sparkContext
    texts_df = keyed_texts(docs)
    sample_df = materialize(
        texts_df.sample(config.sample_share, seed=0), "suffix-sample"
    )
    frequent_cores = sc.broadcast(_find_frequent_cores(sample_df, length, config))

    anchors_df = materialize(
        _find_anchors(texts_df, length, frequent_cores).drop("head"), "anchors"
    )
    repeated_cores_df = materialize(
        aggregate(anchors_df, ["core"], times="count(*)").filter("times > 1"),
        "shared-cores",
    )
    num_suffixes = repeated_cores_df.select(F.sum("times")).first()[0] or 0
    num_ranges = max(
        math.ceil(num_suffixes / config.run_suffixes), get_shuffle_partitions(docs)
    )
    splitters = _choose_splitters(
        _find_anchors(sample_df, length, frequent_cores).join(
            repeated_cores_df, "core", "semi"
        ),
        num_ranges,
    )

    num_levels = next(
        depth for depth in count(1) if config.fan_out**depth > len(splitters)
    )
    # Use the same fan-out at every level so each merge processes about one run's worth of suffixes.
    config = replace(
        config,
        fan_out=next(width for width in count(2) if width**num_levels > len(splitters)),
    )
    sorter = _MergeSort(
        length,
        config,
        sc.broadcast(splitters),
        num_levels,
        arrow_schema(_SORT_ROW_SCHEMA),
    )

    candidates_df = extend(
        anchors_df.join(repeated_cores_df, "core", "semi"), key="struct(id, variant)"
    )
    doc_anchors_df = aggregate(
        candidates_df,
        ["key"],
        anchors="sort_array(collect_set(struct(position, before, after)))",
    )
    # Sort by key so a retried task produces the same runs even if its rows arrive in a different order.
    rows_df = (
        texts_df.join(doc_anchors_df.hint("merge"), "key")
        .sortWithinPartitions("key")
        .mapInArrow(sorter.first_runs, _SORT_ROW_SCHEMA)
    )
    for level in reversed(range(num_levels)):
        partition_expr = f"CAST(pmod(coalesce(range * {config.fan_out**level} + merger, xxhash64(id, start)), {num_ranges}) AS INT)"
        shuffled_df = rows_df.repartitionById(
            num_ranges, expr(partition_expr)
        ).sortWithinPartitions("range", "merger")
        rows_df = shuffled_df.mapInArrow(
            lambda batches, level=level: sorter.merge(level, batches), _SORT_ROW_SCHEMA
        )
    return project(rows_df, ["start", "end"], key="struct(id, variant)")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, removed_spans = batch["text"].cast(pa.binary()).to_pylist(), [
            [] for _ in range(len(batch))
        ]
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = (
                column.to_numpy() for column in batch["spans"][row].values.flatten()
            )
            max_ends = np.maximum.accumulate(ends)
            gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
            starts, ends = (
                starts[np.append(0, gaps + 1)].tolist(),
                max_ends[np.append(gaps, -1)].tolist(),
            )
            removed_spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][low:high] for low, high in zip([0, *ends], [*starts, None])
            )
        spans = pa.array(
            removed_spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": pa.array(texts, pa.binary()),
                "removed": spans,
            }
        )


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, config: SortConfig = SortConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` UTF-8 bytes, maximal ``removed`` spans, ``n_bytes`` and ``n_removed``.

    A byte is removed if it falls in a ``length``-byte window that also occurs elsewhere, either in the same text
    (overlaps included) or in any other row (even one with the same ID). All occurrences are removed, including the
    first, and a span boundary may split a multi-byte character. Null text is treated as empty, and texts shorter than
    ``length`` are unchanged.
    """
    repeats_df = find_repeated_spans(docs, length, config)
    spans_df = aggregate(
        repeats_df, ["key"], spans="sort_array(collect_set(struct(start, end)))"
    )
    # This join reuses the shuffle of the texts from the join that fetched the suffixes.
    joined_df = extend(
        keyed_texts(docs).join(spans_df.hint("merge"), "key", "left"),
        doc_id="CAST(doc_id AS BIGINT)",
    )
    schema = (
        "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
    )
    deduped_df = joined_df.mapInArrow(_remove_spans, schema)
    result_df = extend(
        deduped_df,
        n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
    )
    return extend(result_df, n_bytes="length(kept) + n_removed")
