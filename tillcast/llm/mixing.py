"""Mix sources to target weights and split the result into shards that each resemble a random sample of the mix.

1. Each source gets a word budget. Its documents are concatenated in a seeded order, repeated until the budget is met,
   and that sequence is split into blocks. The number of blocks is the source's exact quota.
2. A binary tree over the shards splits the quotas. Each node divides its blocks between its two children with a
   multivariate hypergeometric sample, which matches the distribution of a global shuffle. Each sample is seeded by the
   node's position, so every shard computes its own allocation independently by traversing from the root.
3. A shard's allocation from a source is a range of draw indices. A keyed permutation maps those to blocks, so no block
   is used twice. Documents are shuffled within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillcast.llm.batches import raw_bytes, make_text_udf
from tillcast.llm.documents import KEY_EXPR, ROW_STRUCT_EXPR, unpack_rows
from tillcast.llm.words import mix_hash64
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sizes import get_shuffle_partitions, estimate_task_count
from tillcast.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Every tree node holds a count per source, so the number of sources must stay small. Larger inputs are rejected.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler only supports populations below this size.
_MAX_EXACT_POPULATION = 10**9

_POSITION_COLUMNS = ["key", "origin"]
_ORIGIN_EXPR = "named_struct('name', CAST(source AS STRING))"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``volume`` scales the corpus word count, and ``most_epochs`` caps the passes over any source."""

    volume: float = 1.0
    most_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42


def allocate_word_budgets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to sources with capacity."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    limits = [Fraction(config.most_epochs) * size for size in sizes]
    remaining_words = Fraction(config.volume) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    for source_idx in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        targets[source_idx] = min(
            limits[source_idx], remaining_words * weights[source_idx] / remaining_weight
        )
        remaining_words -= targets[source_idx]
        remaining_weight -= weights[source_idx]
    return [float(target) for target in targets]


def _sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    If the population exceeds NumPy's limit, the largest categories use a normal approximation. Totals stay exact.
    """
    counts, sampled, total = counts.copy(), np.zeros_like(counts), int(counts.sum())
    for category in (
        np.argsort(-counts, kind="stable") if total >= _MAX_EXACT_POPULATION else ()
    ):
        count = int(counts[category])
        prob = count / total
        approx = rng.normal(
            n_draws * prob,
            math.sqrt(n_draws * prob * (1 - prob) * (total - n_draws) / (total - 1)),
        )
        sampled[category] = min(
            max(round(approx), 0, n_draws - (total - count)), count, n_draws
        )
        counts[category], total, n_draws = (
            0,
            total - count,
            n_draws - int(sampled[category]),
        )
        if total < _MAX_EXACT_POPULATION:
            break
    return sampled + rng.multivariate_hypergeometric(counts, n_draws)


def shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's first draw index and draw count per source. Shard sizes differ by at most one block."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = _sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            counts,
            total * middle // n_shards - total * low // n_shards,
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map indices through a seeded permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(seed).generate_state(4, np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for key in round_keys:
            left, right = right, left ^ mix_hash64(right ^ key) & mask
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(texts)
    is_whitespace = (data == 32) | (data >= 9) & (data <= 13)
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(follows_boundary[:-1] & ~is_whitespace), offsets
            )
        )
    )


class CorpusMix:
    """A weighted mix of a table with ``doc_id``, ``text`` and ``source``, deterministic for a given input and config.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the list of sources, sorted by
    code point with null last. Sources without a weight are excluded. Null is treated as a separate source.

    Documents are never split, so a source misses its target by at most half its longest document. No document is
    repeated until every document in its source has been sampled once. Texts without words, including nulls, are never
    sampled. Duplicate rows each count, and are sampled together as if they were one longer document.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
    ):
        self._docs, self._recipe = docs, config
        keyed_df = project(docs, ["doc_id", "text"], key=KEY_EXPR, origin=_ORIGIN_EXPR)
        counted_df = keyed_df.withColumn(
            "size", make_text_udf(_count_words, "bigint")("text")
        )
        doc_sizes_df = materialize(counted_df.drop("text"), "mix-sizes")

        source_rows = (
            aggregate(doc_sizes_df, ["origin"], size="sum(size)")
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(source_rows) > MAX_SOURCES:
            raise ValueError(
                f"A mix can have at most {MAX_SOURCES} sources; group them first"
            )
        sizes = {row["origin"]["name"]: row["size"] for row in source_rows}
        names = sorted(sizes, key=lambda name: (name is None, name))
        weights = weights(names) if callable(weights) else weights
        targets = allocate_word_budgets(
            [sizes[name] for name in names],
            [weights.get(name, 0) for name in names],
            config,
        )

        self.quotas = np.array(
            [math.ceil(target / config.block_words) for target in targets], np.int64
        )
        self.shards = math.ceil(self.quotas.sum() / config.shard_blocks)
        sources_table = pa.table(
            {
                "source": pa.array(names, pa.string()),
                "source_no": pa.array(range(len(names)), pa.int64()),
                "source_size": pa.array([sizes[name] for name in names], pa.int64()),
                "target": pa.array(targets, pa.float64()),
            }
        )
        sources_df = extend(
            docs.sparkSession.createDataFrame(sources_table), origin=_ORIGIN_EXPR
        )
        self._sized = doc_sizes_df.join(broadcast(sources_df), "origin")

    def _blocks(self) -> DataFrame:
        """Assign every ``block`` of every source to a ``shard``."""
        quotas = self.quotas
        n_shards = self.shards
        seed = self._recipe.seed

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                offsets, counts = shard_draws(quotas, n_shards, shard, seed)
                sampled_sources = np.flatnonzero(counts)
                blocks = [
                    permute_indices(
                        offsets[i] + np.arange(counts[i]), int(quotas[i]), [seed, i]
                    )
                    for i in sampled_sources
                ]
                source_ids = np.repeat(sampled_sources, counts[sampled_sources])
                columns = [
                    source_ids,
                    np.concatenate(blocks),
                    np.full_like(source_ids, shard),
                ]
                yield pa.record_batch(columns, ["source_no", "block", "shard"])

        shard_ids_df = self._docs.sparkSession.range(n_shards)
        return shard_ids_df.mapInArrow(
            assign_blocks, "source_no bigint, block bigint, shard bigint"
        )

    def _laid_out(self) -> DataFrame:
        """Return each document with the offset of its ``middle`` word in its source's seeded order.

        The running sum is computed per hash range, so no task holds more than a small fraction of a source.
        """
        group_cols = [*_POSITION_COLUMNS, "source_no", "source_size", "target"]
        unique_docs_df = aggregate(
            self._sized.filter("size > 0 AND target > 0"), group_cols, words="sum(size)"
        )
        bucket_width = 2**63 // (8 * get_shuffle_partitions(unique_docs_df))
        hashed_df = extend(unique_docs_df, lot=f"xxhash64({self._recipe.seed}, key)")
        bucketed_df = extend(hashed_df, stretch=f"lot DIV {bucket_width}")
        bucket_totals_df = aggregate(
            bucketed_df, ["source_no", "stretch"], total="sum(words)"
        )
        offset_expr = (
            "sum(total) OVER (PARTITION BY source_no ORDER BY stretch) - total"
        )
        with_offsets_df = bucketed_df.join(
            project(bucket_totals_df, ["source_no", "stretch"], before=offset_expr),
            ["source_no", "stretch"],
        )
        running_sum_expr = (
            "sum(words) OVER (PARTITION BY source_no, stretch ORDER BY lot, key)"
        )
        return extend(
            with_offsets_df, middle=f"before + {running_sum_expr} - words / 2"
        )

    def placements(self) -> DataFrame:
        """Return one row per document use: ``key``, ``origin``, ``epoch``, ``shard`` and the sort key ``turn``."""
        config = self._recipe
        epochs_df = extend(
            self._laid_out(),
            epoch=f"explode(sequence(0, {math.ceil(config.most_epochs) - 1}))",
        )
        sampled_df = extend(epochs_df, position="epoch * source_size + middle").filter(
            "position < target"
        )
        with_blocks_df = extend(
            sampled_df, block=f"floor(position / {config.block_words})"
        )
        # Force a sort-merge join: Spark would estimate the blocks table's size from the shard count and broadcast it.
        sharded_df = with_blocks_df.join(
            self._blocks().hint("merge"), ["source_no", "block"]
        )
        return project(
            sharded_df,
            [*_POSITION_COLUMNS, "epoch", "shard"],
            turn=f"xxhash64({config.seed}, shard, epoch, key, origin)",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, sampled words (``taken``) and assigned ``shards``."""
        doc_shards_df = aggregate(
            self.placements(),
            _POSITION_COLUMNS,
            shards="sort_array(collect_list(shard))",
        )
        joined_df = extend(
            self._sized.join(doc_shards_df, _POSITION_COLUMNS, "left"),
            shards="coalesce(shards, array())",
        )
        usage_df = extend(joined_df, taken="size * size(shards)")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "shards"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, once per use, ordered by shard and shuffled within each shard."""
        rows_df = project(
            self._docs, key=KEY_EXPR, origin=_ORIGIN_EXPR, row=ROW_STRUCT_EXPR
        ).join(self.placements(), _POSITION_COLUMNS)
        n_partitions = math.ceil(
            estimate_task_count(self._docs) * max(self._recipe.volume, 1)
        )
        return unpack_rows(
            rows_df.repartitionByRange(
                n_partitions, "shard", "turn"
            ).sortWithinPartitions("shard", "turn")
        )
