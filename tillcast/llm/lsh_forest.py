"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), represented as sorted rows.

Each tree assigns a set a path of MinHash labels. Two sets share a label with probability equal to their Jaccard
similarity, so the longer the common prefix of two paths, the more similar the sets are likely to be. Sorting makes
the paths with the longest common prefix adjacent, so the trees never need to be built explicitly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.batches import (
    to_list_array,
    counts_to_offsets,
    slice_bounds,
    to_struct_array,
)
from tillcast.llm.documents import KEY_TYPE
from tillcast.llm.words import mix_hash64

PATHS_TYPE = "array<struct<region: bigint, rest: bigint>>"

_LABEL_BITS = 8
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest with ``depth`` labels per path.

    Paths that share their first ``least_depth`` labels form a region (an LSH bucket). Two sets with similarity ``s``
    share no region with probability ``(1 - s**least_depth) ** trees``: with the defaults, 3e-6 at 0.8 and 2e-8 at 0.85.
    Each tree yields up to ``neighbours`` candidates per set.
    """

    trees: int = 24
    depth: int = 8
    least_depth: int = 4
    neighbours: int = 2
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.depth - self.least_depth < 64 // _LABEL_BITS:
            raise ValueError(
                f"The depth must exceed the least depth by 0 to {64 // _LABEL_BITS - 1}"
            )

    def paths(self, sets: Sequence[np.ndarray]) -> pa.ListArray:
        """Compute each set's path in each tree.

        ``region`` hashes the tree index and the first ``least_depth`` labels, and ``rest`` packs the remaining labels.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        minhashes = self._minima(
            [shingles for shingles in sets if len(shingles)]
        ).reshape(-1, self.trees, self.depth)
        region = np.broadcast_to(mix_hash64(np.arange(self.trees)), minhashes.shape[:2])
        suffix = np.zeros_like(region)
        for level in range(self.depth):
            if level < self.least_depth:
                region = mix_hash64(region + minhashes[..., level])
            else:
                suffix = (
                    suffix << _LABEL_BITS
                    | mix_hash64(minhashes[..., level]) >> 64 - _LABEL_BITS
                )
        paths = to_struct_array(
            region=region.ravel().view(np.int64), rest=suffix.ravel().view(np.int64)
        )
        return to_list_array(paths, self.trees * (sizes > 0))

    def _minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, using multiplication by seeded odd numbers as the permutations."""
        multipliers = (
            np.random.SeedSequence(self.seed).generate_state(
                self.trees * self.depth, np.uint32
            )
            | 1
        )
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        minhashes = np.empty((len(multipliers), len(sets)), np.uint32)
        for chunk in slice_bounds(sizes, _SHINGLE_BATCH_SIZE):
            shingles, starts = (
                np.concatenate(sets[chunk]).astype(np.uint32) | 1,
                counts_to_offsets(sizes[chunk])[:-1],
            )
            for minhash_row, multiplier in zip(minhashes, multipliers):
                minhash_row[chunk] = np.minimum.reduceat(shingles * multiplier, starts)
        return minhashes.T

    def _shared_labels(
        self, region: np.ndarray, suffix: np.ndarray, other_idx: np.ndarray
    ) -> np.ndarray:
        """Return each path's common prefix length with the path at ``other_idx``, or 0 if that is not in its region."""
        clipped_idx = other_idx.clip(0, len(region) - 1)
        diff_bits = suffix ^ suffix[clipped_idx]
        n_matching = sum(
            diff_bits >> level * _LABEL_BITS == 0
            for level in range(self.depth - self.least_depth)
        )
        return np.where(
            (clipped_idx == other_idx) & (region == region[clipped_idx]),
            self.least_depth + n_matching,
            0,
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.array(
            [sign * step for step in range(1, self.neighbours + 1) for sign in (-1, 1)]
        )
        for batch in filter(len, batches):
            region, suffix = batch["region"].to_numpy(), batch["rest"].to_numpy()
            candidates = np.arange(len(batch))[:, None] + offsets
            prefix_lens = np.column_stack(
                [self._shared_labels(region, suffix, column) for column in candidates.T]
            )

            # The first and last regions may span batches, so keep their rows even if they have no neighbours here.
            rows = np.flatnonzero(
                prefix_lens.any(axis=1) | (region == region[0]) | (region == region[-1])
            )
            nearest = np.argsort(-prefix_lens[rows], axis=1, kind="stable")[
                :, : self.neighbours
            ]
            depths, selected = (
                np.take_along_axis(values[rows], nearest, axis=1)
                for values in (prefix_lens, candidates)
            )
            neighbours = to_struct_array(
                other=batch["node"].take(selected[depths > 0]), depth=depths[depths > 0]
            )
            yield batch.select(["region", "node"]).take(rows).append_column(
                "near", to_list_array(neighbours, (depths > 0).sum(1))
            )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Find candidate neighbours, given a DataFrame with ``node`` and ``paths`` columns.

        Returns each ``region`` that a ``node`` may share with other nodes, with its nearest neighbours in ``near``.

        The search depth adapts to the region: a node backtracks along its path only as far as needed to find its
        neighbours, which is very little in dense regions. Paths are range-partitioned, so a skewed region is split
        across many tasks.
        """
        sort_cols = ["region", "rest", "node"]
        paths = (
            signatures.selectExpr("node", "inline(paths)")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        schema = f"region bigint, node {KEY_TYPE}, near array<struct<other: {KEY_TYPE}, depth: bigint>>"
        return paths.mapInArrow(self._walk, schema)
