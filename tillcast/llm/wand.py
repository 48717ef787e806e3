"""Block-max WAND (Ding and Suel, 2011): find all entries of an inverted index that score at or above a threshold.

The search is vectorized: all queries advance one step per iteration, using a few array operations over their cursors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSTINGS_PER_BLOCK = 16

# Weights are stored as fixed-point integers with this scale, so upper bounds and scores sum exactly.
SCORE_SCALE = 1 << 24


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def _assign_run_ids(starts: np.ndarray, length: int) -> np.ndarray:
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=length))


@dataclass(frozen=True)
class BlockMaxIndex:
    """The concatenated posting lists of all ``terms``, each sorted by entry and terminated by the sentinel ``end``.

    A cursor is an index into these arrays. ``keys`` is globally sorted, so one binary search advances any term's cursors.
    """

    terms: np.ndarray
    list_starts: np.ndarray
    end: int
    keys: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    list_max: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> BlockMaxIndex:
        """Index one or more postings. Entries must be small non-negative integers, and (term, entry) pairs unique."""
        distinct_terms, term_ids = np.unique(terms, return_inverse=True)
        end = int(entries.max()) + 1
        keys = np.concatenate(
            [
                term_ids * (end + 1) + entries,
                np.arange(len(distinct_terms)) * (end + 1) + end,
            ]
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.pad(
            np.ceil(weights * SCORE_SCALE).astype(np.int64), (0, len(distinct_terms))
        )[order]
        term_ids, entries = np.divmod(keys, end + 1)

        list_starts = _find_run_starts(term_ids)
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - list_starts[term_ids]) % POSTINGS_PER_BLOCK == 0
        )
        block_ids = _assign_run_ids(block_starts, len(keys))
        return cls(
            distinct_terms,
            list_starts,
            end,
            keys,
            entries,
            weights,
            list_max=np.maximum.reduceat(weights, list_starts)[term_ids],
            block_max=np.maximum.reduceat(weights, block_starts)[block_ids],
            block_last=np.maximum.reduceat(entries, block_starts)[block_ids],
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the index, or -1 if it is not indexed."""
        return pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first entry in its posting list that is at or after its target."""
        return np.searchsorted(
            self.keys,
            self.keys[cursors] - self.entries[cursors] + np.minimum(targets, self.end),
        )

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that reaches a positive threshold, given distinct (query, term id) pairs."""
        min_score = int(threshold * SCORE_SCALE)
        results = []
        cursors = self.list_starts[term_ids]
        while len(cursors):
            order = np.argsort(
                queries * self.end + self.entries[cursors], kind="stable"
            )
            queries, cursors = queries[order], cursors[order]
            entries, starts = self.entries[cursors], _find_run_starts(queries)
            run_ids = _assign_run_ids(starts, len(queries))

            # The pivot is the first entry at which the cumulative upper bound of the query's lists reaches the threshold.
            upper_bounds = np.cumsum(self.list_max[cursors])
            upper_bounds -= (upper_bounds - self.list_max[cursors])[starts][run_ids]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= min_score, entries, self.end), starts
            )[run_ids]
            has_pivot = pivots < self.end
            if not has_pivot.any():
                break
            queries, cursors, entries, pivots = (
                values[has_pivot] for values in (queries, cursors, entries, pivots)
            )
            starts = _find_run_starts(queries)
            up_to_pivot = entries <= pivots
            run_ids = _assign_run_ids(starts, len(queries))
            cursors[up_to_pivot] = self._seek(cursors[up_to_pivot], pivots[up_to_pivot])

            # Block maxima give a tighter bound. If it is below the threshold, so is every entry until the first block ends.
            is_candidate = (
                np.add.reduceat(self.block_max[cursors] * up_to_pivot, starts)
                >= min_score
            )
            scored_indices = np.flatnonzero(
                is_candidate[run_ids] & (self.entries[cursors] == pivots)
            )
            scores = np.bincount(
                run_ids[scored_indices],
                self.weights[cursors[scored_indices]],
                len(starts),
            )
            hits = scores >= min_score
            results += zip(
                queries[starts[hits]].tolist(),
                pivots[starts[hits]].tolist(),
                (scores[hits] / SCORE_SCALE).tolist(),
            )

            skip_targets = np.minimum.reduceat(
                np.where(up_to_pivot, self.block_last[cursors] + 1, entries), starts
            )
            targets = np.where(is_candidate, pivots[starts] + 1, skip_targets)[run_ids]
            cursors[up_to_pivot] = self._seek(
                cursors[up_to_pivot], targets[up_to_pivot]
            )
            is_active = self.entries[cursors] < self.end
            queries, cursors = queries[is_active], cursors[is_active]
        return results
