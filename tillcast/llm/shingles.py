"""Represent texts as sets of word shingles, each hashed to 64 bits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.batches import counts_to_offsets
from tillcast.llm.words import mix_hash64, split_words, hash_windows

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    offsets = counts_to_offsets(words.counts()).tolist()
    shingle_hashes = mix_hash64(hash_windows(word_hashes, shingle_size))

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return mix_hash64(hash_windows(word_hashes[start:end], max(end - start, 1)))
        sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(map(get_distinct_shingles, offsets, offsets[1:]))


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise set intersection sizes. Only the off-diagonal entries are meaningful."""
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    is_duplicate = members[order[1:]] == members[order[:-1]]
    if len(sets) == 2:
        return np.full((2, 2), is_duplicate.sum())

    # Multiply the incidence matrix (sets by shared members) by its transpose, one batch of columns at a time.
    equals_previous = np.append(False, is_duplicate)
    is_shared = equals_previous | np.append(is_duplicate, False)
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), columns[batch_slice][-1] - batch_start + 1), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - batch_start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
