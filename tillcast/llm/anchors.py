"""Minimizer sampling (winnowing) to select which suffixes to sort without missing any duplicate substring.

Each window of ``length`` bytes is anchored at the start of its minimizer: the k-gram, or core, with the smallest hash.
The choice depends only on the window's contents, so identical windows are anchored at the same relative offset, and
adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken, 2003).

Known high-frequency k-grams get the lowest priority (Jain et al., 2020). A window that extends beyond a passage shared
by many documents is then anchored outside that passage, which avoids comparing it with all the other copies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOT_BITS = 24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def core_length(window_length: int) -> int:
    """Return the k-gram length, a power of two near a sixth of the window length.

    Shorter k-grams produce fewer anchors but more spurious matches.
    """
    return 1 << max(window_length // 6, 1).bit_length() - 1


def core_hashes(data: np.ndarray, kgram_length: int) -> np.ndarray:
    """Compute a 32-bit hash of every run of ``kgram_length`` consecutive bytes."""
    hashes = (data + np.uint32(1)) * _HASH_MULTIPLIER
    width = 1
    while width < kgram_length:
        left = hashes[:-width]
        hashes = (left ^ left >> 15) * _HASH_MULTIPLIER + hashes[width:]
        width = 2 * width
    return (hashes ^ hashes >> 15) * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays of each anchor's ``text`` index, its ``position``, and the ``start`` and ``end`` of its windows."""

    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def build_frequent_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a boolean lookup table of the given k-gram hashes. False positives from collisions are harmless."""
    table = np.zeros(1 << SLOT_BITS, bool)
    table[hashes & (1 << SLOT_BITS) - 1] = True
    return table


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, is_frequent: np.ndarray
) -> Anchors:
    """Find the anchors of all windows contained in a single text. All positions are byte offsets into ``data``."""
    kgram_length = core_length(length)
    hashes = core_hashes(data, kgram_length)
    ranks = (
        hashes >> 1
        | is_frequent.take(hashes & (1 << SLOT_BITS) - 1).astype(np.uint32) << 31
    )
    keys = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    anchor_positions = _sliding_minimum(keys, length - kgram_length + 1).astype(
        np.int32
    )

    # Windows that cross a text boundary have no anchor.
    for end in offsets[1:-1].tolist():
        anchor_positions[max(end - length + 1, 0) : end] = -1
    run_bounds = np.flatnonzero(np.diff(anchor_positions, prepend=-1, append=-1))
    has_anchor = anchor_positions[run_bounds[:-1]] >= 0
    first_windows = run_bounds[:-1][has_anchor]
    last_windows = run_bounds[1:][has_anchor] - 1
    return Anchors(
        np.searchsorted(offsets, first_windows, "right") - 1,
        anchor_positions[first_windows],
        first_windows,
        last_windows + length,
    )
