"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks of bits, least significant first. Level 0 stores the first chunk of every value, level 1
the second chunk of the values that need one, and so on. A continuation bitmap marks the values that extend to the next
level, and the rank of a value's bit (the number of set bits before it) is its position in that level. Reading a value
therefore takes a few operations per level and does not decode any other value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

LEVEL_TYPE = "struct<width: int, chunks: binary, continues: binary, ranks: binary>"

# Number of 64-bit bitmap words covered by each 32-bit count in the rank directory.
RANK_WORDS = 8

_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")
_BITS_PER_FLAG = 1 + 32 / (64 * RANK_WORDS)


@dataclass(frozen=True)
class Level:
    """One level of the encoding.

    ``chunks`` packs ``width`` bits per value. On the last level, ``continues`` and ``ranks`` are empty.
    """

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> Level:
        chunks = np.frombuffer(row["chunks"], _WORD)
        continues = np.frombuffer(row["continues"], _WORD)
        return cls(row["width"], chunks, continues, np.frombuffer(row["ranks"], _COUNT))

    def to_row(self) -> dict:
        return {
            name: value if name == "width" else value.tobytes()
            for name, value in vars(self).items()
        }

    def chunk_at(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, _WORD, self.chunks, strides=1
        )
        bit_offsets = positions * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        ).astype(np.uint32) & (1 << self.width) - 1

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.continues[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the values before each position that continue to the next level."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        counts = self.ranks[word_idx // RANK_WORDS].astype(np.int64) + np.bitwise_count(
            self.continues[word_idx] & low_mask
        )
        for offset in range(1, RANK_WORDS):
            counts += np.bitwise_count(self.continues[word_idx - offset]) * (
                offset <= word_idx % RANK_WORDS
            )
        return counts


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of ``values``."""
    bit_length_counts = np.bincount(np.frexp(values | 1)[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        n_values = int(bit_length_counts[low + 1 :].sum())
        options = [(n_values * (max_bits - low), [max_bits - low])]
        for high in range(low + 1, max_bits):
            options.append(
                (
                    n_values * (high - low + _BITS_PER_FLAG) + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(options)
    return best[0][1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 chunks into ``width`` words.

    A trailing padding word lets any chunk be read with a single 8-byte load.
    """
    columns = np.ascontiguousarray(
        _pad_to_multiple(chunks, 64).reshape(-1, 64).T, _WORD
    )
    words = np.zeros((width, columns.shape[1]), _WORD)
    for i, column in enumerate(columns):
        word_idx, shift = divmod(i * width, 64)
        words[word_idx] |= column << shift
        if shift + width > 64:
            words[word_idx + 1] |= column >> 64 - shift
    return np.pad(words.T.ravel(), (0, 1))


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned 32-bit values, using the optimal chunk widths by default."""
    remaining = values.astype(np.uint32)
    *inner_widths, last_width = widths or optimal_widths(remaining)
    levels = []
    for width in inner_widths:
        high_bits = remaining >> width
        continues = high_bits > 0
        bitmap = np.packbits(
            _pad_to_multiple(continues, 64 * RANK_WORDS), bitorder="little"
        ).view(_WORD)
        popcounts = np.bitwise_count(bitmap).reshape(-1, RANK_WORDS).sum(axis=1)
        ranks = (popcounts.cumsum() - popcounts).astype(_COUNT)
        levels.append(
            Level(width, _pack_bits(remaining & (1 << width) - 1, width), bitmap, ranks)
        )
        remaining = high_bits.compress(continues)
    if int(remaining.max(initial=0)) >> last_width:
        raise ValueError(
            f"Some values need more than {sum(inner_widths) + last_width} bits"
        )
    return [
        *levels,
        Level(
            last_width,
            _pack_bits(remaining, last_width),
            np.empty(0, _WORD),
            np.empty(0, _COUNT),
        ),
    ]


def access(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Look up the values at arbitrary positions using the rank directories."""
    level, *next_levels = levels
    indices = np.asarray(positions, np.int64)
    values = level.chunk_at(indices)
    if next_levels:
        continued = np.flatnonzero(level.continues_at(indices))
        values[continued] |= (
            access(next_levels, level.rank(indices[continued])) << level.width
        )
    return values


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values sequentially, which requires no rank lookups."""
    level, *next_levels = levels
    values = level.chunk_at(np.arange(count))
    if next_levels:
        continued = np.flatnonzero(
            np.unpackbits(level.continues.view(np.uint8), bitorder="little").view(bool)
        )
        values[continued] |= decode(next_levels, len(continued)) << level.width
    return values
