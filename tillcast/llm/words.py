"""Vectorized word splitting and hashing for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.batches import byte_lengths

# The increment and multipliers of the SplitMix64 generator, all odd.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of ``n_texts`` texts, in order. Word ``i`` is ``vocabulary[ids[i]]``, in text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_non_empty = (byte_lengths(encoded.dictionary) > 0)[ids]
        return cls(
            encoded.dictionary,
            ids[is_non_empty],
            pc.list_parent_indices(word_lists).to_numpy()[is_non_empty],
            len(word_lists),
        )

    def counts(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum an integer or boolean value, given per vocabulary entry, over the words of each text."""
        weights = vocab_values.cast(pa.float64()).to_numpy()[self.ids]
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike word ids, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    return EncodedWords.from_lists(pc.ascii_split_whitespace(texts))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _STEP
    mixed = (mixed ^ mixed >> 30) * _FIRST_MIX
    mixed = (mixed ^ mixed >> 27) * _SECOND_MIX
    return mixed ^ mixed >> 31


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    window_count = max(len(hashes) - width + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, width):
        combined ^= combined >> 29
        combined *= _STEP
        combined += hashes[offset : offset + window_count]
    return combined
