"""Encode texts with a ``tokenizers`` tokenizer file, caching the token ids of each distinct pre-token.

A tokenizer first splits a text into pre-tokens and never merges across them. Texts are therefore split at guaranteed
pre-token boundaries, and the ids of the pieces are cached, since a few pieces make up most of any corpus.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.batches import (
    byte_lengths,
    to_list_array,
    counts_to_offsets,
    raw_bytes,
)

REMEMBERED_PIECES = 1_500_000
REMEMBERED_BYTES = 48_000_000

# Characters of context, on either side, that determine whether a text is split before a given character.
SPLIT_CONTEXT = 1

_PIECES_PER_CALL = 10_000
_WORDS_PER_CALL = 128

# One whitespace character followed by a Latin-script word. Concatenated in any order, such pieces split back at the
# same boundaries, and they contain no combining marks, which normalization could reorder.
_PLAIN_WORD_PATTERN = r"^[ \t\n][!-~\x{c0}-\x{24f}]+$"


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_BLANK = _build_byte_mask(b" \t\n")
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")
# In UTF-8, every whitespace character starts with one of these bytes.
_MAY_START_SPACE = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# Probe inputs for checking that a tokenizer returns the same ids with and without pre-splitting.
_PROBE_WORDS = (
    "a",
    "Word",
    "it's",
    "12",
    "é",
    "e\u0301",
    "ΟΣ",
    "字",
    ".",
    "?!",
    "'",
    "\xa0",
    "",
)
_PROBE_SEPARATORS = (" ", "  ", "\n", "\n\n", " \n", "\r\n", "\t", ". ", ",")


@dataclass(frozen=True)
class TokenizedPieces:
    """Texts split into pieces. Text ``i`` spans ``strings[offsets[i]:offsets[i + 1]]``; ``ids`` has a list per piece."""

    strings: pa.Array
    offsets: np.ndarray
    ids: pa.ListArray

    def ids_per_text(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.ids.offsets.take(self.offsets), self.ids.values
        )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the space, tab or newline that ends a whitespace run, and between a letter and a punctuation mark.

    Returns the pieces, all non-empty, and each text's offset into them.
    """
    data, text_offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_text_end = is_boundary[candidates + 1]
    is_boundary[candidates] |= (
        _IS_BLANK[curr_byte] & ~_MAY_START_SPACE[next_byte] & ~is_text_end
        | _IS_LETTER[prev_byte] & _IS_PUNCTUATION[curr_byte]
    )
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


class PieceEncoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Without special tokens the post-processor adds no ids, but it would trim whitespace from the token offsets.
        self._tokenizer.post_processor = None
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        self.can_cut = self._agrees_on_probes()

    def encode(self, texts: pa.Array) -> TokenizedPieces:
        """Encode non-null texts. If the tokenizer merges across split boundaries, each text is a single piece."""
        if self.can_cut:
            return self._encode_cut(texts)
        return TokenizedPieces(
            texts, counts_to_offsets(np.ones(len(texts), int)), self._encode_each(texts)
        )

    def _agrees_on_probes(self) -> bool:
        probes = pa.array(
            map("".join, product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS))
        )
        return self._encode_cut(probes).ids_per_text().equals(self._encode_each(probes))

    def _forget_rare(self) -> None:
        """Evict the least frequently used pieces down to half capacity, and halve the counts so stale entries age out."""
        most_used = np.argsort(-self._uses, kind="stable")[: REMEMBERED_PIECES // 2]
        retained = most_used[
            byte_lengths(self._known)[most_used].cumsum() <= REMEMBERED_BYTES // 2
        ]
        self._known, self._known_ids = self._known.take(retained), self._known_ids.take(
            retained
        )
        self._uses = self._uses[retained] // 2

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        id_chunks = [self._known_ids[:0]]
        for start in range(0, len(strings), _PIECES_PER_CALL):
            batch = (
                strings[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return pa.concat_arrays(id_chunks)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in concatenated batches, and assign each token id to the word in which the token starts."""
        word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids, token_starts = [], [word_offsets[:0]]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            text = "".join(strings[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts.append(
                word_offsets[start]
                + np.fromiter(
                    map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
                )
            )
        return to_list_array(
            np.array(ids, np.int32),
            np.diff(np.searchsorted(np.concatenate(token_starts), word_offsets)),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating plain words because the library's per-text overhead costs as much as a word."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                self._encode_joined(pieces.take(plain_indices)),
                self._encode_each(pieces.take(other_indices)),
            ]
        )
        return ids.take(
            np.argsort(np.concatenate([plain_indices, other_indices]), kind="stable")
        )

    def _encode_cut(self, texts: pa.Array) -> TokenizedPieces:
        if (
            len(self._known) > REMEMBERED_PIECES
            or self._known.nbytes > REMEMBERED_BYTES
        ):
            self._forget_rare()
        pieces, offsets = pretokenize(texts)
        distinct = pieces.dictionary_encode()

        # Build the hash table on this batch's distinct pieces, the smaller side, and probe it with the cached pieces.
        matches = pc.index_in(self._known, distinct.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = distinct.dictionary.take(cache_misses)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(new_pieces)]
        )
        self._known = pa.concat_arrays([self._known, new_pieces])
        self._uses = np.pad(
            self._uses + (matches >= 0), (0, len(new_pieces)), constant_values=1
        )
        return TokenizedPieces(
            pieces,
            offsets,
            self._known_ids.take(cache_indices[distinct.indices.to_numpy()]),
        )


class SharedTokenizer:
    """A tokenizer file, a few megabytes at most, that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encoder(self) -> PieceEncoder:
        """Return this worker's encoder. It is stored in the broadcast value so that later tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs a worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = PieceEncoder(state["definition"])
        return state["encoder"]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
