"""Detect training documents that are contaminated with benchmark items.

The items are indexed with BM25. Each document passage is used as a query, block-max WAND retrieves all items that
score above a threshold, and each candidate's question and answer are then verified against the document. The index is
broadcast, so searching it does not shuffle any document text.

Terms are word bigrams, ignoring case and punctuation. Unigrams would make every passage scan the long posting lists
of the most common words, with no benefit when the goal is to detect copied text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tillcast.functions.literals import literal
from tillcast.llm.batches import (
    arrow_schema,
    to_list_array,
    counts_to_offsets,
    raw_bytes,
    make_text_udf,
    text_slices,
)
from tillcast.llm.documents import KEY_TYPE, keyed_rows, keyed_texts, unpack_rows
from tillcast.llm.key_filter import anti_join_keys
from tillcast.llm.wand import BlockMaxIndex
from tillcast.llm.words import split_words, hash_windows
from tillcast.operators.columns import aggregate, extend, project, stack
from tillcast.sources.scratch import materialize

K1, B = 1.2, 0.75

_MATCH_SCHEMA = f"key {KEY_TYPE}, item bigint, score double, question_overlap double, answer_overlap double"

# Lowercases ASCII letters and replaces ASCII punctuation with spaces.
_ASCII_FOLDING = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_NON_WORD_PATTERN = r"[^\pL\pN\pM]"
# Scripts written without spaces, where each character is tokenized as one word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings that determine when a document matches a benchmark item.

    A passage starts every ``stride`` words and is twice that long. Longer items are indexed in parts of at most
    ``stride`` words, so a copied part always fits within one passage. Scores are normalized by a part's score against
    itself, and every part that scores at least ``least_score`` is retrieved.

    Overlap is the fraction of a question's or answer's n-grams (n = ``run_words``) found in the document. A match is
    confirmed if both overlaps reach ``least_overlap``. A single overlap is enough if it reaches ``sole_overlap`` and
    that question or answer has at least ``sole_words`` words, which is too long to match by chance.

    Each broadcast index covers up to ``index_words`` words, at roughly 100 bytes per word. A larger benchmark is
    searched in multiple passes over the documents, with the same result.
    """

    stride: int = 64
    least_score: float = 0.3
    run_words: int = 3
    least_overlap: float = 0.5
    sole_overlap: float = 0.8
    sole_words: int = 13
    index_words: int = 1_000_000


def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text and return its word hashes. Words are lowercased sequences of letters and digits."""
    data, offsets = raw_bytes(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.tobytes().translate(_ASCII_FOLDING)
    )
    tokens = split_words(pa.StringArray.from_buffers(len(texts), *buffers))

    # Apply the more expensive Unicode rules to the vocabulary only. They may split a token into several words.
    vocab = pc.utf8_lower(tokens.vocabulary)
    needs_split = pc.match_substring_regex(
        vocab, f"{_NON_WORD_PATTERN}|{_UNSPACED_SCRIPT_PATTERN}"
    )
    spaced = pc.replace_substring_regex(
        vocab.filter(needs_split), _NON_WORD_PATTERN, " "
    )
    subtokens = split_words(
        pc.replace_with_mask(
            vocab,
            needs_split,
            pc.replace_substring_regex(spaced, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        )
    )
    words = to_list_array(subtokens.hashes().view(np.int64), subtokens.counts()).take(
        tokens.ids
    )
    return pa.ListArray.from_arrays(
        words.offsets.take(counts_to_offsets(tokens.counts())), words.values
    )


def _as_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _prepare_items(benchmark: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Deduplicate and tokenize the benchmark items, dropping those too short to verify.

    Returns ``item_id``, ``item`` (a hash of the item), ``words`` and ``n_question``.
    """
    has_answers = {"question", "answer"} <= set(
        benchmark.columns
    ) and "text" not in benchmark.columns
    text_exprs = (
        {"question": "question", "answer": "answer"}
        if has_answers
        else {"question": "text", "answer": "''"}
    )
    distinct_items = project(benchmark, ["item_id"], **text_exprs).distinct()
    word_hashes_udf = make_text_udf(word_hashes, "array<bigint>")
    keyed_items = extend(distinct_items, item="xxhash64(item_id, question, answer)")
    tokenized = keyed_items.withColumns(
        {name: word_hashes_udf(name) for name in text_exprs}
    )
    n_question = "size(question)" if has_answers else "size(question) DIV 2"
    items = project(
        tokenized,
        ["item_id", "item"],
        words="concat(question, answer)",
        n_question=n_question,
    )
    return materialize(
        items.filter(f"size(words) >= {max(config.run_words, 2)}"), "benchmark-items"
    )


def _build_postings(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Compute the BM25 ``weight`` per ``item``, ``part`` and ``term``, normalized to sum to 1 within each part."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [
                hash_windows(_as_uint64(words.values), 2).view(np.int64)
                for words in batch["words"]
            ]
            yield pa.record_batch(
                {"item": batch["item"], "terms": pa.array(terms, pa.list_(pa.int64()))}
            )

    item_terms = items.select("item", "words").mapInArrow(
        extract_bigrams, "item bigint, terms array<bigint>"
    )
    exploded = item_terms.selectExpr(
        "item", "size(terms) AS n_terms", "posexplode(terms) AS (place, term)"
    )
    part_terms = extend(
        exploded, part=f"place * ceil(n_terms / {config.stride}) DIV n_terms"
    )
    part_window = "OVER (PARTITION BY item, part)"
    counts = extend(
        aggregate(part_terms, ["item", "part", "term"], tf="count(*)"),
        length=f"sum(tf) {part_window}",
    )
    counts = materialize(counts, "benchmark-terms")

    n_parts, n_terms = aggregate(
        counts, parts="count(DISTINCT item, part)", terms="sum(tf)"
    ).first()
    term_idf = aggregate(
        counts,
        ["term"],
        idf=f"ln(1 + ({n_parts} - count(*) + 0.5D) / (count(*) + 0.5D))",
    )
    saturation = f"{literal(K1)} * ({literal(1 - B)} + {literal(B * n_parts / n_terms)} * length)"
    scored = extend(
        counts.join(term_idf, "term"),
        bm25=f"idf * tf * {literal(K1 + 1)} / (tf + {saturation})",
    )
    return project(
        scored, ["item", "part", "term"], weight=f"bm25 / sum(bm25) {part_window}"
    )


class _CandidateDocument:
    """Word hashes and cached n-grams of a document with at least one candidate item."""

    def __init__(self, words: np.ndarray):
        self._words, self._runs = words, {}

    def overlap(self, words: np.ndarray, ngram_size: int) -> float:
        """Return the fraction of the n-grams of ``words`` found in the document.

        A sequence shorter than ``ngram_size`` must match exactly.
        """
        width = min(ngram_size, len(words))
        if not width:
            return 1.0
        if width not in self._runs:
            self._runs[width] = np.sort(hash_windows(self._words, width))
        doc_ngrams = self._runs[width]
        item_ngrams = hash_windows(words, width)
        return float(
            np.mean(
                doc_ngrams.searchsorted(item_ngrams, "right")
                > doc_ngrams.searchsorted(item_ngrams)
            )
        )


def _retrieve_candidates(
    words: pa.ListArray, index: BlockMaxIndex, config: DecontaminationConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(text index, index entry, score)`` for every passage match that scores at least ``least_score``."""
    offsets = words.offsets.to_numpy()
    stride = config.stride
    terms = index.term_numbers(hash_windows(_as_uint64(words.values), 2).view(np.int64))
    positions = np.flatnonzero(terms >= 0)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    within_text = positions + 1 < offsets[text_indices + 1]
    positions = positions[within_text]
    text_indices = text_indices[within_text]

    # Passages overlap: a word belongs to the passage that starts in its stride and to the previous one.
    passage_offsets = counts_to_offsets(np.diff(offsets) // stride + 1)
    stride_indices = (positions - offsets[text_indices]) // stride
    passage_terms = (passage_offsets[text_indices] + stride_indices) << 32 | terms[
        positions
    ]
    pairs = np.sort(
        np.concatenate([passage_terms, passage_terms[stride_indices > 0] - (1 << 32)])
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    for passage, entry, score in index.search(
        pairs >> 32, pairs & 0xFFFFFFFF, config.least_score
    ):
        yield int(np.searchsorted(passage_offsets, passage, "right")) - 1, entry, min(
            score, 1.0
        )


def _search(
    texts: DataFrame,
    items: DataFrame,
    postings: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Broadcast an index of the given items and return the verified matches from one pass over all texts."""
    spark = texts.sparkSession
    items = items.select("item", "words", "n_question").toArrow().sort_by("item")
    postings = postings.toArrow()
    if not len(items):
        return spark.createDataFrame([], _MATCH_SCHEMA)
    item_rows = np.searchsorted(items["item"].to_numpy(), postings["item"].to_numpy())
    parts, entries = np.unique(
        item_rows << 32 | postings["part"].to_numpy(), return_inverse=True
    )
    index = BlockMaxIndex.build(
        postings["term"].to_numpy(), entries, postings["weight"].to_numpy()
    )
    broadcast_index = spark.sparkContext.broadcast(
        (vars(index), parts >> 32, items.combine_chunks())
    )
    schema = arrow_schema(_MATCH_SCHEMA)

    def find_matches(batch: pa.RecordBatch) -> Iterator[tuple]:
        index_arrays, entry_to_row, item_table = broadcast_index.value
        words, candidates = word_hashes(batch["text"]), {}
        for text_idx, entry, score in _retrieve_candidates(
            words, BlockMaxIndex(**index_arrays), config
        ):
            scores = candidates.setdefault(text_idx, {})
            row = int(entry_to_row[entry])
            scores[row] = max(score, scores.get(row, 0))
        for text_idx, scores in candidates.items():
            document = _CandidateDocument(_as_uint64(words[text_idx].values))
            for row, score in scores.items():
                fields = np.split(
                    _as_uint64(item_table["words"][row].values),
                    [item_table["n_question"][row].as_py()],
                )
                overlaps = [
                    document.overlap(field, config.run_words) for field in fields
                ]
                long_overlaps = [
                    overlap
                    for overlap, field in zip(overlaps, fields)
                    if len(field) >= config.sole_words
                ]
                if (
                    min(overlaps) >= config.least_overlap
                    or max(long_overlaps, default=0) >= config.sole_overlap
                ):
                    yield batch["key"][text_idx].as_py(), item_table["item"][
                        row
                    ].as_py(), score, *overlaps

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(find_matches(batch)), pa.struct(schema))
            )

    matches = materialize(
        texts.mapInArrow(search_partition, _MATCH_SCHEMA), "benchmark-hits"
    )
    broadcast_index.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each matching pair of document ``key`` and ``item_id``, with its best ``score`` and both overlaps.

    The benchmark must have ``item_id`` and either ``question`` and ``answer``, or a ``text`` column whose halves are
    used as the question and answer. Items with fewer than ``run_words`` words, including null items, are never matched
    because they could occur by chance.
    """
    items = _prepare_items(benchmark, config)
    n_passes = math.ceil(
        (items.select(F.sum(size("words"))).first()[0] or 0) / config.index_words
    )
    matches = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).filter("false")
    if n_passes:
        texts = keyed_texts(docs).drop("doc_id")
        postings = _build_postings(items, config)
        predicates = (f"pmod(item, {n_passes}) = {shard}" for shard in range(n_passes))
        matches = stack(
            _search(texts, items.filter(pred), postings.filter(pred), config)
            for pred in predicates
        )
    return matches.join(items.select("item", "item_id"), "item").drop("item")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, the sorted ``item_ids`` and the best ``score`` for each row.

    Null and empty texts are clean, as is every text if the benchmark is empty. Clean rows have a score of 0. Duplicate
    documents are each reported, and duplicate items are counted once.
    """
    matches = find_contamination(docs, benchmark, config)
    doc_matches = aggregate(
        matches,
        ["key"],
        items="sort_array(collect_set(struct(item_id))).item_id",
        best="max(score)",
    )
    return project(
        keyed_texts(docs).drop("text").join(doc_matches, "key", "left"),
        ["doc_id"],
        contaminated="items IS NOT NULL",
        n_items="CAST(coalesce(array_size(items), 0) AS BIGINT)",
        item_ids="coalesce(items, array())",
        score="coalesce(best, 0)",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` marks as contaminated, preserving all input columns."""
    contaminated_keys = materialize(
        find_contamination(docs, benchmark, config).select("key").distinct(),
        "leaking-documents",
    )
    return unpack_rows(anti_join_keys(keyed_rows(docs), contaminated_keys))
