"""Quality filters with adaptive thresholds per language and source.

A symbol rate that indicates junk in news articles is normal in source code. Instead of using fixed cutoffs, each signal
is sketched per language and source, outlier thresholds (Tukey fences) are derived from the quartiles, and documents are
joined to their group's thresholds. Unlike a percentile cutoff, this rejects nothing from a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.functions.literals import literal
from tillcast.llm.batches import byte_lengths, to_struct_array, make_text_udf
from tillcast.llm.documents import ROW_STRUCT_EXPR, unpack_rows
from tillcast.llm.quantiles import estimate_quantiles, build_sketch
from tillcast.llm.words import EncodedWords, mix_hash64, split_words, hash_windows
from tillcast.operators.columns import aggregate, extend, fan_out, project
from tillcast.operators.joins import join_dimension
from tillcast.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Matches texts that are low quality in any group. They are always rejected and are excluded from threshold fitting.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_GROUP_KEYS = {
    "language": "to_json(array(lang))",
    "group": "to_json(array(lang, source))",
}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of count columns. Its interquartile range is floored at ``least_spread``, in case most values are 0."""

    name: str
    ratio: str
    least_spread: float
    low_is_bad: bool = False


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.5, low_is_bad=True
    ),
    QualitySignal("symbol_rate", "try_divide(n_symbols, n_words)", 0.02),
    QualitySignal("dup_line_share", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualitySignal("upper_word_share", "try_divide(n_upper_words, n_words)", 0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the outlier thresholds.

    A threshold lies ``reach`` interquartile ranges beyond its quartile. Ratios are noisy for short texts, so that
    margin is scaled by ``1 + sqrt(noisy_words / n_words)``. A group with fewer than ``least_documents`` documents falls
    back to the merged sketch of its language, then to that of the corpus.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    noisy_words: int = 50
    least_documents: int = 50


def _repeated_word_mask(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_hashes = hash_windows(
        mix_hash64(words.owners << 32 | words.ids), REPEAT_NGRAM_SIZE
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[repeated_starts + offset] = True
    return mask


def _count_text_stats(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    non_blank_lines = np.flatnonzero(
        byte_lengths(pc.ascii_trim_whitespace(lines.vocabulary))[lines.ids]
    )
    _, first_occurrences = np.unique(
        lines.owners[non_blank_lines] << 32 | lines.ids[non_blank_lines],
        return_index=True,
    )
    return to_struct_array(
        n_words=words.counts(),
        word_chars=words.totals(pc.utf8_length(words.vocabulary)),
        n_symbols=words.totals(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=lines.counts(non_blank_lines)
        - lines.counts(non_blank_lines[first_occurrences]),
        n_repeat_words=words.counts(_repeated_word_mask(words)),
        n_lines=lines.counts(non_blank_lines),
        n_upper_words=words.totals(pc.utf8_is_upper(words.vocabulary)),
    )


def compute_quality_counts(docs: DataFrame, **passthrough: str) -> DataFrame:
    """Return any ``passthrough`` expressions, then each document's ``language``, ``group`` and ``COUNT_COLUMNS``.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once. Null is
    treated as a separate language or source.
    """
    count_udf = make_text_udf(
        _count_text_stats, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    keyed_df = project(docs, ["text"], **passthrough, **_GROUP_KEYS)
    return keyed_df.withColumn("counts", count_udf("text")).select(
        *passthrough, *_GROUP_KEYS, "counts.*"
    )


def sketch_signals(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per group and signal. Sketches from separate batches can be unioned."""
    ratio_exprs = (
        {"signal": literal(signal.name), "ratio": signal.ratio}
        for signal in rules.signals
    )
    return build_sketch(
        fan_out(counts_df.filter(f"NOT ({BASE_FAILED})"), _GROUP_KEYS, ratio_exprs),
        [*_GROUP_KEYS, "signal"],
        "ratio",
    )


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``group``, with a struct per signal of its ``low`` and ``high`` quartiles and ``margin``."""
    sketches = materialize(sketches, "quality-sketches")

    def estimate_quartiles(
        output_col: str, group_cols: list[str], min_count: int
    ) -> DataFrame:
        quantiles_df = estimate_quantiles(sketches, group_cols, low=0.25, high=0.75)
        return project(
            quantiles_df,
            group_cols,
            **{output_col: f"IF(n_values >= {min_count}, struct(low, high), NULL)"},
        )

    all_levels_df = (
        estimate_quartiles("own", [*_GROUP_KEYS, "signal"], rules.least_documents)
        .join(
            estimate_quartiles(
                "of_language", ["language", "signal"], rules.least_documents
            ),
            ["language", "signal"],
        )
        .join(estimate_quartiles("of_corpus", ["signal"], 0), "signal")
    )
    quartiles_df = project(
        all_levels_df,
        ["group", "signal"],
        usual="coalesce(own, of_language, of_corpus)",
    )

    def build_threshold_expr(signal: QualitySignal) -> str:
        margin_expr = f"{literal(rules.reach)} * greatest(usual.high - usual.low, {literal(signal.least_spread)})"
        return f"max(IF(signal = {literal(signal.name)}, struct(usual.low, usual.high, {margin_expr} AS margin), NULL))"

    thresholds = aggregate(
        quartiles_df,
        ["group"],
        **{signal.name: build_threshold_expr(signal) for signal in rules.signals},
    )
    return materialize(thresholds, "quality-thresholds")


def _apply_thresholds(
    docs: DataFrame, counts_df: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    def build_failure_expr(signal: QualitySignal) -> str:
        excess_expr = f"{signal.ratio} - {signal.name}.high"
        if signal.low_is_bad:
            excess_expr = f"greatest({excess_expr}, {signal.name}.low - {signal.ratio})"
        tolerance_expr = f"{signal.name}.margin * (1 + sqrt(try_divide({rules.noisy_words}, n_words)))"
        return f"IF({excess_expr} > {tolerance_expr}, {literal(signal.name)}, NULL)"

    joined_df = join_dimension(
        counts_df, thresholds, ["group"], keys_from=project(docs, **_GROUP_KEYS)
    )
    failed_rules_expr = (
        f"array_compact(array({', '.join(map(build_failure_expr, rules.signals))}))"
    )
    evaluated_df = extend(
        joined_df, base_failed=BASE_FAILED, failed_rules=failed_rules_expr
    )
    return extend(evaluated_df, kept="NOT base_failed AND size(failed_rules) = 0")


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.

    The input needs ``doc_id``, ``text``, ``lang`` and ``source``. Null and empty texts have counts of 0 and fail the
    base rules. A ratio exactly on a threshold passes. Duplicate rows each count towards the quartiles and get the same
    result.
    """
    counts_df = materialize(
        compute_quality_counts(docs, doc_id="doc_id"), "quality-counts"
    )
    evaluated_df = _apply_thresholds(
        docs, counts_df, fit_thresholds(sketch_signals(counts_df, rules), rules), rules
    )
    return project(
        evaluated_df, ["doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"]
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns.

    Texts are scanned twice to avoid materializing or shuffling them. With ``thresholds`` from an earlier
    ``fit_thresholds`` call they are scanned once, and groups missing from it are checked against the base rules only.
    """
    if thresholds is None:
        thresholds = fit_thresholds(
            sketch_signals(compute_quality_counts(docs), rules), rules
        )
    return unpack_rows(
        _apply_thresholds(
            docs, compute_quality_counts(docs, row=ROW_STRUCT_EXPR), thresholds, rules
        ).filter("kept")
    )
