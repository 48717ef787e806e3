"""Prefilter wide rows to avoid shuffling them in a join where few of them match.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) is built from the keys and broadcast. It has a fixed number
of 64-bit words, regardless of the number of keys. Above roughly eight keys per word, a growing number of false
positives reaches the exact join, which costs time but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sizes import is_broadcastable

# Maximum number of rows in the broadcast filter. Each row holds two integers.
FILTER_WORDS = 1 << 21

_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(pmod(xxhash64({seed}, key), 64)))" for seed in range(3)
)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, n_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and rows whose ``key`` is not."""
    word_expr = f"pmod(xxhash64(key), {n_words})"
    bloom = aggregate(
        project(keys, _word=word_expr, _bits=_BLOOM_MASK_EXPR),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    probed = extend(df, _word=word_expr).join(broadcast(bloom), "_word", "left")
    may_match = expr(f"(({_BLOOM_MASK_EXPR}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` with the stored table ``keys``, which is broadcast if its files are small enough."""
    if is_broadcastable(keys):
        return df.join(broadcast(keys), "key", "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys)
    return unmatched.unionByName(candidates.join(keys, "key", "left_anti"))
