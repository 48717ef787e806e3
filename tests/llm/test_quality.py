import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    filtered_rows,
    sorted_rows,
    generate_text,
    make_document_rows,
    run_sql,
    split_words,
)
from tillcast.llm import quantiles, queries
from tillcast.llm.quality import COUNT_COLUMNS, assess_quality, filter_quality


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    repeated_lines = "a b c d e\n \n \na b c d e\n"
    rows = EDGE_CASE_ROWS + make_document_rows(
        repeated_lines + generate_text(1, 40),
        repeated_lines + generate_text(1, 39),
        "a b c",
        "d e a b c",
        "<a> #1 | 5% " * 4,
    )
    result = assess_quality(documents(spark, rows))
    assert collect_sorted(
        result, "doc_id", *COUNT_COLUMNS[:5], "base_failed"
    ) == sorted_rows((row[0], *reference_counts(row[1])) for row in rows)
    assert result.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_quality_thresholds_adapt_to_each_source(spark):
    def generate_markup(seed):
        return generate_text(seed, 200).replace(" ", "> <", 60)

    news = [(doc_id, generate_text(doc_id, 200), "en", "news") for doc_id in range(200)]
    code = [
        (doc_id, generate_markup(doc_id), "en", "code") for doc_id in range(200, 260)
    ]
    rare = [
        (300, generate_text(300, 200), "en", "rare"),
        (301, generate_text(301, 200), None, None),
    ]
    low_quality = [
        (400 + n, generate_markup(200), *group)
        for n, group in enumerate([("en", "news"), ("en", "rare"), (None, None)])
    ]
    low_quality += [
        (410, generate_text(410, 200).upper(), "en", "news"),
        (411, None, "en", "news"),
    ]
    result = filter_quality(documents(spark, news + code + rare + rare + low_quality))
    assert filtered_rows(result) == sorted_rows(news + code + rare + rare)


def test_merged_sketches_approximate_exact_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    df = spark.createDataFrame(
        pd.DataFrame({"kind": "a", "load": np.arange(3500) % 7, "x": values})
    )
    sketches = quantiles.build_sketch(df, ["kind", "load"], "x")
    estimates = quantiles.estimate_quantiles(
        sketches, ["kind"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates.n_values == 3500
    assert [estimates.low, estimates.middle, estimates.high] == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_filter_decisions_agree_with_labels(spark, sample_dir):
    assessed = (
        queries.adaptive_quality(spark, sample_dir).where("NOT base_failed").toPandas()
    )
    pass_rate = (
        assessed.merge(run_sql(sample_dir, "FROM labels").to_pandas())
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1


def test_empty_table(spark):
    assert filtered_rows(filter_quality(documents(spark, []))) == []
    assert assess_quality(documents(spark, [])).collect() == []
