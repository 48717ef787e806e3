import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    make_document_rows,
    run_sql,
)
from tillcast.llm import queries, suffix_runs
from tillcast.llm.anchors import (
    core_hashes,
    core_length,
    find_anchors,
    build_frequent_hash_filter,
)
from tillcast.llm.suffix_dedup import SortConfig, remove_repeated_spans

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 30]), max_size=6
).map(b"".join)


def brute_force_dedup(texts, length):
    """Yield the retained bytes and removed spans of each text, as a reference implementation."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        duplicate_mask = np.zeros(len(data), bool)
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            duplicate_mask[start : start + length] = True
        edges = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(), list(
            zip(edges[::2], edges[1::2])
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=12), min_size=1, max_size=9))
def test_front_coded_runs_merge_in_sorted_order_with_lcp_lengths(runs):
    blocks = [
        suffix_runs.encode_block(
            list(suffix_runs.build_sorted_run((key, key[::-1]) for key in run))
        )
        for run in runs
    ]
    sorted_keys = sorted(key for run in runs for key in run)
    expected = [
        (len(os.path.commonprefix(pair)), pair[1], pair[1][::-1])
        for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    assert (
        list(suffix_runs.merge([suffix_runs.decode_block(block) for block in blocks]))
        == expected
    )


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    keys = [b"p" * 500 + bytes([i]) for i in range(256)]
    runs = [
        iter(list(suffix_runs.build_sorted_run((key, b"") for key in keys[offset::8])))
        for offset in range(8)
    ]
    original_common_prefix = suffix_runs.common_prefix
    bytes_compared = []

    def spy_common_prefix(left, right, known_length):
        bytes_compared.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert [item[1] for item in suffix_runs.merge(runs)] == keys
    assert sum(bytes_compared) == 7 * 500


def test_windows_extending_past_frequent_passage_are_anchored_outside_it():
    prefix, passage, suffix = (generate_text(seed, 150).encode() for seed in range(3))
    data = np.frombuffer(prefix + passage + suffix, np.uint8)
    frequent_filter = build_frequent_hash_filter(
        core_hashes(np.frombuffer(passage, np.uint8), core_length(400))
    )
    anchors = find_anchors(data, np.array([0, len(data)]), 400, frequent_filter)
    passage_start = len(prefix)
    passage_end = len(prefix) + len(passage)
    in_passage = (anchors.position >= passage_start) & (
        anchors.position + core_length(400) <= passage_end
    )
    assert (anchors.start[in_passage].min(), anchors.end[in_passage].max()) == (
        passage_start,
        passage_end,
    )


@pytest.mark.parametrize(
    ("length", "sorting"),
    [
        (400, SortConfig()),
        (400, SortConfig(run_suffixes=150, fan_out=3, sample_share=0.9)),
        (19, SortConfig(run_suffixes=3000, fan_out=4, sample_share=0.5)),
    ],
)
def test_removes_only_bytes_in_repeated_windows(spark, length, sorting):
    rng = random.Random(0)
    source = generate_text(1, 1500).replace("é", "e")
    excerpts = [
        source[start : start + rng.randint(380, 700)]
        for start in rng.choices(range(len(source)), k=40)
    ]
    boundary_cases = [
        f"{marker}{source[::-1][start:][:size]}{marker}"
        for start, size in ((0, 399), (500, 400))
        for marker in "<>"
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(
        *(
            f"{generate_text(100 + n, n)}{excerpt}{generate_text(200 + n, n % 7)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *("".join(rng.choices("ab", k=900)) for _ in range(10)),
        *boundary_cases,
        *(
            "y" * 400,
            "z" * 401,
            "ab字" * 200,
            generate_text(2, 90) + "|" + generate_text(2, 90),
            generate_text(905, 40_000)[120_000:150_000],
        ),
    )
    result = remove_repeated_spans(documents(spark, rows), length, sorting).collect()
    expected = brute_force_dedup([row[1] for row in rows], length)
    assert sorted_rows(
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in result
    ) == (sorted_rows((row[0], *deduped) for row, deduped in zip(rows, expected)))


def test_sample_document_digests_match_brute_force(spark, sample_dir):
    texts = run_sql(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert [
        row[1:]
        for row in sorted(queries.repeated_passages(spark, sample_dir).collect())
    ] == [
        (
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for text, (retained, spans) in zip(texts, brute_force_dedup(texts, 400))
    ]


def test_texts_are_shuffled_only_once(spark, sample_dir):
    result = remove_repeated_spans(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
