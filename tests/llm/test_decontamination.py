"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import numpy as np
import pyarrow as pa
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
)
from tillcast.llm import queries
from tillcast.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    flag_contamination,
)
from tillcast.llm.wand import BlockMaxIndex

BENCHMARK_ITEMS = {
    1: generate_text(101, 20),
    2: generate_text(102, 60),
    3: generate_text(103, 400),
    4: "天地玄黄宇宙洪荒日月盈昃",
    5: "too short",
    6: None,
}


def make_benchmark(spark, items):
    ids = pa.array([item[0] for item in items], pa.int64())
    texts = pa.array([item[1] for item in items], pa.string())
    return spark.createDataFrame(
        pa.table({"item_id": ids, "text": texts, "words": texts, "question": ids})
    )


@pytest.mark.parametrize("threshold", [0.5, 2, 4])
def test_index_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(0)
    has_posting = rng.random((60, 500)) < 1 / np.arange(1, 61)[:, None]
    weights = np.ceil(rng.random((60, 500)) ** 4 * 1024) / 1024 * has_posting
    query_terms = rng.random((200, 60)) < 0.4
    index = BlockMaxIndex.build(*np.nonzero(weights), weights[weights > 0])
    scores = query_terms @ weights
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold).tolist()
    ]
    assert sorted(index.search(*np.nonzero(query_terms), threshold)) == expected


@pytest.mark.parametrize("index_words", [10_000, 200])
def test_detects_items_regardless_of_position_and_formatting(spark, index_words):
    reworded = BENCHMARK_ITEMS[2].split()
    reworded[10::15] = ["other"] * 4
    cases = [
        *(
            (
                f"{generate_text(offset, offset)} {BENCHMARK_ITEMS[2]} {generate_text(0, 70)}",
                [2],
            )
            for offset in range(0, 130, 7)
        ),
        (
            "“"
            + BENCHMARK_ITEMS[1].upper().replace(" ", ",\n")
            + "”—"
            + BENCHMARK_ITEMS[2],
            [1, 2],
        ),
        (" ".join(reworded), [2]),
        (f"{generate_text(7, 9000)} {BENCHMARK_ITEMS[3]}", [3]),
        (f"前文{BENCHMARK_ITEMS[4]}后文", [4]),
        (" ".join(reversed(BENCHMARK_ITEMS[2].split())), []),
        (" ".join(BENCHMARK_ITEMS[1].split()[:10]), []),
        (" ".join(BENCHMARK_ITEMS[1].split()[10:]) + " too short", []),
    ]
    rows = make_document_rows(*(text for text, _ in cases)) + EDGE_CASE_ROWS
    benchmark_df = make_benchmark(
        spark, [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1])]
    )
    result = flag_contamination(
        documents(spark, rows),
        benchmark_df,
        DecontaminationConfig(index_words=index_words),
    )
    expected_item_ids = [item_ids for _, item_ids in cases] + [[]] * len(EDGE_CASE_ROWS)
    expected = [
        (row[0], bool(item_ids), item_ids)
        for row, item_ids in zip(rows, expected_item_ids)
    ]
    assert collect_sorted(result, "doc_id", "contaminated", "item_ids") == sorted_rows(
        expected
    )


def test_short_question_matches_only_with_its_answer(spark):
    question = "Which river runs through the town of Velm?"
    items = [("a", question, "Osk"), (None, generate_text(5, 20), None)]
    clean = [
        (1, f"{question} Nobody knows.", "en", "web"),
        (2, "Osk", "en", "web"),
        *EDGE_CASE_ROWS,
    ]
    contaminated = [
        (3, f"{question} {generate_text(1, 300)} Osk."),
        (None, generate_text(5, 20)),
        (1, generate_text(5, 20)),
        (1, generate_text(5, 20)),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    assert filtered_rows(
        decontaminate(documents(spark, clean + contaminated), benchmark_df)
    ) == sorted_rows(clean)


def test_flags_only_sample_documents_containing_an_item(spark, sample_dir):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(upper(d.text), upper(b.text))"
    flagged = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").toArrow()
    )
    assert set(flagged["doc_id"].to_pylist()) == set(
        run_sql(sample_dir, expected_sql)["doc_id"].to_pylist()
    )


def test_empty_tables(spark):
    assert collect_sorted(
        flag_contamination(
            documents(spark, make_document_rows("a b c")), make_benchmark(spark, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        filtered_rows(
            decontaminate(
                documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS.items())
            )
        )
        == []
    )
