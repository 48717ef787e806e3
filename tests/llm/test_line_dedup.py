import re

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sorted_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows
from tillcast.llm import queries, queries_sql
from tillcast.llm.line_dedup import LineHashStore, dedup_batch, dedup_lines


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result, run_sql(sample_dir, queries_sql.LINE_DEDUP))


def test_keeps_duplicate_line_only_in_first_document(spark):
    cases = [
        (1, "ten chars!\nnine char\nten chars!\nÉcole du Nord", None),
        (1, "TEN CHARS!", None),
        (
            2,
            "\x0b TEN chars!\r\nnine char\n\nten chars!\nécole du nord\nÉCOLE DU NORD",
            "nine char\n\nécole du nord",
        ),
        (2**62, "ten chars!", ""),
        (None, generate_text(911, 10) + "\nits own last line", "its own last line"),
        *((row[0], row[1], None) for row in EDGE_CASE_ROWS),
    ]
    result = dedup_lines(documents(spark, [row[:2] for row in cases]))
    expected = [
        (doc_id, (text or "") if deduped_text is None else deduped_text)
        for doc_id, text, deduped_text in cases
    ]
    assert collect_sorted(result, "doc_id", "text") == sorted_rows(expected)
    assert collect_sorted(
        result.where("doc_id IN (2, 900)"), "n_lines", "n_dropped"
    ) == [(1, 0), (6, 3)]


def test_batch_dedup_uses_compacted_runs_and_is_idempotent(spark, tmp_path):
    def process_batch(batch_id):
        lines = "\n".join(f"line of batch {i}" for i in range(batch_id + 1))
        store = LineHashStore(spark, str(tmp_path), fan_in=2, buckets=3)
        (row,) = dedup_batch(
            documents(spark, [(-batch_id, lines)]), store, f"batch-{batch_id}"
        ).collect()
        return row.text, [len(level) for level in store.levels()]

    results = [process_batch(batch_id) for batch_id in (0, 1, 2, 3, 4, 1)]
    assert [text for text, _ in results] == [
        f"line of batch {batch_id}" for batch_id in (0, 1, 2, 3, 4, 1)
    ]
    assert [level_sizes for _, level_sizes in results] == [
        [1],
        [0, 1],
        [1, 1],
        [0, 0, 1],
        [1, 0, 1],
        [1, 0, 1],
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
