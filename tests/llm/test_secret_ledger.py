"""Tests for incremental secret scanning. All credentials here are fake."""

import hashlib
import re

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_document_rows,
    run_sql,
)
from tillcast.llm import queries
from tillcast.llm.secret_ledger import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    SecretLedger,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    matches = [
        ("assign", match)
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_spans_match_reference_implementation(spark, tmp_path):
    rows = EDGE_CASE_ROWS + make_document_rows(
        f"😀é API_KEY\" :  '{'ab12' * 6}' and {'0' * 23} PassWd=short",
        "token=token: swallowed by the match that fails; apikey=" + "AKIA" + "X" * 16,
        f"AKIA{'X' * 15} AKIAAKIA{'7' * 30}{'f' * 24}",
        "secret=123456 é " * 5000,
    )
    result = SecretLedger(spark, str(tmp_path)).scan(documents(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_rows(
        (row.place.doc_id, list(map(tuple, row.spans))) for row in result.collect()
    ) == sorted_rows((row[0], reference_spans(row[1] or "")) for row in rows)


def test_detects_known_secret_formats(spark, tmp_path):
    filler = "X" * 40
    texts = (
        "-----BEGIN MADE UP PRIVATE KEY-----",
        f"ghp_{filler}",
        f"xoxb-{filler}",
        f"eyJ{filler}.eyJ{filler}.{filler}",
        "postgres://user:made-up@db.example.com https://example.com:8080/a@b",
    )
    result = sorted(
        SecretLedger(spark, str(tmp_path))
        .scan(documents(spark, make_document_rows(*texts)))
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in result] == [
        [rule.kind] for rule in FORMAT_RULES
    ]


def test_scans_only_new_blobs_and_changed_rules(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    leaked_secret = "password: abcdef12"

    def scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, commit int, text string"
        )
        result = ledger.scan(versions_df, ["path", "commit"], rules)
        n_scanned_pairs = ledger.read().selectExpr("sum(size(rules))").first()[0]
        return {
            tuple(row.place): [span.kind for span in row.spans]
            for row in result.collect()
        }, n_scanned_pairs

    history = [("a", 1, leaked_secret), ("copy", 1, leaked_secret), ("a", 2, "mended")]
    initial_findings = {("a", 1): ["assign"], ("copy", 1): ["assign"], ("a", 2): []}
    assert (
        scan(history, BASE_RULES) == scan(history, BASE_RULES) == (initial_findings, 6)
    )

    history += [(None, 3, leaked_secret), ("b", 3, "new")]
    assert scan(history, BASE_RULES) == (
        initial_findings | {(None, 3): ["assign"], ("b", 3): []},
        9,
    )

    findings, n_pairs = scan(
        history, (BASE_RULES[1], SecretRule("hex", "[0-9a-f]{8,}"))
    )
    assert (findings["copy", 1], n_pairs) == (["hex"], 12)


def test_sample_document_digests_match_reference(spark, sample_dir):
    def summarize(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = map(summarize, run_sql(sample_dir, "FROM documents").to_pylist())
    assert sorted_rows(queries.secret_scan(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_empty_table(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).collect() == []
