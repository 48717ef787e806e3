import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    filtered_rows,
    generate_text,
    make_document_rows,
)
from tillcast import cli
from tillcast.llm import queries
from tillcast.llm.token_store import TokenStore
from tillcast.sources.scratch import materialize

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(5000, 30)


def write_benchmark(data_dir):
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = make_document_rows(*(generate_text(seed, 100) for seed in range(60)))
    low_quality = (100, generate_text(100, 100).replace(" ", "### "), "en", "web")
    near_duplicate = (101, generate_text(7, 100) + " and more", "en", "web")
    contaminated = (102, f"{generate_text(102, 100)} {BENCHMARK_ITEM}", "en", "web")
    write_benchmark(tmp_path)

    outputs = [
        documents(
            spark, [*clean, low_quality, near_duplicate, contaminated, *EDGE_CASE_ROWS]
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path)), name))
    filtered, deduplicated, decontaminated, mixed = map(filtered_rows, outputs[1:-1])

    assert {*clean, near_duplicate, contaminated} <= set(
        filtered
    ) and low_quality not in filtered
    assert set(filtered) - set(deduplicated) == {near_duplicate} and len(
        deduplicated
    ) == len(set(deduplicated))
    assert set(deduplicated) - set(decontaminated) == {contaminated}
    assert set(mixed) == set(decontaminated) and len(mixed) > len(decontaminated)
    assert sorted(repr(row.doc_id) for row in outputs[-1].collect()) == sorted(
        repr(row[0]) for row in mixed
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_cli_runs_query(spark, tmp_path):
    documents(spark, make_document_rows("one two", "three")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(
        [
            "token_files",
            "--data-dir",
            str(tmp_path),
            "--output-dir",
            f"{tmp_path}/tokens",
        ],
        [queries],
    )
    assert collect_sorted(
        TokenStore(spark, f"{tmp_path}/tokens").documents(), "start", "n_tokens"
    ) == [(0, 3), (3, 2)]
