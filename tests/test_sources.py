from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, column, day
from tillcast.sources import stored
from tillcast.sources.csv_files import load_folder, read_with_inferred_schema, write_csv
from tillcast.sources.feeds import FEED_RULES, LoadedFeeds, add_validation_outcome
from tillcast.sources.scratch import get_checkpoint_folder
from tillcast.sources.stored import KeyedTable, StoredTable
from tillcast.sources.tables import TableReader


@pytest.mark.parametrize(
    "table", ["reviews", "web_traffic", "shipments", "zip_regions"]
)
def test_csv_round_trip_preserves_values_except_empty_strings_become_null(
    spark, awkward_dir, tmp_path, table
):
    original = TableReader(spark, awkward_dir)[table]
    write_csv(original.repartition(2), f"{tmp_path}/{table}.csv")
    assert_same_rows(
        TableReader(spark, tmp_path)[table], original.replace("", None), tolerance=0
    )


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "daily_sales.csv").write_text(
        "shop_id,sales_date,cogs,revenue\n1,2022-01-01,1.0,2.0\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        load_folder(spark, str(tmp_path))["daily_sales"].collect()


def test_schema_inference_scans_all_rows(spark, tmp_path):
    typical_rows = "+007,1,1,1,,2022-01-01,1\n" * 2000
    (tmp_path / "t.csv").write_text(
        f"whole,huge,late,padded,empty,day,nan\n{typical_rows}-3,{10**25},.5e-3, 1,,,NaN\n"
    )

    table = read_with_inferred_schema(spark, f"{tmp_path}/t.csv")

    assert [col.kind for col in table.columns] == [
        "integer",
        "integer",
        "number",
        "text",
        "number",
        "text",
        "text",
    ]
    assert [col.filled_count for col in table.columns] == [
        2001,
        2001,
        2001,
        2001,
        0,
        2000,
        2001,
    ]
    assert tuple(table.rows.filter("whole < 0").first()) == (
        -3,
        10**25,
        0.0005,
        " 1",
        None,
        None,
        "NaN",
    )


def test_replace_overwrites_table_only_on_success(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    table.replace(spark.range(2), notes=["kept"])
    with pytest.raises(PySparkException):
        table.replace(spark.range(1).selectExpr("id DIV id AS id"))
    assert (table.read().count(), table.notes()) == (2, ["kept"])


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label in ("a", "b", "b"):
        table.append(spark.range(2), label)
    assert (table.read().count(), table.labels()) == (4, ["a", "b"])


def test_upsert_keeps_latest_row_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                f"{batch_id} AS value", "id"
            ),
            f"load-{batch_id}",
        )
    assert column(table.read(), "value", "id") == [0, 1, 2, 3, 3]
    assert (table.read().columns, len(table.current())) == (["value", "id"], 2)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_feed_load_is_idempotent(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    feeds = LoadedFeeds(spark, str(tmp_path))
    feeds.load(tables)
    feeds.load(tables)

    accepted = feeds.accepted("reviews")
    assert_same_rows(
        accepted.unionByName(feeds.quarantined("reviews").drop("outcome")),
        tables["reviews"],
    )
    assert set(
        column(
            add_validation_outcome(accepted, FEED_RULES["reviews"]),
            "outcome",
            "review_id",
        )
    ) == {"accepted"}


def test_doubles_are_stored_losslessly_with_zstd_compression(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "sqrt(id) AS root", "id / 7D AS share"
    )
    assert_same_rows(StoredTable(spark, tmp_path).replace(df), df, tolerance=0)
    (part_file,) = tmp_path.glob("*/part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(1).compression == "ZSTD"
