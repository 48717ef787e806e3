import pytest

from tests.support import day, read_export, write_tables
from tillcast import cli
from tillcast.models.tuning import Effort
from tillcast.sources.stored import StoredTable


def test_job_applies_options_and_exports_result(spark, awkward_dir, tmp_path):
    date_args = ["--cutoff", "2020-01-01", "--forecast-end", "2020-01-10"]
    cli.main(
        [
            "horizon_known_features",
            "--data-dir",
            awkward_dir,
            *date_args,
            "--export",
            str(tmp_path),
        ]
    )
    assert read_export(tmp_path).groupby("shop_id").size().to_dict() == {
        "1": 10,
        "3": 10,
        "4": 10,
    }


def test_feature_table_accepts_custom_sources_and_tet_dates(
    spark, awkward_dir, tmp_path
):
    path_args = [
        "--data-dir",
        awkward_dir,
        "--output-dir",
        str(tmp_path),
        "--export",
        f"{tmp_path}/csv",
    ]
    feature_args = [
        "--cutoff",
        "2026-01-01",
        "--sources",
        "affiliate",
        "--lunar-new-years",
        "2025-01-29",
    ]
    cli.main(["daily_feature_table", *path_args, *feature_args])

    table = StoredTable(spark, f"{tmp_path}/daily_features")
    assert len(table.notes()["features"]) == 140 + 2
    assert not table.read().filter("wt_src_affiliate > 0").isEmpty()
    assert (
        table.read().filter("sales_date = DATE '2025-01-01'").first().days_to_tet == 28
    )
    assert len(read_export(tmp_path / "csv")) == table.read().count()


def test_inferred_traffic_sources_resolve_column_name_collisions(spark, tmp_path):
    sessions_by_source = {
        "organic search": 1,
        "organic_search": 2,
        "Mail.ru": 3,
        "mail.ru": 4,
    }
    sales = [
        {"shop_id": 1, "sales_date": day(day_number), "revenue": 1, "cogs": 1}
        for day_number in (1, 2)
    ]
    traffic = [
        {
            "shop_id": 1,
            "traffic_date": day(day_number),
            "traffic_source": source,
            "sessions": sessions,
        }
        for day_number in (1, 2)
        for source, sessions in sessions_by_source.items()
    ]
    data_dir = write_tables(
        tmp_path / "data", {"daily_sales": sales, "web_traffic": traffic}
    )
    cli.main(
        ["daily_feature_table", "--data-dir", data_dir, "--output-dir", str(tmp_path)]
    )

    second_day = (
        StoredTable(spark, f"{tmp_path}/daily_features")
        .read()
        .filter("revenue_lag1 = 1")
        .first()
    )
    columns = [
        "wt_src_organic_search",
        "wt_src_organic_search_2",
        "wt_src_Mail.ru",
        "wt_src_mail.ru_2",
    ]
    assert [second_day[name] for name in columns] == [1, 2, 3, 4]


def test_training_options_match_python_defaults_and_accept_overrides(
    spark, monkeypatch
):
    def stub_job(spark, effort=Effort()):
        """Record the training config passed by the CLI."""
        captured_configs.append(effort)
        return spark.range(0)

    captured_configs = []
    monkeypatch.setattr(cli, "jobs", lambda topics: {"job": stub_job})
    cli.main(["job"])
    cli.main(["job", "--trials", "7", "--folds", "5", "--tree-counts", "20", "40"])
    assert captured_configs == [
        Effort(),
        Effort(trials=7, folds=5, tree_counts=(20, 40)),
    ]


def test_leak_guard_split_writes_inputs_and_targets_separately(
    spark, awkward_dir, tmp_path
):
    cli.main(
        ["leak_guard_split", "--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    )
    for split in ("train", "validation"):
        inputs_df, targets_df = (
            StoredTable(spark, f"{tmp_path}/{split}_{suffix}").read()
            for suffix in ("inputs", "targets")
        )
        assert (inputs_df.columns, targets_df.columns) == (
            ["shop_id", "sales_date"],
            [*inputs_df.columns, "revenue", "cogs"],
        )
        assert inputs_df.count() == targets_df.count() > 0
