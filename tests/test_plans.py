"""Tests that physical plans scale to large data: shuffles, partitioning, sorts and pushdown."""

import re

import pytest

from tests.support import shuffled_into
from tillcast.features.table import GROUP_FEATURES, build_features, aggregate_sales
from tillcast.models.splits import ExpandingFolds
from tillcast.plans import baselines, features, questions, reports
from tillcast.sources.tables import TableReader


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_tables_use_no_python_udfs_or_cross_joins(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    shop_plan = get_physical_plan(build_features(tables["daily_sales"], tables))
    group_plan = get_physical_plan(
        build_features(aggregate_sales(tables["daily_sales"]), tables, GROUP_FEATURES)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", shop_plan + group_plan
    )


def test_wide_feature_table_is_never_shuffled(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    post_union_plan, _ = get_physical_plan(
        build_features(tables["daily_sales"], tables)
    ).split("Union")
    assert "Exchange" not in post_union_plan


def test_high_shuffle_partition_setting_does_not_over_partition_features(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.series._SPREAD_BYTES", 10)
    tables = TableReader(spark, awkward_dir)
    with shuffled_into(spark, 2000):
        plan = get_physical_plan(build_features(tables["daily_sales"], tables))
    (num_partitions,) = set(
        re.findall(
            r"Exchange hashpartitioning\(shop_id#\w+, (\d+)\), REPARTITION", plan
        )
    )
    assert int(num_partitions) == spark.sparkContext.defaultParallelism


def test_wide_feature_table_is_not_reshuffled_to_match_shuffle_partitions(
    spark, awkward_dir
):
    tables = TableReader(spark, awkward_dir)
    with shuffled_into(spark, 2000):
        post_union_plan, _ = get_physical_plan(
            build_features(tables["daily_sales"], tables)
        ).split("Union")
    assert "Exchange" not in post_union_plan


def test_feature_partition_count_scales_beyond_shuffle_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.signals._MERGED_BYTES", 1000, raising=False)
    tables = TableReader(spark, awkward_dir)
    plan = get_physical_plan(build_features(tables["daily_sales"], tables))
    (num_partitions,) = set(
        re.findall(
            r"Exchange hashpartitioning\(shop_id#\w+, (\d+)\), REPARTITION", plan
        )
    )
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_wide_feature_table_is_sorted_only_once_after_union(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    post_union_plan, _ = get_physical_plan(
        build_features(tables["daily_sales"], tables)
    ).split("Union")
    assert len(re.findall(r"\bSort \[", post_union_plan)) == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.calendar_features, 0),
        (features.holiday_features, 1),
        (features.target_rolling_features, 1),
        (features.target_ewm_features, 1),
        (features.traffic_daily, 1),
        (features.calendar_window_features, 2),
        (features.point_in_time_features, 2),
        (baselines.baseline_ensemble_weights, 1),
        (baselines.explain_sample, 1),
        (reports.sales_history_summary, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, sample_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, sample_dir))))
        == shuffles
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(questions.cancelled_payment_methods(spark, sample_dir))
    assert "PushedFilters: [EqualNullSafe(order_status,cancelled)]" in plan
    assert "ReadSchema: struct<order_status:string,payment_method:string>" in plan
    assert "review_text" not in get_physical_plan(
        features.geography_features(spark, sample_dir)
    )


def test_predicate_pushdown_with_salted_join(spark, sample_dir, as_if_large):
    plan = get_physical_plan(features.geography_features(spark, sample_dir))
    assert "_salt" in plan and "PushedFilters: [IsNotNull(review_date)]" in plan


def test_feature_table_scans_sales_amounts_once(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    scans = re.findall(
        r"ReadSchema: struct<(.*sales_date.*)>",
        get_physical_plan(build_features(tables["daily_sales"], tables)),
    )
    assert len([scan for scan in scans if scan != "sales_date:date"]) == 1


def test_side_tables_are_filtered_by_shop_without_a_shuffle(spark, sample_dir):
    tables = TableReader(spark, sample_dir).of_shops(spark.range(2, 3).toDF("shop_id"))
    assert tables["reviews"].select("shop_id").distinct().collect() == [(2,)]
    assert not re.search(r"\bExchange ", get_physical_plan(tables["reviews"]))
