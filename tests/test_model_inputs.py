"""Tests that the materialized features contain exactly the data the models read."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import assert_same_rows, column, day, write_tables
from tillcast.features.history import DEFAULT_HISTORY_CONFIG, add_lag_features
from tillcast.features.matrix import TREND_INPUTS, build_training_matrix
from tillcast.features.table import (
    IS_BOOKED_COLUMN,
    SHOP_FEATURES,
    build_features,
    forecast_days,
    sales_before,
)
from tillcast.models.inputs import (
    build_future_features,
    prepare_inputs,
    build_unmaterialized_matrix,
)
from tillcast.models.splits import drop_warmup
from tillcast.models.trees import pack_features, partitions_for
from tillcast.operators.columns import stack
from tillcast.settings import PERIODS, TARGETS
from tillcast.sources.tables import TableReader


def test_materialized_features_drop_warmup_rows_and_unused_precision(
    spark, awkward_dir
):
    tables = TableReader(spark, awkward_dir)
    sales = sales_before(tables["daily_sales"], PERIODS.cutoff)
    days = forecast_days(sales, PERIODS.cutoff, date(2023, 1, 3))
    inputs = prepare_inputs(tables, sales, days)

    stored_df = spark.read.parquet(*inputs.matrix.rows.inputFiles())
    assert {name for name, data_type in stored_df.dtypes if data_type == "double"} <= {
        *TARGETS,
        *TREND_INPUTS,
    }
    assert stored_df.filter(IS_BOOKED_COLUMN).count() == inputs.matrix.rows.count() > 0
    assert inputs.future.count() == days.count()

    def collect_model_inputs(matrix):
        return sorted(
            pack_features(
                matrix, ["shop_id", "sales_date", *TARGETS, *TREND_INPUTS], 1
            ).collect()
        )

    assert collect_model_inputs(inputs.matrix) == collect_model_inputs(
        build_training_matrix(build_features(sales, tables))
    )


def test_warmup_rows_are_dropped_only_once_without_yearly_lags(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    options = replace(
        SHOP_FEATURES, history=replace(DEFAULT_HISTORY_CONFIG, lags=(1, 7))
    )
    matrix = prepare_inputs(tables, tables["daily_sales"], options=options).matrix
    assert matrix.rows.count() == drop_warmup(tables["daily_sales"]).count()


def test_standalone_future_features_match_those_built_with_history(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    sales = sales_before(tables["daily_sales"], day(5))
    days = forecast_days(sales, day(5), day(40))
    standalone_df = build_future_features(tables, sales, days)
    assert_same_rows(
        standalone_df,
        prepare_inputs(tables, sales, days).future.select(standalone_df.columns),
    )


def test_future_features_skip_past_side_table_rows_unless_forward_filled(
    spark, tmp_path, monkeypatch
):
    past_dates = [day(number) for number in range(1, 10)]
    rows_by_table = {
        "daily_sales": [
            {"shop_id": 1, "sales_date": dt, "revenue": 2.0, "cogs": 1.0}
            for dt in past_dates
        ],
        "web_traffic": [
            {"shop_id": 1, "traffic_date": dt, "sessions": dt.day}
            for dt in [*past_dates, day(10)]
        ],
        "shipments": [
            {"shop_id": 1, "ship_date": day(number), "delivery_date": day(9)}
            for number in (1, 2)
        ],
    }
    tables = TableReader(spark, write_tables(tmp_path, rows_by_table))
    unioned_dfs = []
    monkeypatch.setattr(
        "tillcast.operators.signals.stack",
        lambda dfs: unioned_dfs.extend(dfs[1:]) or stack(dfs),
    )
    sales = tables["daily_sales"]
    future_df = build_future_features(
        tables, sales, forecast_days(sales, day(10), day(10))
    )
    assert future_df.select(
        "sales_date", "wt_sessions", "ship_avg_delivery_days_lag1"
    ).collect() == [(day(10), 9, 8)]
    assert sorted(stack(unioned_dfs).select("sales_date").collect()) == [
        (day(1),),
        (day(2),),
        (day(10),),
    ]


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list:
    """Capture the DataFrames a job checkpoints. Only lag features are built, to keep tests fast."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    monkeypatch.setattr(
        "tillcast.models.inputs.build_features",
        lambda sales, *_: add_lag_features(sales),
    )
    return checkpointed_dfs


def test_unmaterialized_matrix_is_sized_without_computing_features(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    matrix = build_unmaterialized_matrix(tables, tables["daily_sales"])
    assert matrix.row_count == matrix.rows.count() > 0
    assert partitions_for(replace(matrix, rows=None)) == 1
    assert partitions_for(matrix.with_rows(spark.range(50_001))) == 2
