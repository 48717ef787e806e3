"""Jobs that build, write and analyze the full feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.features.matrix import (
    LOG_TARGETS,
    correlate_features,
    describe_features,
    write_matrix,
    build_training_matrix,
)
from tillcast.features.table import (
    FEATURE_INPUTS,
    GROUP_FEATURES,
    SHOP_FEATURES,
    FeatureOptions,
    build_features,
    validate_sales,
    forecast_days,
    pack_blocks,
    sales_before,
    write_features,
    aggregate_sales,
    append_forecast_days,
)
from tillcast.models.assessment import feature_drift
from tillcast.operators.concurrency import run_in_parallel
from tillcast.operators.series import PER_SHOP, ALL_SHOPS
from tillcast.settings import PERIODS, TARGETS, Periods
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import TableReader


def load_validated_history(tables: TableReader, cutoff: date) -> DataFrame:
    """Load and validate the sales before the cutoff, and validate the schemas of all feature input tables."""
    sales_df = sales_before(tables["daily_sales"], cutoff)
    run_in_parallel(
        tables.spark,
        lambda: tables.check(FEATURE_INPUTS),
        lambda: validate_sales(sales_df),
    )
    return sales_df


def _build_shop_features(
    spark: SparkSession,
    data_dir: str,
    cutoff: date,
    options: FeatureOptions = SHOP_FEATURES,
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return build_features(load_validated_history(tables, cutoff), tables, options)


def daily_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PERIODS.cutoff,
    options: FeatureOptions = SHOP_FEATURES,
) -> DataFrame:
    """Write each shop's 152 daily features as a wide table and return them as one array per feature block."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    options = options.with_sources(TableReader(spark, data_dir))
    stored_df = write_features(
        _build_shop_features(spark, data_dir, cutoff, options),
        f"{output_dir}/daily_features",
    )
    return pack_blocks(stored_df, [*PER_SHOP.grain, *TARGETS], options.blocks)


def group_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PERIODS.cutoff,
) -> DataFrame:
    """Write the daily features for all shops aggregated into one series and return them as one array per block."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    tables = TableReader(spark, data_dir)
    features_df = build_features(
        aggregate_sales(load_validated_history(tables, cutoff)), tables, GROUP_FEATURES
    )
    stored_df = write_features(features_df, f"{output_dir}/group_features", ALL_SHOPS)
    return pack_blocks(stored_df, [*ALL_SHOPS.grain, *TARGETS])


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Write the training and validation sets and return them with one array per feature block."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    matrix = build_training_matrix(
        _build_shop_features(spark, data_dir, periods.cutoff), periods=periods
    )
    stored_matrix = write_matrix(matrix, f"{output_dir}/training_matrix")
    return pack_blocks(
        stored_matrix.rows,
        [*PER_SHOP.grain, "split_name", *TARGETS, *LOG_TARGETS.values()],
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature with its source group, its null count and whether the trend model uses it."""
    return describe_features(_build_shop_features(spark, data_dir, PERIODS.cutoff))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with log revenue per shop, for the training and holdout splits."""
    return correlate_features(
        build_training_matrix(_build_shop_features(spark, data_dir, PERIODS.cutoff))
    )


def horizon_feature_drift(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    options: FeatureOptions = SHOP_FEATURES,
) -> DataFrame:
    """Report how often each exogenous feature is null or outside its training range over the forecast horizon."""
    tables = TableReader(spark, data_dir)
    sales_df = load_validated_history(tables, periods.cutoff)
    options = options.with_sources(tables)
    days_df = append_forecast_days(
        sales_df, forecast_days(sales_df, periods.cutoff, periods.forecast_end)
    )
    return feature_drift(
        build_features(days_df, tables, options, options.side_names),
        options.side_names,
        periods=periods,
    )
