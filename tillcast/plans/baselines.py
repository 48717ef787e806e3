"""Train/validation splits and baseline forecasts that depend only on the sales history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.features.table import forecast_days, sales_before
from tillcast.functions.literals import literal
from tillcast.models import baselines, splits
from tillcast.models.autoregression import forecast_autoregressive
from tillcast.operators.columns import project, stack
from tillcast.operators.concurrency import map_in_parallel
from tillcast.operators.series import PER_SHOP
from tillcast.settings import PERIODS, TARGETS, Periods
from tillcast.sources.exports import export_csv, export_forecast
from tillcast.sources.scratch import materialize, new_scratch_path
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader


def _load_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir)["daily_sales"]


def leak_guard_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PERIODS.cutoff,
    validation_start: date = splits.LAST_YEAR_START,
) -> DataFrame:
    """Write the inputs and targets of the training set and the validation set (its last year); return the targets."""
    output_dir = output_dir or new_scratch_path(spark, "splits")
    splits_by_name = splits.split_at_cutoff(
        _load_daily_sales(spark, data_dir), cutoff, validation_start
    )
    datasets = {
        f"{name}_{field}": df
        for name, split in splits_by_name.items()
        for field, df in vars(split).items()
    }
    map_in_parallel(
        spark,
        lambda name: StoredTable(spark, f"{output_dir}/{name}").replace(datasets[name]),
        datasets,
    )
    return stack(
        split.targets.selectExpr(f"{literal(name)} AS split_name", "*")
        for name, split in splits_by_name.items()
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLD_COUNT
) -> DataFrame:
    """Describe each shop's expanding-window cross-validation folds, where training always precedes the test period."""
    return splits.describe_folds(
        splits.select_usable_days(_load_daily_sales(spark, data_dir)),
        folds=splits.ExpandingFolds(folds),
    )


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable day to the fit, score or holdout split for tuning."""
    usable_df = splits.select_usable_days(_load_daily_sales(spark, data_dir))
    return project(
        usable_df, [*PER_SHOP.grain, "row_no"], split_name=splits.TUNING_SPLIT_SQL
    )


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 300 holdout days per shop."""
    holdout_df = splits.select_usable_days(_load_daily_sales(spark, data_dir)).filter(
        splits.IS_VALIDATION
    )
    return project(
        splits.sample_days(holdout_df), ["shop_id", "sample_no", "sales_date", *TARGETS]
    )


def baseline_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation errors and ensemble weights of two naive forecasters."""
    return baselines.blend_weights(_load_daily_sales(spark, data_dir))


def baseline_blend_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout actuals and the weighted ensemble predictions of the two naive forecasters."""
    return baselines.blend_holdout(_load_daily_sales(spark, data_dir))


def baseline_holdout_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the holdout metrics of three naive forecasters as a benchmark for trained models."""
    output_dir = output_dir or new_scratch_path(spark, "baselines")
    metrics_df = materialize(
        baselines.holdout_metrics(_load_daily_sales(spark, data_dir)), "metrics"
    )
    export_csv(metrics_df, f"{output_dir}/baseline_metrics")
    return metrics_df


def recursive_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Export the baseline forecast and return it unrounded. It needs no training, so it also covers new shops."""
    output_dir = output_dir or new_scratch_path(spark, "baselines")
    history_df = sales_before(_load_daily_sales(spark, data_dir), periods.cutoff)
    horizon_df = forecast_days(history_df, periods.cutoff, periods.forecast_end)
    forecast_df = materialize(
        baselines.baseline_forecast(history_df, horizon_df), "forecast"
    )
    export_forecast(forecast_df, f"{output_dir}/baseline_forecast")
    return forecast_df


def recursive_ridge_forecast(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Forecast with a linear model of lagged revenue and cost, for shops with at least two years of history."""
    history_df = sales_before(_load_daily_sales(spark, data_dir), periods.cutoff)
    return forecast_autoregressive(
        history_df, forecast_days(history_df, periods.cutoff, periods.forecast_end)
    )
