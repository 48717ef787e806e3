"""Entry points for fitting and evaluating the per-shop trend and seasonality models in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.features.matrix import TREND_INPUTS, TrainingMatrix, build_training_matrix
from tillcast.features.table import build_features, sales_before
from tillcast.models import trend
from tillcast.models.ridge import list_coefficients
from tillcast.operators.columns import extend, project
from tillcast.settings import PERIODS
from tillcast.sources.scratch import materialize, new_scratch_path
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader


def _build_trend_matrix(spark: SparkSession, data_dir: str) -> TrainingMatrix:
    """Build a training matrix of trend features only, which need no traffic, inventory, returns or lagged sales."""
    tables = TableReader(spark, data_dir)
    sales_df = sales_before(tables["daily_sales"], PERIODS.cutoff)
    return build_training_matrix(
        project(
            build_features(sales_df, tables, wanted=TREND_INPUTS),
            [*sales_df.columns, *TREND_INPUTS],
        )
    )


def _materialize_matrix(matrix: TrainingMatrix) -> TrainingMatrix:
    return matrix.with_rows(materialize(matrix.rows, "matrix"))


def ridge_trend_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the trend models and return their coefficients, saving them with each feature's mean and standard deviation."""
    output_dir = output_dir or new_scratch_path(spark, "trend")
    matrix = _build_trend_matrix(spark, data_dir)
    coefficients_df = list_coefficients(
        trend.fit_trend(matrix), matrix.series, matrix.trend_inputs
    )
    return (
        StoredTable(spark, f"{output_dir}/trend_coefficients")
        .replace(coefficients_df)
        .drop("mean", "deviation")
    )


def ridge_trend_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout period using only the trend models."""
    matrix = _materialize_matrix(_build_trend_matrix(spark, data_dir))
    return trend.predict_holdout(matrix, trend.fit_trend(matrix))


def cross_validate_ridge_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of four ridge penalties and identify the best per shop and target."""
    return extend(
        trend.search_penalty(_materialize_matrix(_build_trend_matrix(spark, data_dir))),
        penalty="int(penalty)",
    )
