"""Trend and seasonality model: a per-series ridge regression on calendar, holiday, promotion and service features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.features.matrix import LOG_TARGETS, TrainingMatrix
from tillcast.functions.literals import case_when, literal_array
from tillcast.functions.numbers import from_log
from tillcast.models.metrics import clipped_rmse_sql, average_fold_errors
from tillcast.models.ridge import fit_ridge, ridge_prediction_sql
from tillcast.models.splits import (
    DEFAULT_FOLDS,
    IS_TRAIN,
    IS_VALIDATION,
    ExpandingFolds,
    add_row_numbers,
)
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.series import SeriesSpec
from tillcast.settings import TARGETS

PENALTIES = (5, 50, 500, 5000)

# Penalties whose errors are within this tolerance are treated as tied.
ERROR_TIE_TOLERANCE = 1e-9


def fit_trend(matrix: TrainingMatrix) -> DataFrame:
    """Fit one model per series and target on the training rows."""
    return fit_ridge(matrix.rows.filter(IS_TRAIN), matrix.series, matrix.trend_inputs)


def predict_holdout(matrix: TrainingMatrix, models_df: DataFrame) -> DataFrame:
    """Return the predicted and actual values for each validation row and target."""
    validation_df = matrix.rows.filter(IS_VALIDATION).selectExpr(
        "*", f"explode({literal_array(TARGETS)}) AS target"
    )
    predictions_df = project(
        validation_df.join(models_df, [*matrix.series.keys, "target"]),
        [*matrix.series.grain, "target"],
        actual=case_when("target", {target: target for target in TARGETS}),
        trend_log=ridge_prediction_sql(matrix.trend_inputs),
    )
    return extend(predictions_df, predicted=from_log("trend_log"))


def search_penalty(
    matrix: TrainingMatrix,
    penalties: Sequence[float] = PENALTIES,
    folds: ExpandingFolds = DEFAULT_FOLDS,
) -> DataFrame:
    """Cross-validate each penalty per series and target.

    ``is_best`` flags the penalty with the lowest error; ties go to the largest penalty. All penalties and targets of a
    fold are solved in a single pass over its rows.
    """
    group_cols = [*matrix.series.keys, "target"]
    fold_series = SeriesSpec((*matrix.series.keys, "fold_no"), matrix.series.date)
    numbered_df = add_row_numbers(matrix.rows, matrix.series)
    models_df = fit_ridge(
        folds.each(numbered_df).filter("NOT is_test"),
        fold_series,
        matrix.trend_inputs,
        penalties,
    )
    test_df = extend(numbered_df, fold_no=folds.tested_in).join(
        models_df, list(fold_series.keys)
    )
    predictions_df = extend(
        test_df,
        trend_log=ridge_prediction_sql(matrix.trend_inputs),
        actual_log=case_when("target", LOG_TARGETS),
    )
    fold_errors_df = aggregate(
        predictions_df,
        [*group_cols, "penalty", "fold_no"],
        log_rmse=clipped_rmse_sql("trend_log", "actual_log"),
    )
    window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    cv_errors_df = average_fold_errors(fold_errors_df, [*group_cols, "penalty"])
    flagged_df = extend(
        cv_errors_df,
        _leads=f"cv_log_rmse <= min(cv_log_rmse) {window} + {ERROR_TIE_TOLERANCE}",
    )
    return project(
        flagged_df,
        cv_errors_df.columns,
        is_best=f"penalty = max(IF(_leads, penalty, NULL)) {window}",
    )
