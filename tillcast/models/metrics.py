"""Forecast error metrics and inverse-error ensemble weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.numbers import clip_lower
from tillcast.operators.columns import aggregate, extend

# Log-scale errors below this threshold are floating-point noise.
ZERO_ERROR_TOLERANCE = 1e-12


def rmse_sql(predicted: str, actual: str) -> str:
    return f"sqrt(avg(pow({predicted} - {actual}, 2)))"


def clipped_rmse_sql(predicted_log: str, actual_log: str) -> str:
    """Return SQL for the log-scale RMSE with predictions clipped at 0, since negative ones become zero sales anyway."""
    return rmse_sql(clip_lower(predicted_log, 0), actual_log)


def compute_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE and R2 of ``predicted`` against ``actual`` per group. R2 is null if ``actual`` is constant."""
    return aggregate(
        predictions,
        group_cols,
        day_count="count(*)",
        mae="avg(abs(predicted - actual))",
        rmse=rmse_sql("predicted", "actual"),
        r2="IF(min(actual) < max(actual), 1 - try_divide(avg(pow(predicted - actual, 2)), var_pop(actual)), NULL)",
    )


def average_fold_errors(fold_errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the unweighted mean of ``log_rmse`` across folds for each group, as ``cv_log_rmse``."""
    return aggregate(fold_errors, group_cols, cv_log_rmse="avg(log_rmse)")


def add_ensemble_weights(errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``weight`` per model, proportional to ``1 / cv_log_rmse`` and normalized to sum to 1 within each group.

    If any models have zero error, they share all the weight equally.
    """
    window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    has_zero_error = f"cv_log_rmse < {ZERO_ERROR_TOLERANCE}"
    raw_weights_df = extend(
        errors,
        _merit=f"IF(bool_or({has_zero_error}) {window}, IF({has_zero_error}, 1D, 0D), 1 / cv_log_rmse)",
    )
    return extend(raw_weights_df, weight=f"_merit / sum(_merit) {window}").drop(
        "_merit"
    )
