"""Vector autoregression that forecasts revenue and cost recursively from the lags of both."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.features.calendar import weekly_fourier_terms
from tillcast.features.history import DEFAULT_HISTORY_CONFIG, YEAR_ROWS
from tillcast.features.matrix import LOG_TARGETS
from tillcast.features.state import series_state
from tillcast.functions.numbers import to_log
from tillcast.models.ridge import COEFFICIENTS_SQL, fit_ridge, collect_per_target_sql
from tillcast.models.splits import drop_warmup
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.recursion import (
    ForecastStep,
    to_padded_array,
    numbers,
    attach_future_inputs,
    forecast_recursively,
)
from tillcast.operators.series import PER_SHOP, SeriesSpec, join_series_values
from tillcast.settings import TARGETS

LAGS = (1, 7, 28, 91, YEAR_ROWS)

# One year of rows to populate the lags, plus one year to train on.
MIN_HISTORY_ROWS = 2 * YEAR_ROWS


def fit_autoregression(sales: DataFrame, series: SeriesSpec = PER_SHOP) -> DataFrame:
    """Regress each log target on both targets' lags and the weekly Fourier terms, for every series with enough history."""
    log_df = extend(
        series.spread(sales),
        **{log_col: to_log(target) for target, log_col in LOG_TARGETS.items()},
    )
    lag_exprs = {
        f"{log_col}_lag{lag}": series.lag(log_col, lag)
        for log_col in LOG_TARGETS.values()
        for lag in LAGS
    }
    feature_exprs = lag_exprs | weekly_fourier_terms(series.date)
    features_df = drop_warmup(
        extend(log_df, **feature_exprs, history_rows=f"count(*) {series.whole}"), series
    )
    return fit_ridge(
        features_df.filter(f"history_rows >= {MIN_HISTORY_ROWS}"),
        series,
        list(feature_exprs),
    )


def _make_forecast_step(batch: pa.RecordBatch) -> ForecastStep:
    models = batch["models"].flatten()
    intercepts = numbers(models.field("base")).reshape(len(batch), len(TARGETS))
    slopes = numbers(models.field("slopes"), -1).reshape(len(batch), len(TARGETS), -1)
    fourier_terms = to_padded_array(batch["waves"])
    lag_indices = -np.array(LAGS)

    def predict_next(step_index: int, history: np.ndarray) -> np.ndarray:
        lags = np.log1p(np.maximum(history[..., lag_indices], 0)).reshape(
            len(history), -1
        )
        features = np.concatenate([lags, fourier_terms[:, step_index]], axis=1)[:, None]
        return np.expm1(np.maximum(intercepts + (features * slopes).sum(axis=-1), 0))

    return predict_next


def forecast_autoregressive(
    sales: DataFrame, future: DataFrame, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Fit once, then forecast the ``future`` days recursively, appending each prediction to the series' history."""
    models = aggregate(
        fit_autoregression(sales, series),
        series.keys,
        models=collect_per_target_sql(COEFFICIENTS_SQL),
    )
    recent_df = project(series_state(sales, series), [*series.keys, "recent"])
    fitted_df = join_series_values(recent_df, models, series).filter(
        "models[0] IS NOT NULL"
    )
    states = attach_future_inputs(
        fitted_df,
        future,
        series,
        waves=f"array({', '.join(weekly_fourier_terms(series.date).values())})",
    )
    return forecast_recursively(
        states, series, TARGETS, DEFAULT_HISTORY_CONFIG.depth, _make_forecast_step
    )
