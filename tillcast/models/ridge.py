"""Per-series ridge regression.

There can be as many models as there are shops, so they stay in a DataFrame from fitting to scoring. Each is solved in
closed form by the task that holds its series, which has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillcast.features.matrix import CONSTANT_TOLERANCE, LOG_TARGETS
from tillcast.functions.literals import array_of, literal_array, quoted
from tillcast.operators.columns import project
from tillcast.operators.recursion import numbers
from tillcast.operators.series import SeriesSpec

DEFAULT_PENALTY = 500

# The model fields needed for prediction.
COEFFICIENTS_SQL = "struct(base, slopes)"

_MODEL_SCHEMA = pa.schema(
    {
        "target": pa.string(),
        "penalty": pa.float64(),
        "means": pa.list_(pa.float64()),
        "deviations": pa.list_(pa.float64()),
        "intercept": pa.float64(),
        "coefficients": pa.list_(pa.float64()),
        "base": pa.float64(),
        "slopes": pa.list_(pa.float64()),
    }
)


def _solve_ridge(
    x: np.ndarray, y: np.ndarray, penalties: Sequence[float]
) -> Iterator[dict]:
    """Yield one model per penalty and column of ``y``, reusing the same Gram matrix."""
    means = x.mean(axis=0)
    stddevs = x.std(axis=0)
    intercepts = y.mean(axis=0)
    scales = 1 / np.where(np.ptp(x, axis=0) < CONSTANT_TOLERANCE, np.inf, stddevs)
    x_scaled = (x - means) * scales
    gram = x_scaled.T @ x_scaled
    moments = x_scaled.T @ (y - intercepts)
    for penalty in penalties:
        solutions = np.linalg.solve(gram + penalty * np.eye(len(gram)), moments).T
        for target, intercept, coefficients in zip(LOG_TARGETS, intercepts, solutions):
            slopes = coefficients * scales
            model = (
                target,
                penalty,
                means,
                stddevs,
                intercept,
                coefficients,
                intercept - slopes @ means,
                slopes,
            )
            yield dict(zip(_MODEL_SCHEMA.names, model))


def fit_ridge(
    df: DataFrame,
    series: SeriesSpec,
    feature_cols: Sequence[str],
    penalties: Sequence[float] = (DEFAULT_PENALTY,),
    folds: Mapping[int, str] | None = None,
) -> DataFrame:
    """Regress each log target on the standardized features, for every series and penalty.

    Each fit minimizes the sum of squared errors plus the penalty times the sum of squared ``coefficients``; the
    ``intercept`` is not penalized. A feature that is constant within a series gets a coefficient of 0. ``base`` and
    ``slopes`` are the equivalent intercept and coefficients for the unscaled features. With ``folds``, each series gets
    a model per ``fold_no``, fitted on the rows that match the fold's condition.
    """
    keys = list(series.keys)
    conditions = folds or {0: "true"}
    fields = [*([pa.field("fold_no", pa.int32())] if folds else []), *_MODEL_SCHEMA]

    def fit_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        (key_values,) = table.select([*keys, "day"]).slice(0, 1).to_pylist()
        x = numbers(table["x"], -1)
        y = numbers(table["y"], -1)
        fold_masks = [
            (fold, mask)
            for fold, mask in zip(conditions, numbers(table["used"], -1).T)
            if mask.any()
        ]
        fits = (
            (fold, fit)
            for fold, mask in fold_masks
            for fit in _solve_ridge(x[mask], y[mask], penalties)
        )
        models = [{"fold_no": fold} | key_values | fit for fold, fit in fits]
        return pa.Table.from_pylist(
            models, pa.schema([*map(table.field, keys), *fields])
        )

    fold_masks_sql = f"array({', '.join(conditions.values())})"
    packed_df = project(
        df,
        keys,
        day=series.date,
        x=array_of(feature_cols),
        y=array_of(LOG_TARGETS.values()),
        used=fold_masks_sql,
    )
    schema = StructType(
        [
            *(packed_df.schema[key] for key in keys),
            *from_arrow_schema(pa.schema(fields)),
        ]
    )
    return packed_df.groupBy(*keys).applyInArrow(fit_series, schema)


def collect_per_target_sql(value_sql: str) -> str:
    """Return a SQL aggregate that collects ``value_sql`` from a series' models into an array, in target order."""
    return (
        "array("
        + ", ".join(
            f"first(IF(target = '{target}', {value_sql}, NULL), true)"
            for target in LOG_TARGETS
        )
        + ")"
    )


def ridge_prediction_sql(
    feature_cols: Sequence[str], model_col: str | None = None
) -> str:
    """Return the prediction SQL for a row joined to its model, whose fields may be nested in the struct ``model_col``."""
    prefix = f"{model_col}." if model_col else ""
    terms = (
        f"get({prefix}slopes, {index}) * {quoted(name)}"
        for index, name in enumerate(feature_cols)
    )
    return "(" + " + ".join([f"{prefix}base", *terms]) + ")"


def list_coefficients(
    models: DataFrame, series: SeriesSpec, feature_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model and ``term``, with the ``mean`` and ``deviation`` used to standardize each feature."""
    terms = literal_array([*feature_cols, "intercept"])
    zipped_sql = (
        f"arrays_zip({terms}, array_append(coefficients, intercept), means, deviations)"
    )
    return models.selectExpr(
        *series.keys,
        "target",
        f"inline({zipped_sql}) AS (term, coefficient, mean, deviation)",
    )
