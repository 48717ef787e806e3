"""Gradient-boosted tree training with early stopping on an evaluation set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from tillcast.models.trees import (
    TreeSettings,
    add_tree_prediction,
    fit_trees,
    build_gbt_model,
)
from tillcast.operators.columns import aggregate, project
from tillcast.settings import SEED

EARLY_STOPPING_ROUNDS = 50

_TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class BoostingResult:
    """The model with all trained trees, and the evaluation RMSE after each tree."""

    model: GBTRegressionModel
    score_errors: Sequence[float]

    @property
    def best_count(self) -> int:
        """The tree count with the lowest evaluation error. Ties go to the smallest count."""
        return len(self.score_errors) - count_trees_since_best(self.score_errors)

    def best_model(self) -> GBTRegressionModel:
        return build_gbt_model(
            self.model.trees[: self.best_count],
            self.model.treeWeights[: self.best_count],
        )


def count_trees_since_best(errors: Sequence[float]) -> int:
    return len(errors) - 1 - errors.index(min(errors))


def compute_rmse_per_tree(
    model: GBTRegressionModel, df: DataFrame, label: str
) -> list[float]:
    """Compute the RMSE after each tree in a single pass over the data."""
    return list(
        map(
            math.sqrt,
            model.evaluateEachIteration(
                project(df, ["features"], label=label), "squared"
            ),
        )
    )


def grow_trees(
    df: DataFrame,
    label: str,
    eval_condition: str,
    settings: TreeSettings,
    patience: int = EARLY_STOPPING_ROUNDS,
    seed: int = SEED,
) -> BoostingResult | None:
    """Train on the non-evaluation rows until ``patience`` consecutive trees fail to improve the best evaluation RMSE.

    MLlib has no patience setting: it stops at the first tree that does not improve, and discards that tree. Later
    trees are therefore fitted one at a time on the residuals. Returns ``None`` if there are no training rows.
    """
    model = fit_trees(df, label, settings, seed, eval_condition)
    if model is None:
        return None
    trees = model.trees
    weights = model.treeWeights
    errors = compute_rmse_per_tree(model, df.filter(eval_condition), label)

    def update_residuals(
        df: DataFrame, latest_model: GBTRegressionModel, weight: float
    ) -> DataFrame:
        predictions = add_tree_prediction(df, "step", latest_model)
        return project(
            predictions, ["features", "is_scored"], missed=f"missed - {weight}D * step"
        )

    df = update_residuals(
        project(df, ["features"], is_scored=eval_condition, missed=label), model, 1
    )
    while (
        len(trees) < settings.tree_count and count_trees_since_best(errors) < patience
    ):
        residual_model = fit_trees(
            df.filter("NOT is_scored"),
            "missed",
            replace(settings, tree_count=1),
            seed + len(trees),
        )
        trees = [*trees, *residual_model.trees]
        weights = [*weights, settings.learning_rate]
        df = update_residuals(df, residual_model, settings.learning_rate)
        if len(trees) % _TREES_PER_CHECKPOINT == 0:
            df = df.checkpoint()
        errors += aggregate(
            df.filter("is_scored"), error="sqrt(avg(missed * missed))"
        ).first()
    return BoostingResult(build_gbt_model(trees, weights), errors)
