"""Seeded random search over tree hyperparameters, evaluated on the most recent 20% of each series' training rows."""

from __future__ import annotations

import math
import random
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.features.matrix import LOG_TARGETS, TrainingMatrix
from tillcast.models.early_stopping import EARLY_STOPPING_ROUNDS, grow_trees
from tillcast.models.splits import (
    FOLD_COUNT,
    IS_TUNING_ROW,
    IS_EVAL_ROW,
    IS_TRAIN,
    add_row_numbers,
)
from tillcast.models.trees import (
    TreeSettings,
    fit_in_parallel,
    checkpoint_training_rows,
    pack_features,
    partitions_for,
)
from tillcast.settings import SEED, TARGETS
from tillcast.sources.exports import export_json

# Search range (min, max) of each hyperparameter. The learning rate is sampled on a log scale.
TREE_COUNT_RANGE = (400, 2000)
LEARNING_RATE_RANGE = (0.005, 0.1)
MAX_DEPTH_RANGE = (3, 10)
MIN_LEAF_ROWS_RANGE = (10, 80)
SAMPLING_FRACTION_RANGE = (0.4, 1.0)

# Each successive halving round divides the number of trials by this factor and multiplies their tree count by it.
REDUCTION_FACTOR = 3


@dataclass(frozen=True)
class Effort:
    """Configuration of a training run.

    ``fixed`` holds the settings of the untuned model. The search samples ``trials`` candidates, using the (min, max)
    ranges ``tree_counts`` and ``learning_rates``, and stops a trial early after ``patience`` trees without improvement.
    Up to ``halvings`` successive halving rounds first evaluate the remaining candidates with a fraction of their trees
    and prune the worst. ``folds`` is the number of cross-validation folds.
    """

    trials: int = 50
    tree_counts: tuple[int, int] = TREE_COUNT_RANGE
    learning_rates: tuple[float, float] = LEARNING_RATE_RANGE
    patience: int = EARLY_STOPPING_ROUNDS
    halvings: int = 2
    folds: int = FOLD_COUNT
    fixed: TreeSettings = TreeSettings()
    seed: int = SEED

    def __post_init__(self):
        if min(self.trials, self.patience, self.folds, *self.tree_counts) < 1:
            raise ValueError(
                "Trials, trees, patience and folds must each be at least 1"
            )

    @property
    def fallback(self) -> TreeSettings:
        """Settings used for the tuned model when there are no rows to tune on."""
        return replace(self.fixed, min_leaf_rows=20)


@dataclass(frozen=True)
class Trial:
    """A candidate's latest result. ``has_stopped`` means that it stopped early, so more trees would not help."""

    target: str
    number: int
    settings: TreeSettings
    log_rmse: float
    has_stopped: bool


def sample_settings(config: Effort) -> list[TreeSettings]:
    rng = random.Random(config.seed)
    return [
        TreeSettings(
            tree_count=rng.randint(*config.tree_counts),
            learning_rate=math.exp(rng.uniform(*map(math.log, config.learning_rates))),
            max_depth=rng.randint(*MAX_DEPTH_RANGE),
            min_leaf_rows=rng.randint(*MIN_LEAF_ROWS_RANGE),
            feature_fraction=rng.uniform(*SAMPLING_FRACTION_RANGE),
            row_fraction=rng.uniform(*SAMPLING_FRACTION_RANGE),
        )
        for _ in range(config.trials)
    ]


def prepare_tuning_rows(matrix: TrainingMatrix) -> DataFrame:
    """Checkpoint only the rows used for fitting or evaluation, since every fit scans the checkpoint several times.

    The rows keep the partitioning and order they would have with the holdout included, so they give the same trees.
    """
    series = matrix.series
    train_matrix = matrix.with_rows(matrix.rows.filter(IS_TRAIN))
    packed_df = pack_features(
        train_matrix,
        [*series.grain, "split_name", *LOG_TARGETS.values()],
        partitions_for(matrix),
    )
    return checkpoint_training_rows(
        add_row_numbers(packed_df, series).filter(IS_TUNING_ROW), series
    )


def run_trials(rows: DataFrame, config: Effort) -> list[Trial]:
    """Fit each sampled candidate to each log target in parallel, pruning by successive halving.

    ``rows`` must come from ``checkpoint_training_rows`` and include row numbers.
    """
    rows, candidates = rows.filter(IS_TUNING_ROW), dict(
        enumerate(sample_settings(config), start=1)
    )
    trials: dict[tuple[str, int], Trial] = {}

    def run_trial(trial_spec: tuple[str, int, int]) -> None:
        target, trial_no, rung = trial_spec
        settings = replace(
            candidates[trial_no],
            tree_count=math.ceil(
                candidates[trial_no].tree_count / REDUCTION_FACTOR**rung
            ),
        )
        fit_result = grow_trees(
            rows,
            LOG_TARGETS[target],
            IS_EVAL_ROW,
            settings,
            config.patience,
            config.seed,
        )
        if fit_result:
            stopped_early = len(fit_result.score_errors) < settings.tree_count
            trial_settings = candidates[trial_no] if stopped_early else settings
            trials[target, trial_no] = Trial(
                target,
                trial_no,
                trial_settings,
                min(fit_result.score_errors),
                stopped_early,
            )

    active_keys, num_promoted = [
        (target, trial_no) for target in TARGETS for trial_no in candidates
    ], config.trials
    for rung in reversed(
        [
            rung
            for rung in range(config.halvings + 1)
            if REDUCTION_FACTOR**rung <= config.trials
        ]
    ):
        fit_in_parallel(rows, run_trial, [(*key, rung) for key in active_keys])
        num_promoted = math.ceil(num_promoted / REDUCTION_FACTOR)
        ranked_keys = sorted(trials, key=lambda key: (trials[key].log_rmse, key))
        top_keys = (
            key
            for target in TARGETS
            for key in [key for key in ranked_keys if key[0] == target][:num_promoted]
        )
        active_keys = [key for key in top_keys if not trials[key].has_stopped]
    return [trials[key] for key in sorted(trials)]


def select_best_trials(trials: list[Trial]) -> dict[str, Trial]:
    """Return the trial with the lowest error for each target. Ties go to the earliest trial."""
    worst_first = sorted(
        trials, key=lambda trial: (trial.log_rmse, trial.number), reverse=True
    )
    return {trial.target: trial for trial in worst_first}


def select_best_settings(
    trials: list[Trial], config: Effort
) -> dict[str, TreeSettings]:
    best_trials = select_best_trials(trials)
    return {
        target: (
            best_trials[target].settings if target in best_trials else config.fallback
        )
        for target in TARGETS
    }


def export_settings(
    spark: SparkSession, settings: dict[str, TreeSettings], path: str
) -> str:
    """Export the settings of all targets as a single JSON document."""
    return export_json(
        spark,
        {target: asdict(tree_settings) for target, tree_settings in settings.items()},
        path,
        "settings.json",
    )


def describe_trials(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    """Return the trials as a DataFrame. Columns for hyperparameters that MLlib does not support are null."""
    best_trials = select_best_trials(trials).values()
    rows = [
        asdict(trial.settings)
        | {
            "target": trial.target,
            "trial_no": trial.number,
            "log_rmse": trial.log_rmse,
            "is_best": trial in best_trials,
        }
        for trial in trials
    ]
    schema = """
        target string, trial_no int, tree_count int, learning_rate double, max_leaves int, max_depth int,
        min_leaf_rows int, feature_fraction double, row_fraction double, resample_every int, l1_penalty double,
        l2_penalty double, log_rmse double, is_best boolean
    """
    return spark.createDataFrame(rows, schema)
