"""Tests for the tree model wrapper and hyperparameter search, with a brute-force reference for Shapley values."""

import json
import math
import threading
import time
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import FAST_TUNING_CONFIG, to_sorted_pandas
from tillcast.features.matrix import TrainingMatrix
from tillcast.models import tuning
from tillcast.models.early_stopping import (
    BoostingResult,
    compute_rmse_per_tree,
    grow_trees,
    count_trees_since_best,
)
from tillcast.models.trees import (
    TreeSettings,
    add_tree_prediction,
    fit_in_parallel,
    fit_trees,
    checkpoint_training_rows,
    pack_features,
    partitions_for,
)
from tillcast.operators.concurrency import map_in_parallel
from tillcast.operators.series import SeriesSpec

INPUTS = ["a", "b", "c", "d", "unused"]
SETTINGS = TreeSettings(tree_count=3, learning_rate=0.5, max_depth=5)


@pytest.fixture(scope="module")
def examples() -> pd.DataFrame:
    noise = np.random.default_rng(1).normal(size=(600, 5))
    pdf = pd.DataFrame(noise, columns=INPUTS).assign(unused=1.0, id=range(600))
    return pdf.assign(y=pdf.a * pdf.b + np.sin(3 * pdf.c) + (pdf.d > 0))


def prepare_training_data(spark, examples, num_partitions=1):
    matrix = TrainingMatrix(
        spark.createDataFrame(examples).repartition(num_partitions),
        tuple(INPUTS),
        SeriesSpec((), "id"),
    )
    return checkpoint_training_rows(
        pack_features(matrix, ["id", "y"], 1), matrix.series
    )


def train(spark, examples, num_partitions):
    train_df = prepare_training_data(spark, examples, num_partitions)
    assert train_df.rdd.getNumPartitions() == 1
    model = fit_trees(train_df, "y", SETTINGS)
    return (
        model,
        to_sorted_pandas(
            add_tree_prediction(train_df, "output", model).drop("features"), "id"
        ).output,
    )


def test_large_tables_use_larger_but_bounded_training_partitions(spark):
    def get_num_partitions(num_rows):
        return partitions_for(TrainingMatrix(spark.range(num_rows), ()))

    assert [
        get_num_partitions(num_rows)
        for num_rows in (0, 50_000, 50_001, 1_600_000, 1_600_001)
    ] == [1, 1, 2, 32, 33]
    for num_rows in (12_000_000, 100_000_000):
        assert 150_000 < num_rows / get_num_partitions(num_rows) < 300_000


def test_fits_run_concurrently_when_memory_allows(spark, monkeypatch):
    monkeypatch.setattr(
        "tillcast.models.trees._storage_bytes", lambda context: 2**40, raising=False
    )
    df = spark.range(1, numPartitions=4 * spark.sparkContext.defaultParallelism)
    barrier = threading.Barrier(2)
    assert sorted(fit_in_parallel(df, lambda _: barrier.wait(5), range(2))) == [0, 1]


def test_large_fits_run_serially_across_callers_and_release_memory_on_failure(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tillcast.models.trees._storage_bytes", lambda context: 500_000_000
    )
    df = spark.range(400_000, numPartitions=8)
    lock = threading.Lock()

    def fake_fit(item):
        assert lock.acquire(blocking=False)
        time.sleep(0.3)
        lock.release()
        return item

    with pytest.raises(ZeroDivisionError):
        fit_in_parallel(df, lambda item: 1 / item, [0])
    assert map_in_parallel(
        spark, lambda items: fit_in_parallel(df, fake_fit, items), [[1, 2], [3, 4]]
    ) == [[1, 2], [3, 4]]


def test_large_fit_cleans_up_per_level_shuffles(spark, examples):
    matrix = TrainingMatrix(
        spark.createDataFrame(examples), tuple(INPUTS), SeriesSpec(("id",), "y")
    )
    train_df = checkpoint_training_rows(
        pack_features(matrix, ["id", "y"], 16), matrix.series
    )
    shuffles = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    initial_count = shuffles.size()
    fit_trees(train_df, "y", SETTINGS)
    deadline = time.monotonic() + 10
    while shuffles.size() > initial_count and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffles.size() <= initial_count


def brute_force_shapley(forest, row):
    def expected_output(node, coalition):
        left = forest.left[node]
        right = forest.right[node]
        if left == node:
            return forest.value[node]
        if forest.feature[node] in coalition:
            return expected_output(
                left if row[forest.feature[node]] <= forest.threshold[node] else right,
                coalition,
            )
        return (
            sum(
                forest.rows[child] * expected_output(child, coalition)
                for child in (left, right)
            )
            / forest.rows[node]
        )

    def coalition_value(coalition):
        return sum(expected_output(root, coalition) for root in forest.roots)

    n = len(row)
    return [
        sum(
            (coalition_value({*subset, feature}) - coalition_value(subset))
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for subset in combinations(set(range(n)) - {feature}, size)
        )
        for feature in range(n)
    ]


def test_default_search_samples_fifty_distinct_settings_within_bounds():
    samples = pd.DataFrame(tuning.sample_settings(tuning.Effort()))
    assert len(samples.drop_duplicates()) == 50
    assert (samples.min() >= [400, 0.005, 3, 10, 0.4, 0.4]).all()
    assert (samples.max() <= [2000, 0.1, 10, 80, 1, 1]).all()
    assert tuning.sample_settings(tuning.Effort()) != tuning.sample_settings(
        tuning.Effort(seed=1)
    )


@pytest.mark.parametrize("patience", [1, 3])
def test_early_stopping_triggers_as_soon_as_patience_is_reached(
    spark, examples, patience
):
    df = prepare_training_data(spark, examples)
    result = grow_trees(
        df, "y", "id >= 100", replace(SETTINGS, tree_count=500, max_depth=3), patience
    )
    errors = result.score_errors
    trees_since_best = [
        count_trees_since_best(errors[:count]) for count in range(1, len(errors) + 1)
    ]
    assert trees_since_best[-1] == patience > max(trees_since_best[:-1])
    assert result.model.getNumTrees == len(errors) == result.best_count + patience
    assert compute_rmse_per_tree(
        result.model, df.where("id >= 100"), "y"
    ) == pytest.approx(errors)
    assert compute_rmse_per_tree(result.best_model(), df.where("id >= 100"), "y")[
        -1
    ] == pytest.approx(min(errors))


def test_successive_halving_promotes_only_the_best_third_of_trials(spark, monkeypatch):
    def fake_grow_trees(df, label, is_scored, settings, patience, seed):
        return BoostingResult(
            None,
            [
                settings.learning_rate / count
                for count in range(1, settings.tree_count + 1)
            ],
        )

    monkeypatch.setattr(tuning, "grow_trees", fake_grow_trees)
    trials = tuning.run_trials(
        spark.sql("SELECT 'train' AS split_name, 5 AS train_rows"),
        tuning.Effort(trials=9, tree_counts=(90, 90)),
    )
    by_learning_rate = sorted(
        (trial.settings.learning_rate, trial.settings.tree_count)
        for trial in trials[:9]
    )
    assert [count for _, count in by_learning_rate] == [90, 30, 30, *[10] * 6]
    assert {
        settings.tree_count
        for settings in tuning.select_best_settings(trials, FAST_TUNING_CONFIG).values()
    } == {90}
