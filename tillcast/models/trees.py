"""Gradient-boosted trees with squared-error loss, trained by Spark MLlib as a global model across all series."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.features.matrix import TrainingMatrix
from tillcast.functions.literals import array_of
from tillcast.operators.columns import extend, project
from tillcast.operators.concurrency import ResourceBudget, Item, Result, map_in_parallel
from tillcast.operators.series import SeriesSpec
from tillcast.settings import SEED
from tillcast.sources.scratch import get_checkpoint_folder

# Every partition builds and shuffles a full set of histograms at each tree level, regardless of its row count. Small
# partitions keep the cores busy on a small table; beyond _SMALL_PARTITIONS, an extra one needs far more rows to pay off.
ROWS_PER_PARTITION = 50_000
_SMALL_PARTITIONS = 32
_ROWS_PER_EXTRA_PARTITION = 300_000

# Approximate size of a binned row with about 150 features in MLlib's cache.
_BINNED_ROW_BYTES = 800

# Cache memory budget shared by all fits in this application, across searches and ensembles.
_cache_budget = ResourceBudget()

# Minimum partition count at which a fit's shuffled histograms justify triggering garbage collection.
_MIN_PARTITIONS_FOR_CLEANUP = 16

# MLlib stops early when a tree's relative error improvement is below this tolerance. With 0 it would continue on a tie.
_MIN_INFO_GAIN = 1e-15


@dataclass(frozen=True)
class TreeSettings:
    tree_count: int = 1000
    learning_rate: float = 0.02
    max_depth: int = 6
    min_leaf_rows: int = 5
    feature_fraction: float = 0.7
    row_fraction: float = 0.8

    def regressor(self, seed: int = SEED) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.tree_count,
            # MLlib's gradient of the squared error is twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            subsamplingRate=self.row_fraction,
            seed=seed,
        )


def partitions_for(matrix: TrainingMatrix) -> int:
    row_count = matrix.rows.count() if matrix.row_count is None else matrix.row_count
    extra_partitions = math.ceil(
        (row_count - _max_rows_for_partitions(_SMALL_PARTITIONS))
        / _ROWS_PER_EXTRA_PARTITION
    )
    return (
        _SMALL_PARTITIONS + extra_partitions
        if extra_partitions > 0
        else max(1, math.ceil(row_count / ROWS_PER_PARTITION))
    )


def _max_rows_for_partitions(num_partitions: int) -> int:
    """Return the largest row count for which ``partitions_for`` returns ``num_partitions``."""
    small_partitions = min(num_partitions, _SMALL_PARTITIONS)
    return (
        small_partitions * ROWS_PER_PARTITION
        + (num_partitions - small_partitions) * _ROWS_PER_EXTRA_PARTITION
    )


def pack_features(
    matrix: TrainingMatrix, keep_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Select ``keep_cols``, pack all features into a ``features`` float array, and repartition by series."""
    packed_df = project(
        matrix.rows, keep_cols, features=array_of(matrix.features, "FLOAT")
    )
    return (
        packed_df.repartition(num_partitions, *matrix.series.keys)
        if matrix.series.keys
        else packed_df.repartition(1)
    )


def checkpoint_training_rows(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Checkpoint the output of ``pack_features`` for reuse across fits.

    MLlib samples by partition and row position. Both depend only on the keys and the row count, so the same data and
    seed give the same samples on any cluster, even after an executor is lost.
    """
    get_checkpoint_folder(df.sparkSession)
    sorted_df = df.sortWithinPartitions(*series.grain)
    return sorted_df.withColumn(
        "features", array_to_vector(col("features"))
    ).checkpoint()


def fit_trees(
    df: DataFrame,
    label_expr: str,
    settings: TreeSettings,
    seed: int = SEED,
    validation_condition: str | None = None,
) -> GBTRegressionModel | None:
    """Fit ``label_expr`` on the output of ``checkpoint_training_rows``. Return None if there are no training rows.

    Rows matching ``validation_condition`` are held out, and training stops before the first tree that does not reduce
    their error.
    """
    examples_df = project(
        df,
        ["features"],
        label=f"CAST({label_expr} AS FLOAT)",
        is_scored=validation_condition or "false",
    )
    regressor = settings.regressor(seed)
    if validation_condition:
        regressor.setParams(
            validationIndicatorCol="is_scored", validationTol=_MIN_INFO_GAIN
        )
    try:
        return regressor.fit(examples_df)
    except IllegalArgumentException:
        if examples_df.filter("NOT is_scored").isEmpty():
            return None
        raise
    finally:
        _clean_up_shuffle_files(examples_df)


def _clean_up_shuffle_files(df: DataFrame) -> None:
    """Trigger cleanup of the files of completed shuffles. A fit runs one shuffle per tree level.

    Spark only removes them on driver garbage collection, which may not run for half an hour with a large heap.
    """
    if df.rdd.getNumPartitions() >= _MIN_PARTITIONS_FOR_CLEANUP:
        df.sparkSession._jvm.System.gc()


def _storage_bytes(sc: SparkContext) -> int:
    """Return the total executor storage memory. The driver is listed as an executor but caches nothing on a cluster."""
    memory_sizes = [
        info.totalOnHeapStorageMemory()
        for info in sc._jsc.sc().statusTracker().getExecutorInfos()
    ]
    return median_low(memory_sizes or [0]) * max(len(memory_sizes) - 1, 1)


def _estimate_cache_capacity_rows(sc: SparkContext) -> int:
    """Estimate how many binned rows fit in two thirds of the storage memory. The rest is reserved for shuffles."""
    return 2 * _storage_bytes(sc) // 3 // _BINNED_ROW_BYTES


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether a fit can cache the entire output of ``checkpoint_training_rows`` in memory."""
    return _max_rows_for_partitions(
        df.rdd.getNumPartitions()
    ) <= _estimate_cache_capacity_rows(df.sparkSession.sparkContext)


def fit_in_parallel(
    df: DataFrame,
    fit_fn: Callable[[Item], Result],
    items: Iterable[Item],
    row_count_fn: Callable[[Item], int] | None = None,
) -> list[Result]:
    """Run fits concurrently, so that one uses the cores while another waits between tree levels.

    Each fit caches a binned copy of ``df``, or of ``row_count_fn(item)`` of its rows. The copy is read at every level
    and must not spill to disk, so a fit waits until there is enough memory for it. ``fit_fn`` must not call this
    function, as that could deadlock.
    """
    sc = df.sparkSession.sparkContext
    capacity_rows = _estimate_cache_capacity_rows(sc)
    total_rows = None if row_count_fn else df.count()

    def fit_within_budget(item: Item) -> Result:
        # Reserve a minimum amount, because computing the bins takes memory even for very few rows.
        with _cache_budget.take(
            max(row_count_fn(item) if row_count_fn else total_rows, ROWS_PER_PARTITION),
            of=capacity_rows,
        ):
            return fit_fn(item)

    return map_in_parallel(
        df.sparkSession, fit_within_budget, items, sc.defaultParallelism
    )


def build_gbt_model(
    trees: Sequence[DecisionTreeRegressionModel], weights: Sequence[float]
) -> GBTRegressionModel:
    """Combine fitted trees into one weighted-sum model. Uses Py4J because MLlib's Python API does not support this."""
    gateway = SparkContext.getOrCreate()._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(
        regression.GBTRegressionModel(
            uuid.uuid4().hex, java_trees, java_weights, trees[0].numFeatures
        )
    )


def add_tree_prediction(
    df: DataFrame, output_col: str, model: GBTRegressionModel | None
) -> DataFrame:
    """Add the model's prediction as ``output_col``, or 0 if ``model`` is None."""
    if model is None:
        return extend(df, **{output_col: "0D"})
    return model.transform(df).withColumnRenamed("prediction", output_col)
