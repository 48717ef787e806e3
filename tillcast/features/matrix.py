"""The feature table as model input, and reports on its features."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.features.table import feature_names
from tillcast.functions.literals import (
    array_of,
    case_when,
    is_in,
    literal,
    literal_array,
    quoted,
)
from tillcast.functions.numbers import to_log
from tillcast.models.splits import add_holdout_split, drop_warmup
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.recursion import numbers
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.settings import PERIODS, TARGETS, WARMUP_ROWS, Periods
from tillcast.sources.stored import StoredTable

# The inputs of the trend model: time, seasons, holidays, promotions and three slow-moving service signals.
TREND_INPUTS = (
    "trend_days",
    "trend_days_sq",
    "sin_year_1",
    "cos_year_1",
    "sin_year_2",
    "cos_year_2",
    "sin_year_3",
    "cos_year_3",
    "sin_week_1",
    "cos_week_1",
    "sin_week_2",
    "cos_week_2",
    "is_holiday",
    "is_pre_tet_rush",
    "is_tet_holiday",
    "days_to_tet",
    "is_payday_window",
    "is_weekend",
    "promo_n_active",
    "promo_max_eff_rate",
    "rev_avg_rating_7d",
    "geo_hhi_7d",
    "ship_avg_delivery_days_7d",
)

# The side source that a feature name's prefix stands for.
FEATURE_GROUPS = {
    "rev_": "review",
    "ship_": "shipment",
    "ret_": "return",
    "geo_": "geography",
}

# A column whose values all lie closer together than this is taken to be constant.
CONSTANT_TOLERANCE = 1e-9

LOG_TARGETS = {target: f"log_{target}" for target in TARGETS}


@dataclass(frozen=True)
class TrainingMatrix:
    """Model input. ``rows`` has the series' grain, ``split_name``, the targets, their logs and the ``features``.

    ``row_count`` is their number, if that is known without computing them.
    """

    rows: DataFrame
    features: tuple[str, ...]
    series: SeriesSpec = PER_SHOP
    row_count: int | None = None

    @property
    def trend_inputs(self) -> list[str]:
        """The inputs of the trend model, as far as the matrix has them."""
        return [name for name in TREND_INPUTS if name in self.features]

    def with_rows(self, rows: DataFrame) -> TrainingMatrix:
        return replace(self, rows=rows, row_count=None)


def past_warmup_condition(table: DataFrame) -> str | None:
    """The condition by which a row's own yearly lags show that it is past warm-up, if the table has them."""
    yearly_lags = [f"{target}_lag{WARMUP_ROWS}" for target in TARGETS]
    if set(yearly_lags) <= set(table.columns):
        return " AND ".join(f"{name} IS NOT NULL" for name in yearly_lags)
    return None


def _drop_warmup_rows(table: DataFrame, series: SeriesSpec) -> DataFrame:
    """A table that has the yearly lags need not be shuffled to count rows."""
    condition = past_warmup_condition(table)
    return table.filter(condition) if condition else drop_warmup(table, series)


def build_training_matrix(
    table: DataFrame, series: SeriesSpec = PER_SHOP, periods: Periods = PERIODS
) -> TrainingMatrix:
    """Drop a feature table's warm-up rows, mark the holdout, log the targets and set missing features to 0."""
    features = feature_names(table, series)
    rows = project(
        add_holdout_split(_drop_warmup_rows(table, series), series, periods),
        [*series.grain, "split_name", *TARGETS],
        **{logged: to_log(target) for target, logged in LOG_TARGETS.items()},
        **{name: f"coalesce(CAST({quoted(name)} AS DOUBLE), 0)" for name in features},
    )
    return TrainingMatrix(rows, tuple(features), series)


def write_matrix(matrix: TrainingMatrix, path: str) -> TrainingMatrix:
    """Store the training and validation sets, one folder each, with the one feature list that they share."""
    table = StoredTable(matrix.rows.sparkSession, path)
    stored = table.replace(
        matrix.rows, partition_by=["split_name"], notes={"features": matrix.features}
    )
    return matrix.with_rows(stored)


def describe_features(table: DataFrame, series: SeriesSpec = PER_SHOP) -> DataFrame:
    """One row per feature: its group, whether the trend model uses it, and how often it is missing after warm-up."""
    features = feature_names(table, series)
    # Counting by position keeps the aggregate narrow enough for whole-stage code generation.
    missing = ", ".join(f"{quoted(name)} IS NULL" for name in features)
    cells = _drop_warmup_rows(table, series).selectExpr(
        f"posexplode(array({missing})) AS (position, is_missing)"
    )
    counts = aggregate(
        cells, ["position"], rows="count(*)", nulls="count_if(is_missing)"
    )
    listed = table.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    named = extend(
        listed.join(counts, "position", "left"),
        feature_name=f"{literal_array(features)}[position]",
    )
    group = case_when(
        "regexp_extract(feature_name, '^[^_]*_', 0)",
        {p: literal(g) for p, g in FEATURE_GROUPS.items()},
    )
    return project(
        named,
        ["feature_name"],
        feature_group=f"coalesce({group}, 'other')",
        is_trend_input=is_in("feature_name", TREND_INPUTS),
        row_count="coalesce(rows, 0)",
        null_count="coalesce(nulls, 0)",
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> pa.Array:
    """The correlation of each column of ``x`` with ``y``."""
    with np.errstate(all="ignore"):
        is_constant = (np.ptp(x, axis=0) < CONSTANT_TOLERANCE) | (
            np.ptp(y) < CONSTANT_TOLERANCE
        )
        covariances = ((x - x.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
        return pa.array(
            np.fmax(-1, np.fmin(1, covariances / (x.std(axis=0) * y.std()))),
            mask=is_constant,
        )


def correlate_features(matrix: TrainingMatrix, label: str = "log_revenue") -> DataFrame:
    """Pearson's correlation of each feature with ``label``, per series and split; null if either is constant.

    A series is no longer than the calendar, so its task correlates all features at once and not cell by cell.
    """
    groups = [*matrix.series.keys, "split_name"]
    width = len(matrix.features)

    def of_split(days: pa.Table) -> pa.Table:
        return pa.table(
            {
                **{name: pa.repeat(days[name][0], width) for name in groups},
                "position": np.arange(width, dtype=np.int32),
                "row_count": pa.repeat(len(days), width),
                "correlation": _pearson(numbers(days["x"], -1), numbers(days["y"])),
            }
        )

    def of_series(days: pa.Table) -> pa.Table:
        splits = days["split_name"]
        return pa.concat_tables(
            of_split(days.filter(pc.equal(splits, name))) for name in splits.unique()
        )

    rows = project(
        matrix.rows, groups, y=f"CAST({label} AS DOUBLE)", x=array_of(matrix.features)
    )
    schema = project(
        rows,
        groups,
        position="int(NULL)",
        row_count="bigint(NULL)",
        correlation="double(NULL)",
    ).schema
    scores = rows.groupBy(*matrix.series.keys).applyInArrow(of_series, schema)
    return project(
        scores,
        groups,
        feature_name=f"{literal_array(matrix.features)}[position]",
        row_count="row_count",
        correlation="correlation",
    )
