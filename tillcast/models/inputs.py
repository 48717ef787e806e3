"""Build the training and forecasting inputs in a single pass over the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillcast.features.matrix import (
    TREND_INPUTS,
    TrainingMatrix,
    past_warmup_condition,
    build_training_matrix,
)
from tillcast.features.table import (
    IS_BOOKED_COLUMN,
    SHOP_FEATURES,
    FeatureOptions,
    build_features,
    append_forecast_days,
)
from tillcast.functions.literals import quoted
from tillcast.models.splits import drop_warmup
from tillcast.operators.columns import aggregate, extend
from tillcast.settings import PERIODS, Periods
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import TableReader


@dataclass(frozen=True)
class ModelInputs:
    """The training ``matrix``, the ``future`` days with their known-ahead features, and the settings used to build them."""

    matrix: TrainingMatrix
    future: DataFrame
    options: FeatureOptions
    periods: Periods

    def with_rows(self, df: DataFrame) -> ModelInputs:
        return replace(self, matrix=self.matrix.with_rows(df))


def _downcast_features(df: DataFrame, options: FeatureOptions) -> DataFrame:
    """Cast double features to float. The trees read floats, so only the trend inputs need double precision."""
    tree_only_cols = set(options.names).difference(TREND_INPUTS)
    double_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "double" and name in tree_only_cols
    ]
    return extend(
        df, **{name: f"CAST({quoted(name)} AS FLOAT)" for name in double_cols}
    )


def prepare_inputs(
    tables: TableReader,
    sales: DataFrame,
    future_days: DataFrame | None = None,
    options: FeatureOptions = SHOP_FEATURES,
    periods: Periods = PERIODS,
) -> ModelInputs:
    """Build features for the history and any future days together, and materialize the rows that the models use."""
    options = options.with_sources(tables)
    days = append_forecast_days(
        sales, sales.limit(0) if future_days is None else future_days
    )
    features_df = _downcast_features(build_features(days, tables, options), options)
    materialized_df = materialize(
        features_df.filter(
            f"NOT {IS_BOOKED_COLUMN} OR ({past_warmup_condition(features_df) or 'true'})"
        ),
        "features",
    )
    matrix = build_training_matrix(
        materialized_df.filter(IS_BOOKED_COLUMN), options.series, periods
    )
    return ModelInputs(
        matrix, materialized_df.filter(f"NOT {IS_BOOKED_COLUMN}"), options, periods
    )


def build_unmaterialized_matrix(
    tables: TableReader, sales: DataFrame
) -> TrainingMatrix:
    """Build a lazy training matrix from validated sales, for tree models without a trend, which read it only once."""
    return replace(
        build_training_matrix(build_features(sales, tables)),
        row_count=drop_warmup(sales).count(),
    )


def build_future_features(
    tables: TableReader,
    sales: DataFrame,
    future_days: DataFrame,
    options: FeatureOptions = SHOP_FEATURES,
) -> DataFrame:
    """Build the known-ahead features for the days after ``sales``, for forecasting without training."""
    days = append_forecast_days(sales, future_days)
    (start_date,) = aggregate(future_days, since=f"min({options.series.date})").first()
    future_df = build_features(
        days, tables, options, options.known_ahead, start_date
    ).filter(f"NOT {IS_BOOKED_COLUMN}")
    return _downcast_features(future_df, options)
