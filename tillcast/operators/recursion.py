"""Recursive multi-step forecasting of many daily series, where each prediction depends on the previous ones.

The days of one series must be computed sequentially, but different series can run in parallel. Spark prepares one row
per series and distributes those rows across the cluster; each task then forecasts a batch of series with one
vectorized operation per day. The whole horizon runs in a single stage instead of one Spark job per day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from tillcast.operators.columns import aggregate, project
from tillcast.operators.series import SeriesSpec, join_series_values

# Takes the zero-based step index and the latest values [series, target, row], newest last and NaN-padded for shorter
# series. Returns the next values [series, target].
ForecastStep = Callable[[int, np.ndarray], np.ndarray]

SERIES_PER_BATCH = 256


def numbers(column: pa.Array | pa.ChunkedArray, *row_shape: int) -> np.ndarray:
    """Convert an Arrow column of equally sized, possibly nested arrays to a NumPy array [row, *row_shape]."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    while pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), *row_shape)


def _build_padding_mask(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Return a mask that is true at the non-padding positions when the lists are right-padded to a common width."""
    lengths = lists.value_lengths().to_numpy()
    return np.arange(lengths.max() if width is None else width) < lengths[:, None]


def to_padded_array(column: pa.Array) -> np.ndarray:
    """Convert an ``attach_future_inputs`` column to an array [series, day, value], zero-padding shorter series."""
    values = numbers(column.flatten(), -1)
    valid_mask = _build_padding_mask(column)
    padded = np.zeros((*valid_mask.shape, values.shape[1]), values.dtype)
    padded[valid_mask] = values
    return padded


def attach_future_inputs(
    states_df: DataFrame, future_df: DataFrame, series: SeriesSpec, /, **inputs: str
) -> DataFrame:
    """Add each series' sorted future dates to its state row as ``days``, plus one aligned array per named input.

    Series with no future dates are dropped.
    """
    fields_sql = ", ".join(
        [
            f"{series.date} AS days",
            *(f"{sql} AS {name}" for name, sql in inputs.items()),
        ]
    )
    inputs_df = aggregate(
        future_df, series.keys, _plan=f"sort_array(collect_list(struct({fields_sql})))"
    )
    joined_df = join_series_values(states_df, inputs_df, series).filter(
        "size(_plan) > 0"
    )
    return project(
        joined_df,
        states_df.columns,
        **{name: f"_plan.{name}" for name in ("days", *inputs)},
    )


def forecast_recursively(
    states_df: DataFrame,
    series: SeriesSpec,
    targets: Sequence[str],
    lookback: int,
    make_step_fn: Callable[[pa.RecordBatch], ForecastStep],
) -> DataFrame:
    """Forecast ``targets``, returning one row per series and future day.

    ``states_df`` has one row per series, containing its keys, up to ``lookback`` of its latest rows in the struct array
    ``recent``, the arrays from ``attach_future_inputs``, and any other columns that ``make_step_fn`` needs to build the
    step function for a batch.
    """
    key_cols = list(series.keys)
    date_col = series.date

    def forecast_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        forecast_mask = _build_padding_mask(batch["days"])
        horizon = forecast_mask.shape[1]
        values = np.full((len(batch), len(targets), lookback + horizon), np.nan)
        history_mask = _build_padding_mask(batch["recent"], lookback)[:, ::-1]
        for i, target in enumerate(targets):
            values[:, i, :lookback][history_mask] = numbers(
                batch["recent"].flatten().field(target)
            )

        step_fn = make_step_fn(batch)
        for step in range(horizon):
            values[:, :, lookback + step] = step_fn(
                step, values[:, :, step : lookback + step]
            )

        series_indices = np.nonzero(forecast_mask)[0]
        return pa.record_batch(
            {
                **{key: batch[key].take(series_indices) for key in key_cols},
                date_col: batch["days"].flatten(),
                **{
                    target: values[:, i, lookback:][forecast_mask]
                    for i, target in enumerate(targets)
                },
            }
        )

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SERIES_PER_BATCH):
                yield forecast_batch(batch.slice(offset, SERIES_PER_BATCH))

    fields = [StructField(key, states_df.schema[key].dataType) for key in key_cols]
    fields += [
        StructField(date_col, DateType()),
        *(StructField(target, DoubleType()) for target in targets),
    ]
    return states_df.mapInArrow(forecast_partition, StructType(fields))
