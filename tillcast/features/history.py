"""Autoregressive features computed from each series' sales history.

Offsets count rows, not days, so missing days are skipped. Every feature excludes the current row. Logarithms are
``ln(1 + value)`` without clipping, and null for a value of -1 or less.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal
from tillcast.operators.columns import extend, project
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.operators.smoothing import EwmSpec, add_lagged_ewm
from tillcast.operators.trailing import RollingStat, add_rolling_stats
from tillcast.settings import TARGETS

YEAR_ROWS = 365

# Added to the denominator so that a day with zero sales gives a very large ratio instead of null.
RATIO_EPSILON = 1e-9


@dataclass(frozen=True)
class HistoryConfig:
    """Targets, lags, rolling window sizes and exponentially weighted mean (EWM) spans for the history features."""

    targets: tuple[str, ...] = TARGETS
    lags: tuple[int, ...] = (1, 7, 14, 28, 30, 91, YEAR_ROWS)
    log_lags: tuple[int, ...] = (1, 7, 28, 91, YEAR_ROWS)
    windows: tuple[int, ...] = (7, 14, 30, 91)
    spans: tuple[int, ...] = (7, 30)
    log_spans: tuple[int, ...] = (30,)

    @property
    def depth(self) -> int:
        """Maximum lookback of the lags and rolling windows, in rows."""
        return max(YEAR_ROWS + 1, *self.lags, *self.log_lags, *self.windows)

    @property
    def has_cost_ratio(self) -> bool:
        return {"revenue", "cogs"} <= set(self.targets)

    @property
    def blocks(self) -> dict[str, tuple[str, ...]]:
        return {
            "target_lag_features": tuple(self.lag_columns()),
            "target_yoy_features": tuple(self.yoy_columns()),
            "target_rolling_features": tuple(self.trailing()),
            "target_ewm_features": tuple(self.means()),
        }

    @property
    def names(self) -> list[str]:
        return [name for block in self.blocks.values() for name in block]

    def lag_columns(self, series: SeriesSpec = PER_SHOP) -> dict[str, str]:
        columns = {}
        for target in self.targets:
            columns |= {
                f"{target}_lag{offset}": series.lag(target, offset)
                for offset in self.lags
            }
            columns |= {
                f"log_{target}_lag{offset}": series.lag(f"log1p({target})", offset)
                for offset in self.log_lags
            }
        return columns

    def yoy_columns(self, series: SeriesSpec = PER_SHOP) -> dict[str, str]:
        """Return expressions for the previous row's year-on-year change and cost-to-revenue ratio."""
        columns = {}
        for target in self.targets:
            previous = series.lag(target)
            prior_year = series.lag(target, YEAR_ROWS + 1)
            columns[f"{target}_yoy_log_diff"] = (
                f"log1p({previous}) - log1p({prior_year})"
            )
            columns[f"{target}_yoy_ratio"] = _safe_ratio(previous, prior_year)
        if self.has_cost_ratio:
            columns["margin_ratio_lag1"] = _safe_ratio(
                series.lag("cogs"), series.lag("revenue")
            )
        return columns

    def trailing(self) -> dict[str, RollingStat]:
        statistics = {}
        for target in self.targets:
            for window_size in self.windows:
                statistics[f"{target}_roll_mean_{window_size}"] = RollingStat(
                    target, window_size
                )
                statistics[f"{target}_roll_std_{window_size}"] = RollingStat(
                    target, window_size, deviation=True
                )
                statistics[f"log_{target}_roll_mean_{window_size}"] = RollingStat(
                    f"log1p({target})", window_size
                )
        return statistics

    def means(self) -> dict[str, EwmSpec]:
        ewm_specs = {}
        for target in self.targets:
            ewm_specs |= {
                f"{target}_ewm{span}": EwmSpec(target, span) for span in self.spans
            }
            ewm_specs |= {
                f"log_{target}_ewm{span}": EwmSpec(f"log1p({target})", span)
                for span in self.log_spans
            }
        return ewm_specs


DEFAULT_HISTORY_CONFIG = HistoryConfig()


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator} + {literal(RATIO_EPSILON)})"


def add_lag_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add raw and log-transformed lags of the targets."""
    return extend(sales, **config.lag_columns(series))


def add_yoy_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add year-on-year change features and the lagged cost-to-revenue ratio."""
    return extend(sales, **config.yoy_columns(series))


def add_rolling_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add rolling means and sample standard deviations; the standard deviation of fewer than two rows is 0."""
    return add_rolling_stats(series.spread(sales), series, config.trailing())


def add_ewm_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add exponentially weighted means over all preceding rows."""
    return add_lagged_ewm(series.spread(sales), series, config.means())


def add_windowed_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add the rolling, lag and year-on-year features, which look back at most ``config.depth`` rows."""
    rolling_df = add_rolling_stats(sales, series, config.trailing())
    return extend(
        rolling_df, **config.lag_columns(series), **config.yoy_columns(series)
    )


def add_history_features(
    sales: DataFrame,
    series: SeriesSpec = PER_SHOP,
    config: HistoryConfig = DEFAULT_HISTORY_CONFIG,
) -> DataFrame:
    """Add all history features, skipping targets that are not columns of ``sales``."""
    config = replace(
        config,
        targets=tuple(target for target in config.targets if target in sales.columns),
    )
    if not config.targets:
        return sales
    features_df = add_windowed_features(
        add_lagged_ewm(sales, series, config.means()), series, config
    )
    return project(features_df, [*sales.columns, *config.names])
