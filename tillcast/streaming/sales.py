"""Live tables over the feed of booked sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillcast.features.history import YEAR_ROWS
from tillcast.functions.arrays import array_tail
from tillcast.functions.literals import literal
from tillcast.models.metrics import rmse_sql
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.operators.smoothing import EwmSpec
from tillcast.settings import PERIODS, TARGETS
from tillcast.streaming.live_table import LiveTable

NEXT_DAY_LAGS = (1, 7, YEAR_ROWS)
MONTH_ROWS = 30


def build_next_day_features(sales: DataFrame) -> LiveTable:
    """Build the lag, rolling and EWM features for each shop's next forecast.

    A late-arriving day shifts every later row, so the state holds each shop's full series, at most one row per day.
    """
    series_df = aggregate(
        sales,
        ["shop_id"],
        days=f"sort_array(collect_list(struct(sales_date, {', '.join(TARGETS)})))",
    )
    rolling_windows = {
        target: array_tail(f"days.{target}", MONTH_ROWS) for target in TARGETS
    }
    mean_exprs = {
        f"_{target}_mean": f"aggregate({window}, 0D, (s, x) -> s + x) / size({window})"
        for target, window in rolling_windows.items()
    }
    feature_exprs = {
        "row_count": "bigint(size(days))",
        "last_date": "element_at(days, -1).sales_date",
    }
    for target, window in rolling_windows.items():
        sum_of_squares = (
            f"aggregate({window}, 0D, (s, x) -> s + pow(x - _{target}_mean, 2))"
        )
        feature_exprs |= {
            f"{target}_lag{lag}": f"try_element_at(days, -{lag}).{target}"
            for lag in NEXT_DAY_LAGS
        }
        feature_exprs[f"{target}_roll_mean_{MONTH_ROWS}"] = f"_{target}_mean"
        feature_exprs[f"{target}_roll_std_{MONTH_ROWS}"] = (
            f"sqrt({sum_of_squares} / greatest(size({window}) - 1, 1))"
        )
        feature_exprs[f"{target}_ewm{MONTH_ROWS}"] = (
            EwmSpec(target, MONTH_ROWS).state_after(f"days.{target}") + ".level"
        )
    return LiveTable(
        project(extend(series_df, **mean_exprs), ["shop_id"], **feature_exprs),
        ("shop_id",),
    )


def compute_weekday_forecast(
    sales: DataFrame, start: date = PERIODS.holdout_start
) -> DataFrame:
    """Compute a static ``forecast`` per shop and ``weekday`` as the mean revenue in the year before ``start``."""
    prior_year_df = sales.filter(
        f"sales_date >= add_months({literal(start)}, -12) AND sales_date < {literal(start)}"
    )
    return aggregate(
        extend(prior_year_df, weekday="weekday(sales_date)"),
        ["shop_id", "weekday"],
        forecast="avg(revenue)",
    )


def build_forecast_errors(
    sales: DataFrame, forecast: DataFrame, start: date = PERIODS.holdout_start
) -> LiveTable:
    """Track each shop's monthly error from ``start`` onward against a stored ``compute_weekday_forecast`` result."""
    key = ("shop_id", "sales_month")
    actuals_df = extend(
        sales.filter(f"sales_date >= {literal(start)}"),
        weekday="weekday(sales_date)",
        sales_month="trunc(sales_date, 'MONTH')",
    )
    monthly_errors_df = aggregate(
        join_dimension(actuals_df, forecast, ["shop_id", "weekday"], "inner"),
        key,
        day_count="count(*)",
        actual_total="sum(revenue)",
        forecast_total="sum(forecast)",
        mae="avg(abs(forecast - revenue))",
        rmse=rmse_sql("forecast", "revenue"),
    )
    return LiveTable(monthly_errors_df, key)
