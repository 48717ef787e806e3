"""Date-derived features: date parts, calendar flags, Fourier terms and trend terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal
from tillcast.functions.numbers import indicator
from tillcast.operators.columns import extend
from tillcast.operators.series import PER_SHOP, SeriesSpec

# The retail group's first trading day, used as day 0 of the trend.
TREND_ORIGIN = date(2012, 7, 4)

# Salaries are paid between the 25th of one month and the 5th of the next.
PAYDAY_FROM, PAYDAY_TO = 25, 5


def calendar_columns(
    date_col: str, trend_origin: date = TREND_ORIGIN
) -> dict[str, str]:
    """Return SQL expressions for the 25 calendar features of a date column, in a fixed order."""
    return {
        **_date_parts(date_col),
        **_calendar_flags(date_col),
        **yearly_fourier_terms(date_col),
        **weekly_fourier_terms(date_col),
        **_trend_terms(date_col, trend_origin),
    }


def _date_parts(date_col: str) -> dict[str, str]:
    """Return date part expressions. Monday is day 0. The week is the ISO week, but the year is the calendar year."""
    return {
        "day_of_week": f"weekday({date_col})",
        "day_of_month": f"day({date_col})",
        "day_of_year": f"dayofyear({date_col})",
        "week_of_year": f"weekofyear({date_col})",
        "month": f"month({date_col})",
        "quarter": f"quarter({date_col})",
        "year": f"year({date_col})",
    }


def _calendar_flags(date_col: str) -> dict[str, str]:
    """Return calendar flag expressions. A double date, such as 11 November, is an online shopping day."""
    is_month_end = f"{date_col} = last_day({date_col})"
    return {
        "is_weekend": indicator(f"weekday({date_col}) >= 5"),
        "is_month_start": indicator(f"day({date_col}) = 1"),
        "is_month_end": indicator(is_month_end),
        "is_quarter_end": indicator(f"{is_month_end} AND month({date_col}) % 3 = 0"),
        "is_payday_window": indicator(
            f"day({date_col}) >= {PAYDAY_FROM} OR day({date_col}) <= {PAYDAY_TO}"
        ),
        "is_double_date": indicator(f"day({date_col}) = month({date_col})"),
    }


def yearly_fourier_terms(date_col: str) -> dict[str, str]:
    return _fourier_terms("year", f"dayofyear({date_col})", period=365.25, harmonics=3)


def weekly_fourier_terms(date_col: str) -> dict[str, str]:
    return _fourier_terms("week", f"weekday({date_col})", period=7.0, harmonics=2)


def _fourier_terms(
    seasonality: str, time_index: str, period: float, harmonics: int
) -> dict[str, str]:
    return {
        f"{trig_fn}_{seasonality}_{harmonic}": f"{trig_fn}(2 * pi() * {harmonic} * {time_index} / {literal(period)})"
        for harmonic in range(1, harmonics + 1)
        for trig_fn in ("sin", "cos")
    }


def _trend_terms(date_col: str, origin: date) -> dict[str, str]:
    elapsed_days = f"datediff({date_col}, {literal(origin)})"
    return {
        "trend_days": elapsed_days,
        "trend_days_sq": f"CAST({elapsed_days} AS DOUBLE) * {elapsed_days}",
    }


CALENDAR_FEATURES = tuple(calendar_columns(PER_SHOP.date))


def add_calendar_features(
    df: DataFrame, series: SeriesSpec = PER_SHOP, trend_origin: date = TREND_ORIGIN
) -> DataFrame:
    """Add date parts, calendar flags, yearly and weekly Fourier terms and trend terms."""
    return extend(df, **calendar_columns(series.date, trend_origin))
