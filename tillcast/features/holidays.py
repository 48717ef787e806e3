"""Features for Vietnamese public holidays, the days around them and the run-up to Tet (Lunar New Year)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.dates import next_on_or_after
from tillcast.functions.literals import is_in
from tillcast.functions.numbers import indicator
from tillcast.operators.columns import aggregate, extend, fan_out, project
from tillcast.operators.series import PER_SHOP, SeriesSpec

# The first day of Tet in the years 2012 to 2024.
TET_DATES = (
    date(2012, 1, 23),
    date(2013, 2, 10),
    date(2014, 1, 31),
    date(2015, 2, 19),
    date(2016, 2, 8),
    date(2017, 1, 28),
    date(2018, 2, 16),
    date(2019, 2, 5),
    date(2020, 1, 25),
    date(2021, 2, 12),
    date(2022, 2, 1),
    date(2023, 1, 22),
    date(2024, 2, 10),
)

# Month and day of New Year's Day, Reunification Day, Labour Day and National Day.
FIXED_HOLIDAYS = ((1, 1), (4, 30), (5, 1), (9, 2))

TET_DAYS_BEFORE, TET_DAYS_AFTER = 4, 7
TET_RUSH_DAYS = 21
HOLIDAY_WINDOW_DAYS = 3
MAX_DAYS_TO_TET = 365

HOLIDAY_FEATURES = (
    "is_holiday",
    "days_to_tet",
    "is_pre_tet_rush",
    "is_tet_holiday",
    "is_pre_holiday",
    "is_post_holiday",
    "is_holiday_halo",
)


@dataclass(frozen=True)
class Holidays:
    """The holidays to observe. Extend ``tet_dates`` to support years after 2024."""

    tet_dates: tuple[date, ...] = TET_DATES
    fixed: tuple[tuple[int, int], ...] = FIXED_HOLIDAYS


DEFAULT_HOLIDAYS = Holidays()


def holiday_dimension(
    df: DataFrame, series: SeriesSpec = PER_SHOP, holidays: Holidays = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Return one row per holiday date in the years present in ``df``; ``tet_offset`` is null for fixed holidays."""
    years_df = project(df, year=f"year({series.date})").distinct()
    next_tet = next_on_or_after("make_date(year, 1, 1)", holidays.tet_dates)
    with_tet_df = extend(years_df, tet=f"IF(year({next_tet}) = year, {next_tet}, NULL)")
    holiday_exprs = [
        *(
            (f"try_cast(concat(year, '-{month}-{day}') AS DATE)", "NULL")
            for month, day in holidays.fixed
        ),
        *(
            (f"date_add(tet, {offset})", offset)
            for offset in range(-TET_DAYS_BEFORE, TET_DAYS_AFTER + 1)
        ),
    ]
    dates_df = fan_out(
        with_tet_df,
        [],
        (
            {"holiday_date": date_expr, "tet_offset": f"int({offset})"}
            for date_expr, offset in holiday_exprs
        ),
    )
    return aggregate(
        dates_df.filter("holiday_date IS NOT NULL"),
        ["holiday_date"],
        tet_offset="max(tet_offset)",
    )


def add_holiday_features(
    df: DataFrame,
    series: SeriesSpec = PER_SHOP,
    holidays: Holidays = DEFAULT_HOLIDAYS,
    *,
    booked: str = "true",
) -> DataFrame:
    """Add flags for holidays and the three days before and after them, and the number of days until Tet.

    Holidays apply only in years in which the series has a row, so the end of its last December is not flagged as
    pre-holiday. ``booked`` is a SQL predicate that is true for actuals and false for forecast rows. Forecast rows are
    appended to the series one at a time, so their years are ignored when computing earlier rows.
    """
    date_col = series.date
    lookback_days = TET_DAYS_AFTER + HOLIDAY_WINDOW_DAYS
    with_tet_df = extend(
        df,
        _booked_years=f"collect_set(IF({booked}, year({date_col}), NULL)) {series.whole}",
        _follows_last_year=f"array_contains(collect_set(year({date_col})) {series.so_far}, year({date_col}) - 1)",
        _tet=next_on_or_after(
            f"date_sub({date_col}, {lookback_days})", holidays.tet_dates
        ),
        days_to_tet=f"least(datediff({next_on_or_after(date_col, holidays.tet_dates)}, {date_col}), {MAX_DAYS_TO_TET})",
    )

    def is_year_in_series(holiday_date: str) -> str:
        return f"""CASE sign(year({holiday_date}) - year({date_col}))
            WHEN 0 THEN true WHEN -1 THEN _follows_last_year ELSE array_contains(_booked_years, year({holiday_date})) END"""

    def has_holiday_within(min_offset: int, max_offset: int) -> str:
        """Return a flag expression for a holiday ``min_offset`` to ``max_offset`` days after the row's date."""
        near_tet = f"datediff({date_col}, _tet) BETWEEN {-TET_DAYS_BEFORE - max_offset} AND {TET_DAYS_AFTER - min_offset}"
        shifted_dates = [
            f"date_add({date_col}, {offset})"
            for offset in range(min_offset, max_offset + 1)
        ]
        fixed_conditions = [
            f"({_is_fixed_holiday(shifted, holidays.fixed)} AND {is_year_in_series(shifted)})"
            for shifted in shifted_dates
        ]
        return indicator(
            " OR ".join(
                [f"({near_tet} AND {is_year_in_series('_tet')})", *fixed_conditions]
            )
        )

    flagged_df = extend(
        with_tet_df,
        is_holiday=has_holiday_within(0, 0),
        is_pre_tet_rush=indicator(f"days_to_tet BETWEEN 1 AND {TET_RUSH_DAYS}"),
        is_tet_holiday=indicator("days_to_tet = 0"),
        is_pre_holiday=has_holiday_within(1, HOLIDAY_WINDOW_DAYS),
        is_post_holiday=has_holiday_within(-HOLIDAY_WINDOW_DAYS, -1),
    )
    in_holiday_window = "greatest(is_holiday, is_pre_holiday, is_post_holiday)"
    return project(
        flagged_df,
        [*df.columns, *HOLIDAY_FEATURES[:-1]],
        is_holiday_halo=in_holiday_window,
    )


def _is_fixed_holiday(date_expr: str, fixed_holidays: Iterable[tuple[int, int]]) -> str:
    return is_in(
        f"month({date_expr}) * 100 + day({date_expr})",
        [month * 100 + day_of_month for month, day_of_month in fixed_holidays],
    )
