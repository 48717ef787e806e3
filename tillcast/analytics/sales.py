"""Reports on actual daily sales per shop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillcast.features.holidays import (
    DEFAULT_HOLIDAYS,
    TET_DAYS_AFTER,
    TET_RUSH_DAYS,
    Holidays,
)
from tillcast.features.table import sales_before
from tillcast.functions.dates import next_on_or_after
from tillcast.functions.numbers import to_log
from tillcast.operators.columns import aggregate, extend
from tillcast.operators.series import PER_SHOP
from tillcast.settings import PERIODS, WARMUP_ROWS

# Baseline sales are measured over the four weeks before an event.
BASELINE_DAYS = 28


def summarize_history(sales: DataFrame, cutoff: date = PERIODS.cutoff) -> DataFrame:
    """Summarize each shop's date range, missing days, and post-warm-up row count and log revenue statistics."""
    history_df = extend(
        sales_before(sales, cutoff),
        skipped=f"coalesce(datediff(sales_date, {PER_SHOP.lag('sales_date')}) - 1L, 0)",
        is_usable=f"{PER_SHOP.row_number} > {WARMUP_ROWS}",
    )
    usable_log_revenue = f"IF(is_usable, {to_log('revenue')}, NULL)"
    return aggregate(
        history_df,
        ["shop_id"],
        row_count="count(*)",
        first_date="min(sales_date)",
        last_date="max(sales_date)",
        missing_days="sum(skipped)",
        longest_gap_days="max(skipped)",
        usable_rows="count_if(is_usable)",
        log_revenue_mean=f"avg({usable_log_revenue})",
        log_revenue_std=f"stddev_samp({usable_log_revenue})",
    )


def tet_profile(sales: DataFrame, holidays: Holidays = DEFAULT_HOLIDAYS) -> DataFrame:
    """Compute each shop's daily revenue relative to its baseline, from three weeks before Tet to one week after.

    The baseline is the mean revenue of the four weeks before that window. ``revenue_index`` is averaged across
    years, excluding years whose baseline is missing or not positive.
    """
    with_tet_df = extend(
        sales,
        tet=next_on_or_after(
            f"date_sub(sales_date, {TET_DAYS_AFTER})", holidays.tet_dates
        ),
    )
    with_offset_df = extend(with_tet_df, day_offset="datediff(sales_date, tet)")
    season_df = with_offset_df.filter(f"day_offset >= -{TET_RUSH_DAYS + BASELINE_DAYS}")
    in_baseline = f"day_offset < -{TET_RUSH_DAYS}"
    with_baseline_df = extend(
        season_df,
        base=f"avg(IF({in_baseline}, revenue, NULL)) OVER (PARTITION BY shop_id, tet)",
    )
    return aggregate(
        with_baseline_df.filter(f"base > 0 AND NOT {in_baseline}"),
        ["shop_id", "day_offset"],
        year_count="count(*)",
        revenue_index="avg(revenue / base)",
    )
