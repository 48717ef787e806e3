"""Match date intervals to days with equi-joins, avoiding a range join that would compare every pair of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.operators.columns import extend


def split_intervals_by_month(
    intervals_df: DataFrame, start_col: str, end_col: str, within: DataFrame
) -> DataFrame:
    """Split closed date intervals into one row per overlapping month, clamping the start and end to that month.

    Intervals are first clamped to the date range of the single-column DataFrame ``within``, so an open end encoded as
    a far-future date adds no extra rows. Intervals with null or reversed bounds are dropped.
    """
    (date_col,) = within.columns
    date_range = within.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last)"
    ).scalar()
    overlapping_df = intervals_df.withColumn("_span", date_range).filter(
        expr(
            f"{start_col} <= {end_col} AND {start_col} <= _span.last AND {end_col} >= _span.first"
        )
    )
    clamped_df = extend(
        overlapping_df,
        **{
            start_col: f"greatest({start_col}, _span.first)",
            end_col: f"least({end_col}, _span.last)",
        },
    )
    exploded_df = extend(
        clamped_df,
        _month=f"explode(sequence(trunc({start_col}, 'MONTH'), {end_col}, INTERVAL 1 MONTH))",
    )
    monthly_df = extend(
        exploded_df,
        **{
            start_col: f"greatest({start_col}, _month)",
            end_col: f"least({end_col}, last_day(_month))",
        },
    )
    return monthly_df.drop("_span", "_month")
