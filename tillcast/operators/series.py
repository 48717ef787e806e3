"""Daily time series and their window specifications.

A series has at most one row per day, so its length is bounded by the calendar regardless of how many raw events a shop
or product has. This makes it safe to process a whole series in one task. Facts must be aggregated to daily grain
before any of these windows is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.functions.literals import quoted
from tillcast.operators.columns import Expressions, aggregate, extend, project, stack
from tillcast.operators.sizes import get_input_bytes, get_shuffle_partitions

# Computing history features for this much stored sales data (about 20,000 rows) takes one core a second or two.
_SPREAD_BYTES = 160 * 1024


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series and the date column that orders it. Without keys, all rows form one series."""

    keys: tuple[str, ...]
    date: str = "sales_date"

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.date]

    @property
    def _partition(self) -> str:
        return "PARTITION BY " + ", ".join(map(quoted, self.keys)) if self.keys else ""

    def _over(self, window_frame: str = "") -> str:
        return f"OVER ({self._partition} ORDER BY {quoted(self.date)} {window_frame})"

    @property
    def whole(self) -> str:
        """The window over all rows of the series."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    @property
    def so_far(self) -> str:
        """The window over the current row and all preceding rows."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    @property
    def to_date(self) -> str:
        """The window over all rows dated on or before the current row's date."""
        return self._over("RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    @property
    def earlier(self) -> str:
        """The window over all preceding rows, excluding the current row."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def row_number(self) -> str:
        return f"row_number() {self._over()}"

    def previous_rows(self, num_rows: int) -> str:
        """Return the window over up to ``num_rows`` preceding rows. Days without a row are skipped."""
        return self._over(f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING")

    def previous_days(self, num_days: int) -> str:
        """Return the window over the ``num_days`` calendar days before the current row's date."""
        return self._over(f"RANGE BETWEEN {num_days} PRECEDING AND 1 PRECEDING")

    def lag(self, expr: str, offset: int = 1, default: str = "NULL") -> str:
        return f"lag({expr}, {offset}, {default}) {self._over()}"

    @staticmethod
    def partitions_for(df: DataFrame) -> int:
        """Return the partition count for feature computation, which costs more per byte than AQE assumes."""
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return min(
            max(num_cores, get_input_bytes(df) // _SPREAD_BYTES),
            get_shuffle_partitions(df),
        )

    def spread(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition by the series keys, if there are any."""
        return (
            df.repartition(num_partitions or self.partitions_for(df), *self.keys)
            if self.keys
            else df
        )


PER_SHOP = SeriesSpec(("shop_id",))
ALL_SHOPS = SeriesSpec(())


def aggregate_daily(
    events_df: DataFrame, series: SeriesSpec, event_date: str, /, **measures: str
) -> DataFrame:
    """Aggregate events to one row per series and day. Events with a null date are dropped."""
    dated_df = extend(
        events_df.filter(f"{event_date} IS NOT NULL"), **{series.date: event_date}
    )
    return aggregate(dated_df, series.grain, **measures)


def attach_calendar_windows(
    daily_df: DataFrame,
    daily_events_df: DataFrame,
    series: SeriesSpec,
    features: Expressions,
) -> DataFrame:
    """Add features to ``daily_df`` computed over calendar windows (``previous_days``, ``to_date``) of another series.

    The two are unioned into one timeline, which takes a single shuffle; a range join would compare every pair of days.
    """
    timeline_df = stack([extend(daily_df, _is_day="true"), daily_events_df])
    return project(
        extend(timeline_df, **features).filter("_is_day"),
        [*daily_df.columns, *features],
    )


def join_series_values(
    daily_df: DataFrame, per_series_df: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Left join ``per_series_df``, which has one row per series, to every row of that series.

    That table grows with the number of series and may be far larger than Spark estimates, so it is never broadcast.
    """
    if series.keys:
        return daily_df.join(per_series_df.hint("merge"), list(series.keys), "left")
    values_struct = per_series_df.selectExpr("struct(*)").scalar()
    return daily_df.withColumn("_values", values_struct).selectExpr(
        "* EXCEPT (_values)", "_values.*"
    )
