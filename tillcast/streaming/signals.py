"""Live tables over the traffic, return and review feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.features.geography import add_customer_region
from tillcast.features.reviews import RATING_MEASURES
from tillcast.features.traffic import TRAFFIC_TOTALS
from tillcast.functions.dates import explode_date_range
from tillcast.functions.numbers import total
from tillcast.operators.columns import aggregate, extend
from tillcast.streaming.live_table import LiveTable, first_arrivals

RETURN_WINDOW_DAYS = 7


def build_traffic_totals(traffic: DataFrame) -> LiveTable:
    """Aggregate traffic per shop and day, with a count of rows loaded more than one day after the traffic date."""
    key = ("shop_id", "traffic_date")
    late_rows_expr = "count_if(datediff(CAST(loaded_at AS DATE), traffic_date) > 1)"
    daily_totals_df = aggregate(
        traffic.filter("traffic_date IS NOT NULL"),
        key,
        **TRAFFIC_TOTALS,
        late_rows=late_rows_expr,
    )
    return LiveTable(daily_totals_df, key)


def build_return_windows(
    returns: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> LiveTable:
    """Aggregate deduplicated returns and refunds per shop over a sliding window ending on each ``window_end``."""
    key = ("shop_id", "window_end")
    deduplicated_df = first_arrivals(
        returns.filter("return_date IS NOT NULL").drop("loaded_at")
    )
    windowed_df = extend(
        deduplicated_df,
        window_end=explode_date_range(
            "return_date", f"date_add(return_date, {window_days - 1})"
        ),
    )
    return LiveTable(
        aggregate(
            windowed_df,
            key,
            return_count="count(*)",
            refund_total=total("refund_amount"),
        ),
        key,
    )


def build_regional_ratings(
    reviews: DataFrame, regions: DataFrame, past_reviews: DataFrame | None = None
) -> LiveTable:
    """Aggregate review counts and ratings per region and day, using the static customer-to-region lookup ``regions``.

    If the lookup is too large to broadcast, ``past_reviews`` identifies the hot customer keys that need salting.
    """
    key = ("region", "review_date")
    enriched_df = add_customer_region(
        reviews.filter("review_date IS NOT NULL"), regions, past_reviews
    )
    return LiveTable(
        aggregate(enriched_df, key, review_count="count(*)", **RATING_MEASURES), key
    )
