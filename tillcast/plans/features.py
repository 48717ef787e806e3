"""Standalone queries that compute each block of daily features over all sales days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.features import (
    as_of,
    calendar,
    geography,
    history,
    holidays,
    inventory,
    promotions,
    traffic,
)
from tillcast.features.returns import daily_returns, return_signal
from tillcast.features.reviews import review_signal
from tillcast.features.shipments import shipment_signal
from tillcast.features.table import forecast_days, sales_before
from tillcast.functions.literals import literal, quoted
from tillcast.operators.columns import extend, fan_out, project
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.operators.signals import FeatureSource, attach_feature_sources
from tillcast.settings import PERIODS, TARGETS, Periods
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader

_TRAFFIC_SERIES = SeriesSpec(PER_SHOP.keys, "traffic_date")
_REVIEW_SERIES = SeriesSpec(PER_SHOP.keys, "review_date")


def _load_sales_days(tables: TableReader) -> DataFrame:
    return project(tables["daily_sales"], PER_SHOP.grain)


def _attach_to_sales_days(tables: TableReader, signal: FeatureSource) -> DataFrame:
    return attach_feature_sources(_load_sales_days(tables), PER_SHOP, signal)


def _load_customer_regions(tables: TableReader) -> DataFrame:
    return geography.customer_regions(tables["customers"], tables["zip_regions"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, calendar flags, cyclical seasonality terms and trend terms."""
    return calendar.add_calendar_features(
        _load_sales_days(TableReader(spark, data_dir))
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holiday dimension for all years with sales."""
    return holidays.holiday_dimension(_load_sales_days(TableReader(spark, data_dir)))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday, pre-holiday and post-holiday flags and the number of days until Tet."""
    return holidays.add_holiday_features(_load_sales_days(TableReader(spark, data_dir)))


def target_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged revenue and cost, both raw and log-transformed."""
    return history.add_lag_features(TableReader(spark, data_dir)["daily_sales"]).drop(
        *TARGETS
    )


def target_yoy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year momentum and the lagged cost ratio."""
    return history.add_yoy_features(TableReader(spark, data_dir)["daily_sales"]).drop(
        *TARGETS
    )


def target_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of revenue and cost."""
    return history.add_rolling_features(
        TableReader(spark, data_dir)["daily_sales"]
    ).drop(*TARGETS)


def target_ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted means of revenue and cost over all preceding days."""
    return history.add_ewm_features(TableReader(spark, data_dir)["daily_sales"]).drop(
        *TARGETS
    )


def horizon_known_features(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Return each shop's forecast horizon with the holiday and promotion features that are known in advance."""
    tables = TableReader(spark, data_dir)
    horizon_df = forecast_days(
        sales_before(tables["daily_sales"], periods.cutoff),
        periods.cutoff,
        periods.forecast_end,
    )
    with_promos_df = attach_feature_sources(
        horizon_df,
        PER_SHOP,
        promotions.promotion_signal(tables["promotions"], horizon_df),
    )
    with_holidays_df = holidays.add_holiday_features(with_promos_df, booked="false")
    with_step_df = extend(
        with_holidays_df,
        horizon_step=f"datediff(sales_date, {literal(periods.cutoff)}) + 1",
    )
    feature_cols = [
        "is_holiday",
        "is_pre_holiday",
        "is_post_holiday",
        "days_to_tet",
        "promo_n_active",
    ]
    return project(with_step_df, [*PER_SHOP.grain, "horizon_step", *feature_cols])


def traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web traffic per shop and day, with sessions pivoted by traffic source."""
    return traffic.daily_traffic(
        TableReader(spark, data_dir)["web_traffic"], _TRAFFIC_SERIES
    )


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and rolling web traffic, in total and per source."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(tables, traffic.traffic_signal(tables["web_traffic"]))


def discovered_source_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lagged and rolling sessions for every traffic source in the data and return them unpivoted by source.

    The stored table has two columns per source. Its ``notes`` metadata lists the sources in order, with their columns.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")
    tables = TableReader(spark, data_dir)
    sources = traffic.find_sources(tables["web_traffic"])
    source_cols = {
        source: (name, f"{name}_roll7")
        for source, name in traffic.source_columns(sources).items()
    }
    features_df = _attach_to_sales_days(
        tables, traffic.traffic_signal(tables["web_traffic"], sources=sources)
    )
    wide_df = project(
        features_df,
        [*PER_SHOP.grain, *(name for cols in source_cols.values() for name in cols)],
    )
    metadata = {
        "sources": [
            {"traffic_source": source, "columns": cols}
            for source, cols in source_cols.items()
        ]
    }
    stored_df = StoredTable(spark, f"{output_dir}/source_features").replace(
        wide_df, notes=metadata
    )

    output_cols = ("traffic_source", "feature_name", "sessions_lag1", "sessions_roll7")
    row_exprs = [
        (
            literal(source),
            literal(traffic.source_column_name(source)),
            *map(quoted, cols),
        )
        for source, cols in source_cols.items()
    ]
    projections = (
        dict(zip(output_cols, exprs))
        for exprs in row_exprs or [("''", "''", "0D", "0D")]
    )
    return fan_out(
        stored_df if row_exprs else stored_df.filter("false"),
        PER_SHOP.grain,
        projections,
    )


def promo_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each promotion's percentage or fixed-amount discount to an effective rate."""
    promotions_df = promotions.add_effective_rate(
        TableReader(spark, data_dir)["promotions"]
    )
    return project(
        promotions_df, ["promo_id", "shop_id", "promo_type", "effective_rate"]
    )


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the promotions active on each day."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(
        tables,
        promotions.promotion_signal(tables["promotions"], _load_sales_days(tables)),
    )


def inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventory per shop and snapshot."""
    return inventory.aggregate_snapshots(TableReader(spark, data_dir)["inventory"])


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the previous calendar month's inventory."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(
        tables, inventory.inventory_signal(tables["inventory"])
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and rolling review ratings and counts."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(tables, review_signal(tables["reviews"]))


def shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and rolling delivery times, fees and shipment counts."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(tables, shipment_signal(tables["shipments"]))


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and rolling return counts and refunds."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(
        tables, return_signal(daily_returns(tables["product_returns"]))
    )


def region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of reviews per shop and day."""
    tables = TableReader(spark, data_dir)
    counts_df = geography.reviews_by_region(
        tables["reviews"], _load_customer_regions(tables), _REVIEW_SERIES
    )
    return geography.add_region_share(counts_df, _REVIEW_SERIES)


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each shop's daily reviews across regions and in the largest cities."""
    tables = TableReader(spark, data_dir)
    counts_df = geography.reviews_by_region(
        tables["reviews"], _load_customer_regions(tables), _REVIEW_SERIES
    )
    return geography.daily_concentration(counts_df, _REVIEW_SERIES)


def geography_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged regional concentration of reviews."""
    tables = TableReader(spark, data_dir)
    return _attach_to_sales_days(
        tables,
        geography.geography_signal(tables["reviews"], _load_customer_regions(tables)),
    )


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, ratings, shipments and returns over trailing calendar-day windows, excluding the current day."""
    tables = TableReader(spark, data_dir)
    return as_of.add_calendar_window_features(
        _load_sales_days(tables),
        tables["web_traffic"],
        tables["reviews"],
        tables["shipments"],
        tables["product_returns"],
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings and delivery times using only the data available as of each day."""
    tables = TableReader(spark, data_dir)
    return as_of.add_point_in_time_features(
        _load_sales_days(tables), tables["reviews"], tables["shipments"]
    )
