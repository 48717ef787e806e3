"""Build the daily feature table from the calendar, holidays, sales history and seven auxiliary sources."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tillcast.features.calendar import CALENDAR_FEATURES, add_calendar_features
from tillcast.features.geography import (
    GEOGRAPHY_FEATURES,
    TOP_CITIES,
    customer_regions,
    geography_signal,
)
from tillcast.features.history import (
    DEFAULT_HISTORY_CONFIG,
    HistoryConfig,
    add_history_features,
)
from tillcast.features.holidays import (
    HOLIDAY_FEATURES,
    DEFAULT_HOLIDAYS,
    Holidays,
    add_holiday_features,
)
from tillcast.features.inventory import INVENTORY_FEATURES, inventory_signal
from tillcast.features.promotions import PROMOTION_FEATURES, promotion_signal
from tillcast.features.returns import RETURN_FEATURES, daily_returns, return_signal
from tillcast.features.reviews import REVIEW_FEATURES, review_signal
from tillcast.features.shipments import SHIPMENT_FEATURES, shipment_signal
from tillcast.features.traffic import (
    TRAFFIC_SOURCES,
    TRAFFIC_TOTALS,
    find_sources,
    traffic_feature_names,
    traffic_signal,
)
from tillcast.functions.dates import explode_date_range
from tillcast.functions.literals import array_of, literal
from tillcast.operators.columns import aggregate, extend, project, stack
from tillcast.operators.series import PER_SHOP, ALL_SHOPS, SeriesSpec
from tillcast.operators.signals import FeatureSource, attach_feature_sources
from tillcast.settings import TARGETS
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader

FEATURE_INPUTS = (
    "daily_sales",
    "web_traffic",
    "promotions",
    "inventory",
    "reviews",
    "shipments",
    "product_returns",
    "customers",
    "zip_regions",
)

# Distinguishes actuals (true) from forecast rows (false) in a DataFrame that contains both.
IS_BOOKED_COLUMN = "is_booked"


@dataclass(frozen=True)
class FeatureOptions:
    """Series definition and per-block feature settings. The defaults produce 152 features.

    If ``sources`` is ``None``, columns are generated for every traffic source found in the data.
    """

    series: SeriesSpec = PER_SHOP
    history: HistoryConfig = DEFAULT_HISTORY_CONFIG
    holidays: Holidays = DEFAULT_HOLIDAYS
    sources: tuple[str, ...] | None = TRAFFIC_SOURCES
    top_cities: tuple[str, ...] = TOP_CITIES

    def with_sources(
        self, tables: TableReader, cache_path: str | None = None
    ) -> FeatureOptions:
        """Return options with ``sources`` resolved. With ``cache_path``, later runs reuse the first run's sources."""
        if self.sources is not None:
            return self
        cache_table = cache_path and StoredTable(tables.spark, cache_path)
        if cache_table and cache_table.exists():
            return replace(self, sources=tuple(cache_table.notes()))
        sources = find_sources(tables["web_traffic"])
        if cache_table:
            cache_table.replace(
                tables.spark.createDataFrame(zip(sources), "traffic_source string"),
                notes=sources,
            )
        return replace(self, sources=sources)

    @property
    def blocks(self) -> dict[str, tuple[str, ...]]:
        """Feature names grouped by block, in a fixed order."""
        return {
            "calendar_features": CALENDAR_FEATURES,
            "holiday_features": HOLIDAY_FEATURES,
            **self.history.blocks,
            "traffic_features": traffic_feature_names(self.sources),
            "promotion_features": PROMOTION_FEATURES,
            "inventory_features": INVENTORY_FEATURES,
            "review_features": REVIEW_FEATURES,
            "shipment_features": SHIPMENT_FEATURES,
            "return_features": RETURN_FEATURES,
            "geography_features": GEOGRAPHY_FEATURES,
        }

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for block in self.blocks.values() for name in block)

    @property
    def side_names(self) -> tuple[str, ...]:
        """Names of the features derived from auxiliary tables rather than the sales table."""
        base_features = {*CALENDAR_FEATURES, *HOLIDAY_FEATURES, *self.history.names}
        return tuple(name for name in self.names if name not in base_features)

    @property
    def known_ahead(self) -> set[str]:
        """Names of the exogenous features, which do not depend on the targets and so are available before forecasting."""
        return set(self.names).difference(self.history.names)


SHOP_FEATURES = FeatureOptions()
GROUP_FEATURES = FeatureOptions(series=ALL_SHOPS)

FEATURES = SHOP_FEATURES.names
FEATURE_BLOCKS = SHOP_FEATURES.blocks
HISTORY_BLOCKS = DEFAULT_HISTORY_CONFIG.blocks


class InvalidSalesError(ValueError):
    """Raised when sales are not a valid daily time series, which would silently corrupt lag features."""


def sales_before(
    sales: DataFrame, cutoff: date, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Return the sales history available to models: rows dated strictly before ``cutoff``."""
    return sales.filter(f"{series.date} < {literal(cutoff)}")


def aggregate_sales(sales: DataFrame, series: SeriesSpec = ALL_SHOPS) -> DataFrame:
    """Roll sales up to a coarser grain, by default a single series across all shops."""
    return aggregate(
        sales, series.grain, **{target: f"sum({target})" for target in TARGETS}
    )


def validate_sales(sales: DataFrame, series: SeriesSpec = PER_SHOP) -> None:
    """Raise ``InvalidSalesError`` if a series has duplicate dates or any key, date or target is null."""
    has_null = " OR ".join(f"{name} IS NULL" for name in (*series.grain, *TARGETS))
    daily_checks = aggregate(
        sales, series.grain, rows="count(*)", has_null=f"bool_or({has_null})"
    )
    invalid_row = daily_checks.filter("rows > 1 OR has_null").first()
    if invalid_row:
        reason = "has a null" if invalid_row["has_null"] else "is repeated"
        raise InvalidSalesError(
            f"The sales row {', '.join(f'{name}={invalid_row[name]}' for name in series.grain)} {reason}"
        )


def forecast_days(
    sales: DataFrame, start_date: date, end_date: date, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Return one row per series and day in the inclusive range, keeping only days after the series' last sales date."""
    last_dates = aggregate(sales, series.keys, _last=f"max({series.date})").filter(
        "_last IS NOT NULL"
    )
    start_expr = f"greatest({literal(start_date)}, date_add(_last, 1))"
    return project(
        last_dates,
        series.keys,
        **{series.date: explode_date_range(start_expr, literal(end_date))},
    )


def append_forecast_days(sales: DataFrame, future_days: DataFrame) -> DataFrame:
    """Union sales with forecast rows (null targets) so that both share a single scan of the auxiliary tables."""
    return stack(
        [
            extend(sales, **{IS_BOOKED_COLUMN: "true"}),
            extend(future_days, **{IS_BOOKED_COLUMN: "false"}),
        ]
    )


def build_features(
    sales: DataFrame,
    tables: TableReader,
    options: FeatureOptions = SHOP_FEATURES,
    wanted: Collection[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Add all features to each sales row, or only the calendar block and the blocks containing a ``wanted`` feature.

    Each auxiliary table is first aggregated by day, which spreads the work across tasks even when the data is skewed
    toward one shop. Rows before ``since`` are used only as lookback history: they do not get all features and are
    excluded from the output. No other rows are added or dropped.
    """
    options, series = options.with_sources(tables), options.series
    output_filter = f"{series.date} >= {literal(since)}" if since else "true"

    def is_requested(names: Iterable[str]) -> bool:
        return wanted is None or any(name in wanted for name in names)

    def add_holiday_and_history_features(df: DataFrame) -> DataFrame:
        if is_requested(HOLIDAY_FEATURES):
            is_booked = (
                IS_BOOKED_COLUMN if IS_BOOKED_COLUMN in sales.columns else "true"
            )
            df = add_holiday_features(df, series, options.holidays, booked=is_booked)
        return (
            add_history_features(df, series, options.history)
            if is_requested(options.history.names)
            else df
        )

    def build_geography_source() -> FeatureSource:
        regions = customer_regions(tables["customers"], tables["zip_regions"])
        return geography_signal(tables["reviews"], regions, series, options.top_cities)

    # Shipments and reviews each need an extra pass to fill nulls, so they run while the other blocks are still packed.
    # The shipments window must precede the reviews join, or Spark would re-sort the wide rows by date.
    block_builders = [
        (SHIPMENT_FEATURES, lambda: shipment_signal(tables["shipments"], series)),
        (REVIEW_FEATURES, lambda: review_signal(tables["reviews"], series)),
        (GEOGRAPHY_FEATURES, build_geography_source),
        (
            RETURN_FEATURES,
            lambda: return_signal(
                daily_returns(tables["product_returns"], series), series
            ),
        ),
        (
            PROMOTION_FEATURES,
            lambda: promotion_signal(
                tables["promotions"], sales.filter(output_filter), series
            ),
        ),
        (INVENTORY_FEATURES, lambda: inventory_signal(tables["inventory"], series)),
        (
            TRAFFIC_TOTALS,
            lambda: traffic_signal(tables["web_traffic"], series, options.sources),
        ),
    ]
    feature_sources = [
        build().only_on(output_filter)
        for names, build in block_builders
        if is_requested(names)
    ]
    features_df = add_calendar_features(
        attach_feature_sources(
            sales, series, *feature_sources, enrich=add_holiday_and_history_features
        ),
        series,
    )
    available_columns = set(features_df.columns)
    return project(
        features_df.filter(output_filter),
        [
            *sales.columns,
            *(name for name in options.names if name in available_columns),
        ],
    )


def feature_names(
    features_df: DataFrame,
    series: SeriesSpec = PER_SHOP,
    targets: Sequence[str] = TARGETS,
) -> list[str]:
    """Return the model input columns: all numeric columns except keys and targets, in schema order."""
    numeric_columns = [
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in (*series.grain, *targets)]


def write_features(
    features_df: DataFrame, path: str, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Overwrite the feature table at ``path``, save its ordered feature list as metadata, and return the stored table."""
    return StoredTable(features_df.sparkSession, path).replace(
        features_df, notes={"features": feature_names(features_df, series)}
    )


def pack_blocks(
    features_df: DataFrame,
    passthrough_columns: Iterable[str],
    blocks: Mapping[str, Sequence[str]] = FEATURE_BLOCKS,
) -> DataFrame:
    """Select ``passthrough_columns`` followed by one array of doubles per feature block."""
    return project(
        features_df,
        passthrough_columns,
        **{block: array_of(names) for block, names in blocks.items()},
    )
