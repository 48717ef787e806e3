"""Reports on sales, promotions, products, regions and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import products, promotions, regions, sales, scorecard
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader


def sales_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length and completeness of each shop's training history."""
    return sales.summarize_history(TableReader(spark, data_dir)["daily_sales"])


def tet_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's revenue index for the days before and during Tet."""
    return sales.tet_profile(TableReader(spark, data_dir)["daily_sales"])


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily revenue during each promotion with the preceding four-week baseline."""
    tables = TableReader(spark, data_dir)
    return promotions.uplift(tables["promotions"], tables["daily_sales"])


def promotion_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each promotion's total redemptions and those that violate its terms."""
    tables = TableReader(spark, data_dir)
    return promotions.redemptions(
        tables["promotions"], tables["order_items"], tables["shop_orders"]
    )


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units sold per product with lag, rolling and exponentially weighted features."""
    tables = TableReader(spark, data_dir)
    return products.add_demand_features(
        products.daily_demand(tables["shop_orders"], tables["order_items"])
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit return rate, refund total and most common return reason."""
    tables = TableReader(spark, data_dir)
    return products.return_rates(
        tables["products"], tables["order_items"], tables["product_returns"]
    )


def region_category_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily revenue and COGS by region and product category, and overwrite the output table."""
    tables = TableReader(spark, data_dir)
    daily_df = regions.daily_category_sales(
        tables["shop_orders"],
        tables["order_items"],
        tables["products"],
        tables["zip_regions"],
    )
    output_dir = output_dir or new_scratch_path(spark, "reports")
    return StoredTable(spark, f"{output_dir}/region_category_daily_sales").replace(
        daily_df
    )


def region_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate handling and delivery times by delivery region and month."""
    tables = TableReader(spark, data_dir)
    return regions.fulfilment_times(
        tables["shipments"], tables["shop_orders"], tables["zip_regions"]
    )


def shop_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order, promotion and return metrics by shop and year."""
    tables = TableReader(spark, data_dir)
    return scorecard.yearly_scorecard(
        tables["shop_orders"], tables["order_items"], tables["product_returns"]
    )
