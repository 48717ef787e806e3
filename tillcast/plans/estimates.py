"""Approximate aggregations for cases where exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import estimates
from tillcast.analytics.quality import profile_tables
from tillcast.operators.columns import project
from tillcast.operators.series import PER_SHOP
from tillcast.sources.tables import TableReader


def approx_order_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of days between a customer's orders."""
    return estimates.order_gap_quantiles(TableReader(spark, data_dir)["shop_orders"])


def approx_age_group_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate orders per buyer for each age group."""
    tables = TableReader(spark, data_dir)
    return estimates.age_group_orders(tables["shop_orders"], tables["customers"])


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's distinct buyer count over the 30 days preceding each sales day."""
    tables = TableReader(spark, data_dir)
    return estimates.add_rolling_buyers(
        project(tables["daily_sales"], PER_SHOP.grain), tables["shop_orders"]
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per shop and year."""
    return estimates.delivery_quantiles(TableReader(spark, data_dir)["shipments"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every input table with row, null and approximate distinct counts."""
    return profile_tables(TableReader(spark, data_dir).all(), distinct=True).drop(
        "column_count"
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products across order lines."""
    return estimates.top_products(TableReader(spark, data_dir)["order_items"])
