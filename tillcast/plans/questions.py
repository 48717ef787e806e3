"""Entry points for the ten recurring business questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import questions
from tillcast.sources.tables import TableReader


def median_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median number of days between a customer's consecutive orders."""
    return questions.median_order_gap(TableReader(spark, data_dir)["shop_orders"])


def top_margin_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product segment with the highest average gross margin."""
    return questions.top_margin_segment(TableReader(spark, data_dir)["products"])


def top_return_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combination of product category and return reason."""
    tables = TableReader(spark, data_dir)
    return questions.top_return_reason(tables["product_returns"], tables["products"])


def lowest_bounce_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic source with the lowest average bounce rate."""
    return questions.lowest_bounce_source(TableReader(spark, data_dir)["web_traffic"])


def promo_line_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of order lines sold under a promotion."""
    return questions.promo_line_rate(TableReader(spark, data_dir)["order_items"])


def top_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age group with the most orders per purchasing customer."""
    tables = TableReader(spark, data_dir)
    return questions.top_age_group(tables["shop_orders"], tables["customers"])


def region_revenue(
    spark: SparkSession, data_dir: str, line_measure: str = questions.DOUBLED_UNIT_PRICE
) -> DataFrame:
    """Rank regions by revenue from orders whose zip code matches the customer's."""
    tables = TableReader(spark, data_dir)
    return questions.region_revenue(
        tables["shop_orders"],
        tables["order_items"],
        tables["customers"],
        tables["zip_regions"],
        line_measure,
    )


def cancelled_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by number of cancelled orders."""
    return questions.cancelled_payment_methods(
        TableReader(spark, data_dir)["shop_orders"]
    )


def return_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product sizes by return rate."""
    tables = TableReader(spark, data_dir)
    return questions.return_rate_by_size(
        tables["products"], tables["order_items"], tables["product_returns"]
    )


def top_installment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installment count with the highest average payment value."""
    return questions.top_installment_plan(TableReader(spark, data_dir)["shop_orders"])
