"""Sales and fulfilment metrics by delivery region."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.analytics.orders import get_latest_orders, get_valid_orders
from tillcast.analytics.questions import CHARGED_AMOUNT
from tillcast.features.geography import add_zip_region, coalesce_unknown
from tillcast.features.shipments import DELIVERY_DAYS, IS_DELIVERED
from tillcast.functions.dates import days_elapsed
from tillcast.functions.numbers import total
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension


def _add_order_region(
    filtered_orders: DataFrame, orders: DataFrame, zip_regions: DataFrame
) -> DataFrame:
    return add_zip_region(
        project(filtered_orders, ["order_id", "order_date", "zip"]),
        zip_regions,
        keys_from=orders,
    ).drop("zip")


def daily_category_sales(
    orders: DataFrame, lines: DataFrame, products: DataFrame, zip_regions: DataFrame
) -> DataFrame:
    """Compute daily order count, revenue and cost per region and product category, excluding cancelled orders.

    Lines are pre-aggregated to one row per order and category, so ``count(*)`` gives the distinct order count.
    """
    enriched_lines_df = join_dimension(
        lines, project(products, ["product_id", "category", "cogs"]), ["product_id"]
    )
    order_categories_df = aggregate(
        extend(enriched_lines_df, category=coalesce_unknown("category")),
        ["order_id", "category"],
        revenue=total(CHARGED_AMOUNT),
        cogs=total("quantity * cogs"),
    )
    order_regions_df = _add_order_region(get_valid_orders(orders), orders, zip_regions)
    return aggregate(
        join_dimension(
            order_categories_df,
            order_regions_df,
            ["order_id"],
            "inner",
            keys_from=lines,
        ),
        ["region", "category", "order_date"],
        order_count="count(*)",
        revenue="sum(revenue)",
        cogs="sum(cogs)",
    )


def fulfilment_times(
    shipments: DataFrame, orders: DataFrame, zip_regions: DataFrame
) -> DataFrame:
    """Compute mean handling and delivery days, and the exact median of their sum, per region and order month."""
    delivered_df = shipments.filter(IS_DELIVERED)
    order_regions_df = _add_order_region(
        get_latest_orders(orders).filter("order_date IS NOT NULL"), orders, zip_regions
    )
    handling_days = days_elapsed("order_date", "ship_date")
    durations_df = project(
        join_dimension(delivered_df, order_regions_df, ["order_id"], "inner"),
        ["region"],
        order_month="trunc(order_date, 'MONTH')",
        handling=handling_days,
        delivery=DELIVERY_DAYS,
        total_days=f"{handling_days} + {DELIVERY_DAYS}",
    )
    histogram_df = aggregate(
        durations_df,
        ["region", "order_month", "total_days"],
        parcels="count(*)",
        handling="sum(handling)",
        delivery="sum(delivery)",
    )
    return aggregate(
        histogram_df,
        ["region", "order_month"],
        parcel_count="sum(parcels)",
        avg_handling_days="sum(handling) / sum(parcels)",
        avg_delivery_days="sum(delivery) / sum(parcels)",
        median_total_days="percentile(total_days, 0.5, parcels)",
    )
