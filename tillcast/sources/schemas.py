"""Schema definitions and validation for the twelve input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "daily_sales": {
        "shop_id": "bigint",
        "sales_date": "date",
        "revenue": "double",
        "cogs": "double",
    },
    "shop_orders": {
        "order_id": "bigint",
        "shop_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "zip": "string",
        "order_status": "string",
        "payment_method": "string",
        "installments": "int",
        "payment_value": "double",
        "loaded_at": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "promo_id": "string",
    },
    "products": {
        "product_id": "bigint",
        "category": "string",
        "segment": "string",
        "product_size": "string",
        "price": "double",
        "cogs": "double",
    },
    "customers": {
        "customer_id": "bigint",
        "zip": "string",
        "age_group": "string",
        "signup_date": "string",
    },
    "zip_regions": {"entry_no": "bigint", "zip": "string", "region": "string"},
    "product_returns": {
        "return_id": "string",
        "shop_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "return_date": "date",
        "return_reason": "string",
        "return_quantity": "int",
        "refund_amount": "double",
        "loaded_at": "timestamp_ntz",
    },
    "reviews": {
        "review_id": "bigint",
        "shop_id": "bigint",
        "customer_id": "bigint",
        "review_date": "date",
        "rating": "int",
        "review_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    "shipments": {
        "order_id": "bigint",
        "shop_id": "bigint",
        "ship_date": "date",
        "delivery_date": "date",
        "shipping_fee": "double",
        "loaded_at": "timestamp_ntz",
    },
    "promotions": {
        "promo_id": "string",
        "shop_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "promo_type": "string",
        "discount_value": "double",
        "min_order_value": "double",
        "stackable_flag": "int",
        "promo_channel": "string",
    },
    "inventory": {
        "shop_id": "bigint",
        "snapshot_date": "date",
        "product_id": "bigint",
        "stock_on_hand": "bigint",
        "units_received": "bigint",
        "units_sold": "bigint",
        "fill_rate": "double",
        "days_of_supply": "double",
        "sell_through_rate": "double",
        "stockout_flag": "int",
        "overstock_flag": "int",
        "reorder_flag": "int",
        "stockout_days": "int",
    },
    "web_traffic": {
        "shop_id": "bigint",
        "traffic_date": "date",
        "traffic_source": "string",
        "sessions": "bigint",
        "unique_visitors": "bigint",
        "page_views": "bigint",
        "bounce_rate": "double",
        "avg_session_duration_sec": "double",
        "loaded_at": "timestamp_ntz",
    },
}

LOAD_TIME_COLUMN = "loaded_at"

# Daily point-of-sale totals. A day may be resent with corrected amounts; the latest load takes precedence.
FEED_COLUMNS = {
    "sales_feed": TABLE_COLUMNS["daily_sales"] | {LOAD_TIME_COLUMN: "timestamp_ntz"}
}

# Manually entered dates. They are stored as strings and parsed when an export is loaded.
STRING_DATE_COLUMNS = {"customers": ("signup_date",)}

# Stored types that Spark reads as the declared type without loss.
_COMPATIBLE_TYPES = {
    "bigint": ("int",),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


def get_table_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in (TABLE_COLUMNS | FEED_COLUMNS)[table].items()
    )


def validate_schema(df: DataFrame, table: str, needs_load_time: bool = False) -> None:
    """Raise ``SchemaMismatchError`` if a declared column of ``table`` is missing or has an incompatible type."""
    actual_types = (
        {} if needs_load_time else {LOAD_TIME_COLUMN: "timestamp_ntz"}
    ) | dict(df.dtypes)
    actual_types |= {
        name: "string"
        for name in STRING_DATE_COLUMNS.get(table, ())
        if actual_types.get(name) == "date"
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in TABLE_COLUMNS[table].items()
        if actual_types.get(name)
        not in (data_type, *_COMPATIBLE_TYPES.get(data_type, ()))
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: " + "; ".join(errors))
