"""Declared schemas of the raw extracts and of the star-schema warehouse.

Raw extracts are the marketplace tables as they land: nothing deduplicated,
trimmed or validated.  The warehouse is a star around ``fact_order_items``
(one row per item sold), with geography snowflaked behind customers and
sellers.  Parquet enforces none of the keys or checks; the screening in
``marketstar.operators.screening`` and the checks in
``marketstar.operators.quality`` do.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_PRICE = DecimalType(12, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "buyer_accounts": _struct(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
        ("loaded_at", TimestampType()),
    ),
    "order_headers": _struct(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", StringType()),
        ("loaded_at", TimestampType()),
    ),
    "order_lines": _struct(
        ("order_id", StringType()),
        ("order_item_id", LongType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("price", RAW_PRICE),
        ("freight_value", RAW_PRICE),
        ("loaded_at", TimestampType()),
    ),
    "product_catalog": _struct(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_weight_g", LongType()),
    ),
    "seller_accounts": _struct(
        ("seller_id", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

MONEY = DecimalType(18, 4)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_geography": _struct(
        ("geography_id", LongType()), ("city", StringType()), ("state", StringType())
    ),
    "dim_customers": _struct(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("geography_id", LongType()),
    ),
    "dim_sellers": _struct(("seller_id", StringType()), ("geography_id", LongType())),
    "dim_products": _struct(
        ("product_id", StringType()), ("category", StringType()), ("weight_g", LongType())
    ),
    "dim_dates": _struct(
        ("date_id", DateType()),
        ("day", IntegerType()),
        ("month", IntegerType()),
        ("year", IntegerType()),
    ),
    "fact_order_items": _struct(
        ("order_item_id", LongType()),
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("seller_id", StringType()),
        ("product_id", StringType()),
        ("order_date", DateType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

FACT_COLUMNS = tuple(f.name for f in WAREHOUSE_SCHEMAS["fact_order_items"].fields)

# Sort order that numbers the fact rows (order_item_id), NULLs first.
FACT_KEY_ORDER = ("order_date", "order_id", "product_id", "seller_id", "price", "freight_value")

# Storage partition columns of the fact: purchase year and month.
FACT_PARTITION_COLUMNS = ("order_year", "order_month")
