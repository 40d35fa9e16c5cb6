"""Fact-table transformations: keys, the low-price uplift and the NULL-price purge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.money import LOW_PRICE_FACTOR, LOW_PRICE_LIMIT, uplift_low_price
from marketstar.operators.keys import assign_dense_keys
from marketstar.schema import FACT_COLUMNS, FACT_KEY_ORDER


def assign_fact_item_keys(fact_rows: DataFrame) -> DataFrame:
    """Number fact rows 1..n by (order_date, order_id, product_id, seller_id, price, freight_value).

    Ascending with NULLs first.  Rows that tie on all six are exact repeats,
    which may take their consecutive keys in either order.
    """
    return assign_dense_keys(fact_rows, list(FACT_KEY_ORDER), "order_item_id").select(
        *FACT_COLUMNS
    )


def adjust_low_prices(
    fact: DataFrame, below: Decimal = LOW_PRICE_LIMIT, factor: Decimal = LOW_PRICE_FACTOR
) -> DataFrame:
    """Raise every price strictly below ``below`` by ``factor``, unrounded.

    Applied once to the keyed fact: 49.99 becomes 50.9898 while 50.00 stays.
    """
    return fact.withColumn("price", uplift_low_price("price", below, factor))


def delete_null_prices(fact: DataFrame) -> DataFrame:
    """Drop rows whose price is NULL; NULL freight and zero prices stay, keys keep their gaps."""
    return fact.where(F.col("price").isNotNull())
