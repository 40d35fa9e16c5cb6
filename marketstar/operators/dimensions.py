"""Building the dimension tables from screened raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.keys import assign_dense_keys
from marketstar.operators.screening import ScreenedTable


def build_dim_geography(
    buyers: ScreenedTable, sellers: ScreenedTable | None = None, path: str | None = None
) -> DataFrame:
    """The place dimension: normalised (city, state) pairs with generated keys.

    Distinct places of accepted buyers are keyed 1..n in (state, city) order;
    places of accepted sellers that no buyer has are appended as n+1.., again
    in (state, city) order.  Both ranges are numbered in one pass ordered by
    (origin, state, city).  Strings compare by UTF-8 bytes, which is
    code-point order.  ``path`` is where the sorted places are kept meanwhile
    (see :func:`assign_dense_keys`).
    """
    buyer_places = buyers.accepted.select("city", "state").distinct()
    places = buyer_places.withColumn("__origin", F.lit(0))
    if sellers is not None:
        seller_places = (
            sellers.accepted.select("city", "state")
            .distinct()
            .join(buyer_places, ["city", "state"], "left_anti")
            .withColumn("__origin", F.lit(1))
        )
        places = places.unionByName(seller_places)
    return assign_dense_keys(places, ["__origin", "state", "city"], "geography_id", path=path).select(
        "geography_id", "city", "state"
    )


def build_dim_customers(buyers: ScreenedTable, geography: DataFrame) -> DataFrame:
    """Each accepted buyer record with its person and place key; persons are not merged."""
    return buyers.accepted.join(geography, ["city", "state"], "inner").select(
        "customer_id", "customer_unique_id", "geography_id"
    )


def build_dim_sellers(sellers: ScreenedTable, geography: DataFrame) -> DataFrame:
    """Each accepted seller with the key of its normalised place."""
    return sellers.accepted.join(geography, ["city", "state"], "inner").select(
        "seller_id", "geography_id"
    )


def build_dim_products(products: ScreenedTable) -> DataFrame:
    """Accepted products; category text and weight exactly as given (NULLs kept)."""
    return products.accepted.select("product_id", "category", "weight_g")


def build_dim_dates(orders: ScreenedTable) -> DataFrame:
    """Distinct parsable purchase dates of all order headers, accepted or not.

    A sparse calendar: only dates that have an order appear.
    """
    dates = (
        orders.flagged.where(F.col("order_date").isNotNull())
        .select(F.col("order_date").alias("date_id"))
        .distinct()
    )
    return dates.select(
        "date_id",
        F.dayofmonth("date_id").cast("int").alias("day"),
        F.month("date_id").cast("int").alias("month"),
        F.year("date_id").cast("int").alias("year"),
    )
