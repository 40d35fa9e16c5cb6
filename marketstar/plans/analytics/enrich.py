"""Fact rows joined to the dimensions the analyses group by.

A published load carries a wide sales table with every attribute below
already joined (``plans.warehouse.build_sales``); the helpers then read it
and join nothing, so an analysis is a scan and an aggregation.  Without it
(a warehouse built in memory), each helper joins the dimension it needs,
selecting only the columns it adds.  Either way the Parquet scans read just
the columns a query needs.  The joins are plain equi-joins left to the
adaptive planner: it broadcasts a dimension whose measured size is under the
broadcast threshold and otherwise shuffles both sides, splitting skewed
partitions.  Every join is inner, as in the star schema's foreign keys, so a
sale whose dimension row is missing drops out rather than forming a NULL
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.plans.warehouse import Warehouse


def _base(wh: Warehouse, fact: DataFrame | None) -> DataFrame:
    """The rows to enrich: the given frame, else the load's wide sales table, else the fact."""
    if fact is not None:
        return fact
    return wh.sales if wh.sales is not None else wh.fact


def _has(df: DataFrame, *columns: str) -> bool:
    return all(c in df.columns for c in columns)


def with_buyer(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the buyer's person (``customer_unique_id``) and normalised ``state``."""
    fact = _base(wh, fact)
    if _has(fact, "customer_unique_id", "state"):
        return fact
    customers = wh.dim_customers.select("customer_id", "customer_unique_id", "geography_id")
    places = wh.dim_geography.select("geography_id", "state")
    return fact.join(customers, "customer_id").join(places, "geography_id").drop("geography_id")


def with_seller_state(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the seller's normalised ``seller_state``."""
    fact = _base(wh, fact)
    if _has(fact, "seller_state"):
        return fact
    sellers = wh.dim_sellers.select("seller_id", F.col("geography_id").alias("__seller_geo"))
    places = wh.dim_geography.select(
        F.col("geography_id").alias("__seller_geo"), F.col("state").alias("seller_state")
    )
    return fact.join(sellers, "seller_id").join(places, "__seller_geo").drop("__seller_geo")


def with_product(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the product's ``category`` (exact text, NULL kept) and ``weight_g``."""
    fact = _base(wh, fact)
    if _has(fact, "category", "weight_g"):
        return fact
    return fact.join(wh.dim_products.select("product_id", "category", "weight_g"), "product_id")


def with_month(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the purchase ``year`` and ``month`` from the date dimension."""
    fact = _base(wh, fact)
    if _has(fact, "year", "month"):
        return fact
    dates = wh.dim_dates.select(F.col("date_id").alias("order_date"), "year", "month")
    return fact.join(dates, "order_date")


def revenue() -> Column:
    """Unrounded revenue of a group: the sum of item prices."""
    return F.sum("price").cast("decimal(38,4)")


def items() -> Column:
    """Items of a group: fact rows, repeats counted."""
    return F.count(F.lit(1)).cast("long")


def fact_totals(wh: Warehouse) -> tuple[Column, Column]:
    """Scalar subqueries for the revenue and the item count of the whole fact."""
    totals = wh.fact.agg(F.sum("price").cast("decimal(38,4)").alias("s"))
    counts = wh.fact.agg(F.count(F.lit(1)).cast("long").alias("n"))
    return totals.scalar(), counts.scalar()
