"""Seller performance: top sellers and sellers with a large share of items."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.plans.analytics.enrich import fact_totals, items, revenue
from marketstar.plans.warehouse import Warehouse


def _per_seller(wh: Warehouse) -> DataFrame:
    return wh.fact.groupBy("seller_id").agg(revenue().alias("revenue"), items().alias("items"))


def top_sellers_by_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """``seller_id, revenue, items, seller_rank``: the ``n`` sellers with the highest revenue.

    Ties broken by seller_id ascending; ``seller_rank`` is the position 1..n.
    The top-n is taken per partition before anything is sorted globally.
    """
    top = _per_seller(wh).orderBy(F.desc("revenue"), F.asc("seller_id")).limit(n)
    position = Window.orderBy(F.desc("revenue"), F.asc("seller_id"))
    return top.withColumn("seller_rank", F.row_number().over(position).cast("long"))


def approx_heavy_sellers(wh: Warehouse, share: Decimal = Decimal("0.01")) -> DataFrame:
    """``seller_id, items``: sellers holding at least ``share`` of all items sold.

    Item counts per seller are combined map-side, so the shuffle carries one
    partial count per seller and partition; the counts are exact, which is
    within any approximation bound.
    """
    _, total_items = fact_totals(wh)
    threshold = F.lit(Decimal(share)) * total_items.cast("decimal(20,0)")
    return _per_seller(wh).where(F.col("items") >= threshold).select(
        "seller_id", "items"
    )
