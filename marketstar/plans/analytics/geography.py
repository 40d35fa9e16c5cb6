"""Sales by region: the buyer's state, and the seller's.

A row's state is the normalised state of its buyer's place (fact to
customers to geography).  Revenue is the sum of item prices after the
low-price uplift, without freight.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketstar.functions.money import AMOUNT, mean_half_up, ratio_half_up
from marketstar.plans.analytics.enrich import (
    fact_totals,
    items,
    revenue,
    with_buyer,
    with_month,
    with_seller_state,
)
from marketstar.plans.warehouse import Warehouse


def revenue_by_state(wh: Warehouse) -> DataFrame:
    """``state, revenue``: unrounded revenue per buyer state."""
    return with_buyer(wh).groupBy("state").agg(revenue().alias("revenue"))


def items_by_state(wh: Warehouse) -> DataFrame:
    """``state, total_items``: items sold per buyer state."""
    return with_buyer(wh).groupBy("state").agg(items().alias("total_items"))


def avg_ticket_by_state(wh: Warehouse) -> DataFrame:
    """``state, avg_ticket``: mean item price per state, rounded half up to cents."""
    grouped = with_buyer(wh).groupBy("state").agg(revenue().alias("s"), items().alias("n"))
    return grouped.select("state", mean_half_up("s", "n").alias("avg_ticket"))


def top_states_by_revenue(wh: Warehouse, n: int = 5) -> DataFrame:
    """``state, revenue``: the ``n`` states with the highest unrounded revenue, highest first.

    Ties are broken by state, ascending, for both the order and the cut.
    """
    return revenue_by_state(wh).orderBy(F.desc("revenue"), F.asc("state")).limit(n)


def revenue_share_by_state(wh: Warehouse) -> DataFrame:
    """``state, revenue_percentage``: 100 x state revenue / total revenue, rounded.

    NULL when the total is zero.
    """
    total, _ = fact_totals(wh)
    # Project the total once: the rounding expression uses it several times.
    by_state = revenue_by_state(wh).withColumn("__total", total)
    return by_state.select(
        "state",
        ratio_half_up(F.col("revenue") * F.lit(100), "__total", 2).alias("revenue_percentage"),
    )


def avg_order_value_by_state(wh: Warehouse) -> DataFrame:
    """``state, orders, avg_order_value``: mean revenue per order (not per item).

    Aggregates per (state, order) first, then per state, so each step is a
    partial aggregation even when one state dominates.
    """
    per_order = with_buyer(wh).groupBy("state", "order_id").agg(revenue().alias("order_revenue"))
    per_state = per_order.groupBy("state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("order_revenue").cast(AMOUNT).alias("s"),
    )
    return per_state.select("state", "orders", ratio_half_up("s", "orders", 2).alias("avg_order_value"))


def freight_ratio_by_state(wh: Warehouse) -> DataFrame:
    """``state, revenue, freight, freight_ratio``: freight over item revenue, 4 decimals.

    Freight sums non-NULL values (0 if all are NULL); the ratio is NULL when
    revenue is zero.
    """
    grouped = with_buyer(wh).groupBy("state").agg(
        revenue().alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(AMOUNT).alias("freight"),
    )
    return grouped.select(
        "state",
        "revenue",
        "freight",
        ratio_half_up("freight", "revenue", 4).cast("decimal(38,4)").alias("freight_ratio"),
    )


def revenue_by_state_month(wh: Warehouse) -> DataFrame:
    """``state, year, month, items, revenue`` per buyer state and purchase month."""
    rows = with_month(wh, with_buyer(wh))
    return rows.groupBy("state", "year", "month").agg(items().alias("items"), revenue().alias("revenue"))


def approx_distinct_buyers_by_state(wh: Warehouse, relative_sd: float = 0.01) -> DataFrame:
    """``state, buyers``: estimated distinct persons buying in each state.

    HyperLogLog++ with a 1% relative standard deviation: a fixed-size sketch
    per state, merged across partitions, instead of shuffling every person id.
    """
    return with_buyer(wh).groupBy("state").agg(
        F.approx_count_distinct("customer_unique_id", relative_sd).cast("long").alias("buyers")
    )


def cross_state_sales(wh: Warehouse) -> DataFrame:
    """``same_state, items, revenue``: sales split by buyer state == seller state."""
    rows = with_seller_state(wh, with_buyer(wh))
    return rows.groupBy((F.col("state") == F.col("seller_state")).alias("same_state")).agg(
        items().alias("items"), revenue().alias("revenue")
    )


def seller_revenue_by_state(wh: Warehouse) -> DataFrame:
    """``seller_state, sellers, items, revenue``: per seller state, with active sellers."""
    per_seller = with_seller_state(wh).groupBy("seller_state", "seller_id").agg(
        items().alias("items"), revenue().alias("revenue")
    )
    return per_seller.groupBy("seller_state").agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        F.sum("items").cast("long").alias("items"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
    )


# The characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def one_spelling(place: pd.Series) -> pd.Series:
    """Lower case, composed accents, and single spaces between words only."""
    return place.map(lambda text: _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text.lower())).strip(" "))


def revenue_by_city(wh: Warehouse) -> DataFrame:
    """``city, state, spellings, items, revenue``, with the spellings of one city counted together.

    Sales are summed per place first, so only places pass through Python.
    """
    per_customer = wh.fact.groupBy("customer_id").agg(items().alias("n"), revenue().alias("s"))
    places = wh.dim_customers.select("customer_id", "geography_id")
    per_place = per_customer.join(places, "customer_id").groupBy("geography_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    folded = per_place.join(wh.dim_geography, "geography_id").select(
        one_spelling("city").alias("city"), one_spelling("state").alias("state"), "n", "s"
    )
    return folded.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("items"), F.sum("s").cast(AMOUNT).alias("revenue")
    )
