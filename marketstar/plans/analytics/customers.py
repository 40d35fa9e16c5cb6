"""Customer value: spend, segments, ranks, repeat purchases and cohorts.

"Customer" is a buyer record (``customer_id``); "person" is its
``customer_unique_id``, which several buyer records may share.  Distinct
counts are computed as successive partial aggregations (per order, per
record, per person) rather than ``countDistinct``, so each shuffle carries
pre-aggregated rows and no step funnels one hot key's raw rows into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.money import AMOUNT, round_cents
from marketstar.operators.ranking import rank_desc
from marketstar.plans.analytics.enrich import items, revenue, with_buyer
from marketstar.plans.warehouse import Warehouse

LOW_VALUE_BELOW = Decimal("100")
HIGH_VALUE_ABOVE = Decimal("500")


def segment(spend: Column | str, low: Decimal = LOW_VALUE_BELOW, high: Decimal = HIGH_VALUE_ABOVE) -> Column:
    """``Low Value`` under ``low``, ``Medium Value`` from ``low`` to ``high`` inclusive, else ``High Value``."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return (
        F.when(s < F.lit(low), F.lit("Low Value"))
        .when(s.between(F.lit(low), F.lit(high)), F.lit("Medium Value"))
        .otherwise(F.lit("High Value"))
    )


def _per_customer(wh: Warehouse) -> DataFrame:
    return wh.fact.groupBy("customer_id").agg(items().alias("n"), revenue().alias("s"))


def customer_spend(wh: Warehouse) -> DataFrame:
    """``customer_id, total_items, total_spent``: items (not orders) and rounded spend per buyer record."""
    return _per_customer(wh).select(
        "customer_id", F.col("n").alias("total_items"), round_cents("s").alias("total_spent")
    )


def customer_segments(
    wh: Warehouse, low: Decimal = LOW_VALUE_BELOW, high: Decimal = HIGH_VALUE_ABOVE
) -> DataFrame:
    """``customer_id, total_spent, customer_segment`` by unrounded total spend."""
    return _per_customer(wh).select(
        "customer_id",
        F.col("s").alias("total_spent"),
        segment("s", low, high).alias("customer_segment"),
    )


def customers_without_purchases(wh: Warehouse) -> DataFrame:
    """``customer_id``: buyer records with no fact row (including those whose lines were purged)."""
    return wh.dim_customers.select("customer_id").join(
        wh.fact.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def customer_rank_in_state(wh: Warehouse) -> DataFrame:
    """``state, customer_id, total_spent, state_rank``: buyers ranked within their state.

    Ranked by unrounded spend, highest first, ties sharing a rank; every
    buyer is listed.  The rank is computed by :func:`rank_desc`, which spreads
    a dominant state over many tasks.
    """
    per_customer = with_buyer(wh).groupBy("state", "customer_id").agg(revenue().alias("s"))
    ranked = rank_desc(per_customer, ["state"], "s", "state_rank")
    return ranked.select("state", "customer_id", round_cents("s").alias("total_spent"), "state_rank")


def segment_counts_by_state(
    wh: Warehouse, low: Decimal = LOW_VALUE_BELOW, high: Decimal = HIGH_VALUE_ABOVE
) -> DataFrame:
    """``state, customer_segment, customers, total_spent``: buyers per state and value segment."""
    per_customer = with_buyer(wh).groupBy("state", "customer_id").agg(revenue().alias("s"))
    return (
        per_customer.withColumn("customer_segment", segment("s", low, high))
        .groupBy("state", "customer_segment")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"), F.sum("s").cast(AMOUNT).alias("total_spent"))
    )


def spend_by_person(wh: Warehouse) -> DataFrame:
    """``customer_unique_id, buyer_records, orders, total_items, total_spent`` per person.

    Joins all buyer records of the same person; spend rounded to cents.
    """
    per_order = with_buyer(wh).groupBy("customer_unique_id", "customer_id", "order_id").agg(
        items().alias("n"), revenue().alias("s")
    )
    per_record = per_order.groupBy("customer_unique_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return per_record.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("buyer_records"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("n").cast("long").alias("total_items"),
        round_cents(F.sum("s")).alias("total_spent"),
    )


def _per_person_orders(wh: Warehouse) -> DataFrame:
    """One row per (person, order) with the order's purchase date."""
    return with_buyer(wh).groupBy("customer_unique_id", "order_id").agg(
        F.min("order_date").alias("order_date")
    )


def repeat_buyers(wh: Warehouse) -> DataFrame:
    """``customer_unique_id, orders, first_order_date, last_order_date`` for people with 2+ orders."""
    return (
        _per_person_orders(wh)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .where(F.col("orders") >= 2)
    )


def first_purchase_cohorts(wh: Warehouse) -> DataFrame:
    """``year, month, persons, returning``: people by month of first purchase.

    ``returning`` counts those with a fact row in a later month than their
    first.
    """
    month = F.year("order_date") * 100 + F.month("order_date")
    per_person = (
        with_buyer(wh)
        .groupBy("customer_unique_id")
        .agg(F.min("order_date").alias("first_date"), F.max(month).alias("last_month"))
    )
    return (
        per_person.select(
            F.year("first_date").cast("int").alias("year"),
            F.month("first_date").cast("int").alias("month"),
            (F.col("last_month") > F.year("first_date") * 100 + F.month("first_date")).alias("again"),
        )
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("persons"),
            F.count_if("again").cast("long").alias("returning"),
        )
    )
