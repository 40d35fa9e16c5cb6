"""Keyed merges of buyer records into a stored customer table.

Both merges reduce each ``customer_id`` to one winning row with a single
aggregation (``min`` over a struct whose first field encodes the priority),
which is associative: merging batches one at a time, all at once, or the
same batch twice yields the same table.

* **Upsert** (latest wins): the row with the greatest ``loaded_at``; between
  differing rows landed at the same instant, the smallest
  ``(customer_unique_id, city, state)``.
* **Insert or ignore** (first wins): the row with the smallest ``loaded_at``,
  same tie rule; once a key is stored, later rows never replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.text import is_missing_text, normalise_place

BUYER_RECORD_COLUMNS = ("customer_id", "customer_unique_id", "city", "state", "loaded_at")
BUYER_RECORD_SCHEMA = (
    "customer_id string, customer_unique_id string, city string, state string, loaded_at timestamp"
)


def buyer_records(buyers: DataFrame) -> DataFrame:
    """Raw buyer rows as mergeable records; rows lacking a person or a non-empty place are ignored."""
    records = buyers.select(
        "customer_id",
        "customer_unique_id",
        normalise_place("customer_city").alias("city"),
        normalise_place("customer_state").alias("state"),
        "loaded_at",
    )
    return records.where(
        F.col("customer_unique_id").isNotNull()
        & ~is_missing_text("city")
        & ~is_missing_text("state")
    )


def _winner(records: DataFrame, latest: bool) -> DataFrame:
    landed = F.unix_micros("loaded_at")
    priority = -landed if latest else landed
    best = F.min(
        F.struct(
            priority.alias("p"),
            F.col("customer_unique_id"),
            F.col("city"),
            F.col("state"),
            F.col("loaded_at"),
        )
    )
    return records.groupBy("customer_id").agg(best.alias("w")).select(
        "customer_id", "w.customer_unique_id", "w.city", "w.state", "w.loaded_at"
    )


def latest_per_customer(records: DataFrame) -> DataFrame:
    """One row per customer_id: the latest landed record (ties to the smallest values)."""
    return _winner(records, latest=True)


def first_per_customer(records: DataFrame) -> DataFrame:
    """One row per customer_id: the first landed record (ties to the smallest values)."""
    return _winner(records, latest=False)


def upsert_latest(target: DataFrame, updates: DataFrame) -> DataFrame:
    """The target after merging ``updates`` by customer_id, latest landed record winning."""
    combined = target.select(*BUYER_RECORD_COLUMNS).unionByName(updates.select(*BUYER_RECORD_COLUMNS))
    return latest_per_customer(combined)


def insert_new(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``updates`` whose customer_id is not in ``target`` (first landed per key)."""
    first = first_per_customer(updates.select(*BUYER_RECORD_COLUMNS))
    return first.join(target.select("customer_id"), "customer_id", "left_anti")


def keep_each_landing(target: DataFrame, updates: DataFrame) -> DataFrame:
    """One record per customer_id and ``loaded_at`` (ties to the smallest values)."""
    combined = target.select(*BUYER_RECORD_COLUMNS).unionByName(updates.select(*BUYER_RECORD_COLUMNS))
    smallest = F.min(F.struct("customer_unique_id", "city", "state")).alias("w")
    return combined.groupBy("customer_id", "loaded_at").agg(smallest).select("customer_id", "w.*", "loaded_at")


def place_versions(records: DataFrame) -> DataFrame:
    """The periods in which each customer_id kept the same person and place.

    ``records`` holds one row per customer_id and ``loaded_at``.  A record
    with the values of the one before it opens no version.  ``valid_to`` is
    NULL for the last version.
    """
    by_time = Window.partitionBy("customer_id").orderBy("loaded_at")
    values = F.struct("customer_unique_id", "city", "state")
    opening = records.withColumn("__before", F.lag(values).over(by_time)).where(~values.eqNullSafe(F.col("__before")))
    return opening.select(
        "customer_id",
        F.row_number().over(by_time).cast("long").alias("version"),
        "customer_unique_id",
        "city",
        "state",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_time).alias("valid_to"),
    )
