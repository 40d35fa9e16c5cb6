"""The customer table kept current from a stream of buyer records.

Each micro-batch is merged by customer_id into a stored table, the latest
landed record winning.  The merge gives the same table however rows are split
into batches and however often one is replayed, so a restart from the
checkpoint neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketstar.operators.merge import BUYER_RECORD_SCHEMA, buyer_records, upsert_latest
from marketstar.schema import RAW_SCHEMAS
from marketstar.sources.keyed_table import KeyedTable


def buyer_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored customer table that the stream writes under ``root``."""
    return KeyedTable(spark, f"{root}/buyers", "customer_id", BUYER_RECORD_SCHEMA)


def start_buyer_upsert(spark: SparkSession, landing: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Merge the buyer files that land in ``landing``; ``available_now`` stops once all are merged."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        buyer_table(batch.sparkSession, root).merge(batch, upsert_latest)

    records = buyer_records(spark.readStream.schema(RAW_SCHEMAS["buyer_accounts"]).parquet(landing))
    writer = records.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
