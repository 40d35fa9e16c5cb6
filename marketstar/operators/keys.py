"""Dense surrogate keys (1..n in a fixed order) without a single-task sort.

``row_number().over(Window.orderBy(...))`` would move every row into one
partition.  Instead the rows are range-partitioned on the sort key (Spark
samples the key to pick balanced boundaries, so a hot date or seller is
spread over many tasks) and sorted within each partition.  Each row's
partition number and position are stored with it, so they stay fixed even if
a task is retried or an executor is lost.  A running total over the rows per
partition - one row per partition, a table whose size is bounded by the
partition count and is therefore safe to broadcast - gives every partition
its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import checkpoint_dir

_PID = "__partition"
_POS = "__position"
_OFFSET = "__offset"
# monotonically_increasing_id() puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 1 << 33


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` (ascending, NULLs first).

    Rows that tie on every ``order_by`` column get consecutive keys in an
    unspecified order, so ties should be exact repeats.  The sorted rows are
    stored as Parquet at ``path``, which the caller removes when done, or
    without one as a checkpoint.
    """
    keys = _as_columns(order_by)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    placed = ranged.sortWithinPartitions(*keys).withColumn(_PID, F.spark_partition_id())
    placed = placed.withColumn(_POS, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(_PARTITION_SHIFT))
    if path is None:
        checkpoint_dir(df.sparkSession)
        stored = placed.checkpoint()
    else:
        placed.write.option("compression", "zstd").parquet(path)
        stored = df.sparkSession.read.schema(placed.schema).parquet(path)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(_PID, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(_OFFSET))
    )
    numbered = stored.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.lit(start) + F.col(_OFFSET) + F.col(_POS)).cast("long")
    )
    return numbered.select(name, *[c for c in df.columns if c != name])
