"""Competition ranking (``RANK()``) that does not put a whole group into one task.

``rank().over(Window.partitionBy(g).orderBy(desc(v)))`` sorts every row of a
group in a single task; when one state holds a third of all buyers that task
does a third of the work.  Here rows are range-partitioned on
``(group, value desc, tiebreak)`` instead.  The tiebreak is a hash of the
whole row, so even a huge run of equal values is spread over several
partitions.  The partitioned rows are checkpointed so that partition ids
stay valid on retries.

Within a partition, rows are ranked per group with an ordinary window whose
size is bounded by the partition.  A small statistics table - one row per
(partition, group) present - turns local ranks into global ones:

* ``before``: rows of the group in earlier partitions, a running total; all of
  them have a value at least as large as anything in this partition;
* ``top_rank``: the rank of the partition's top value.  A run of equal values
  may have begun in an earlier partition, so each partition states the rank of
  its lowest value if that value first appears there, and a partition that goes
  on with the run takes the last rank stated before it.

A row with the top value has the rank ``top_rank``, any other ``local_rank +
before``.  That is ``1 + the number of rows of its group with a strictly
greater value``: ties share a rank and leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import checkpoint_dir

_PID = "__rank_partition"


def _null_safe_equal(left: list[str], right: list[str]):
    return [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]


def rank_desc(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1 + rows of the same group with a strictly greater ``value``.

    ``value`` must not be NULL.  ``group_by`` may be empty for a global rank;
    group keys may be NULL (NULL is a group of its own).
    """
    groups = list(group_by)
    original = df.columns
    order = [F.col(c) for c in groups] + [F.col(value).desc(), F.col("__tiebreak")]
    checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("__tiebreak", F.xxhash64(*original))
    ranged = keyed.repartitionByRange(num_partitions, *order) if num_partitions else keyed.repartitionByRange(*order)
    fixed = ranged.checkpoint(eager=True).withColumn(_PID, F.spark_partition_id())

    in_partition = Window.partitionBy(_PID, *groups)
    local = fixed.withColumns(
        {
            "__local_rank": F.rank().over(in_partition.orderBy(F.col(value).desc())),
            "__top": F.max(value).over(in_partition),
            "__bottom": F.min(value).over(in_partition),
        }
    )
    stats = local.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.first("__top").alias("__top"),
        F.first("__bottom").alias("__bottom"),
        F.count_if(F.col(value) == F.col("__bottom")).alias("__tail"),
    )
    by_partition = Window.partitionBy(*groups).orderBy(_PID)
    earlier = by_partition.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumns(
        {
            "__before": F.coalesce(F.sum("__rows").over(earlier), F.lit(0)),
            "__goes_on": F.coalesce(F.lag("__bottom").over(by_partition) == F.col("__top"), F.lit(False)),
        }
    )
    first_here = ~F.col("__goes_on") | (F.col("__top") != F.col("__bottom"))
    stats = stats.withColumn("__bottom_rank", F.when(first_here, F.col("__before") + F.col("__rows") - F.col("__tail") + 1))
    run_rank = F.last("__bottom_rank", ignorenulls=True).over(earlier)
    offsets = stats.select(
        F.col(_PID).alias("__o_pid"),
        *[F.col(c).alias(f"__o_{c}") for c in groups],
        "__before",
        F.when(F.col("__goes_on"), run_rank).otherwise(F.col("__before") + 1).alias("__top_rank"),
    )
    joined = local.join(
        offsets,
        [F.col(_PID) == F.col("__o_pid")] + _null_safe_equal(groups, [f"__o_{c}" for c in groups]),
        "inner",
    )
    rank = F.when(F.col(value) == F.col("__top"), F.col("__top_rank")).otherwise(F.col("__local_rank") + F.col("__before"))
    return joined.withColumn(name, rank.cast("long")).select(*original, name)
