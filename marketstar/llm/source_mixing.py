"""Interleave sources so that every stretch of the output follows target weights.

Proportionate fair (Pfair) scheduling of blocks: if a source should fill the
share ``w`` of the output, its ``r``-th row is due at place ``(r + phase) / w``,
and its blocks of ``b`` rows are released and due at every ``b / w`` places.
The output takes the row that is due first, so the blocks of all sources
advance together, earliest deadline first.

At a place where all rows due so far have been taken, each source has given its
share to within one row, and all sources together miss the place by fewer rows
than there are sources.  A source is therefore never further from its share than
``sources + 1`` rows.  Blocks hold more rows than that, so no source runs a whole
block ahead of or behind its weight, however long the output.  The phase, a hash
of the source's name, keeps sources of equal weight from taking turns in bursts.

Every document appears exactly once.  When a source has run out, the others keep
their relative weights.  NULL sources count as the empty name.  All of it runs on
Spark SQL expressions, and no source's rows meet in one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8  # the least number of rows in a block
BROADCAST_SOURCES = 50_000  # weights of at most so many sources are sent to every task
_PART_ROWS = 2000
_PHASES = 1 << 20
_ADDED = ("mix_block", "mix_release", "mix_deadline", "mix_slot")


def _row_numbers(docs: DataFrame, order: list[Column]) -> DataFrame:
    """``__rank``: 0, 1, ... within ``__name``, without gathering a source in one task.

    A source is split by a hash of the order columns into parts of bounded
    size; rows are numbered within a part and shifted by the parts before it.
    """
    split = docs.withColumn("__part", F.pmod(F.xxhash64(*order), F.col("__parts")))
    sizes = split.groupBy("__name", "__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("__name").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("__name", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    inside = Window.partitionBy("__name", "__part").orderBy(*order)
    return split.withColumn("__row", F.row_number().over(inside) - 1).join(shifts, ["__name", "__part"]).withColumn(
        "__rank", F.col("__row") + F.col("__shift")
    )


def _weighed(sizes: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """``sizes`` (__name, __rows) with the ``__weight`` of each source, not yet a share."""
    if not weights:
        return sizes.withColumn("__weight", F.sqrt("__rows"))
    if not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("a source's weight must be a positive number")
    most = max(weights.values())
    rows = json.dumps([{"name": name, "weight": weight / most} for name, weight in weights.items()])
    given = sizes.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<name string, weight double>>")))
    weight = F.coalesce("weight", F.lit(min(weights.values()) / most))
    return sizes.join(given, F.col("__name") == F.col("name"), "left").select("__name", "__rows", weight.alias("__weight"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each document's ``mix_slot``, its due place, and the number, release and deadline of its block.

    Sorting by ``mix_slot`` and ``id_column`` gives the mixed order.  Without
    ``weights`` a source weighs the square root of its size, which keeps large
    sources from crowding out small ones; a source that ``weights`` leaves out
    weighs as little as the lightest one given.  A block has ``block_rows`` rows,
    or two more than there are sources if that is more.

    Columns of the input with the names of the added ones are replaced.
    """
    kept = [F.col(c) for c in docs.columns if c not in _ADDED]
    named = docs.select(*kept, F.coalesce(F.col(source).cast("string"), F.lit("")).alias("__name"))
    weighed = _weighed(named.groupBy("__name").agg(F.count(F.lit(1)).alias("__rows")), weights)
    # Added up as decimals, so that the sum does not depend on the order of the sources.
    sources, total = weighed.agg(F.count(F.lit(1)), F.sum(F.col("__weight").cast("decimal(38,12)"))).first()
    if not sources:
        zero = [F.lit(0).cast(kind).alias(name) for name, kind in zip(_ADDED, ("long", "double", "double", "double"))]
        return docs.select(*kept, *zero)
    known = weighed.select(
        "__name",
        (1 + F.floor(F.col("__rows") / _PART_ROWS)).alias("__parts"),
        (F.lit(float(total)) / F.col("__weight")).alias("__apart"),
    )
    if sources <= BROADCAST_SOURCES:
        known = F.broadcast(known)
    ranked = _row_numbers(named.join(known, "__name"), [F.xxhash64(id_column), F.col(id_column)])
    size = max(block_rows, sources + 2)
    phase = F.pmod(F.xxhash64("__name"), F.lit(_PHASES)) / _PHASES
    place = lambda row: (row + phase) * F.col("__apart")
    block = F.floor(F.col("__rank") / size)
    return ranked.select(
        *kept,
        block.alias("mix_block"),
        place(block * size).alias("mix_release"),
        place((block + 1) * size).alias("mix_deadline"),
        place(F.col("__rank")).alias("mix_slot"),
    )


def in_mixed_order(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of :func:`mix_sources` sorted over all partitions, without the added columns."""
    keys = ["mix_slot", id_column]
    return mixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*_ADDED)
