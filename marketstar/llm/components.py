"""Connected components of a link table, with every step a join and an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.session import checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Link each node's neighbours (only larger ones if ``above``) to the smallest node around it."""
    pairs = _both_ways(links) if above else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = pairs.join(smallest, "a").where((F.col("b") > F.col("a")) if above else F.lit(True))
    out = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not above:
        out = out.union(smallest.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of links (a, b).

    Alternates between pointing larger neighbours and smaller neighbours at
    the smallest node nearby until nothing changes, which takes a number of
    steps that grows with the logarithm of the longest path.  Each step is
    checkpointed to the shared folder.  Hubs are safe: a node's neighbours
    are only ever aggregated to a minimum.
    """
    checkpoint_dir(links.sparkSession)
    current = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := current.agg(state).first()[0]) != before:
        before = now
        current = _to_smallest(_to_smallest(current, above=True), above=False).checkpoint()
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select(F.col("b"), F.col("b")).distinct())
