"""A stored table merged by key that rewrites only the hash buckets a merge touches.

Rows live in buckets (``pmod(xxhash64(key), buckets)``), each stored as a
partition of the merge that wrote it last.  Each committed version has a
manifest, a small table that names this merge for every bucket; it is written
before the version's commit marker (see :mod:`marketstar.sources.versions`).
Reading joins the partitions with the manifest, so that Spark scans current
partitions only, and a merge joins the manifest with the buckets that its
updates fall into.  The bucket list is never brought to the driver, readers see
either the whole merge or none of it, and the cost of a merge grows with the
buckets it touches rather than with the table.

The number of buckets follows the table's size.  When the table has outgrown
them twice over, or superseded rows outnumber it fourfold, the next merge
rewrites it into a new generation, which later readers list alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.session import checkpoint_dir
from marketstar.sources.versions import latest_version, mark_committed, new_version_id, version_path

BUCKET = "__bucket"
MERGE = "__merge"
ROWS_PER_BUCKET = 1_000_000
MANIFEST_SCHEMA = f"{BUCKET} int, {MERGE} string, rows long, buckets int, generation string, written long"


class KeyedTable:
    """A table of ``schema`` keyed by ``key`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.rows_per_bucket = rows_per_bucket

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int").alias(BUCKET)

    def manifest(self) -> DataFrame:
        """For each bucket the merge that wrote it, of the newest committed version."""
        version = latest_version(self.spark, self.root)
        if version is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version_path(self.root, version)}/manifest")

    @staticmethod
    def size(manifest: DataFrame) -> tuple[int, int, int, str | None]:
        """Rows, buckets, rows written so far and name of the generation that a manifest describes."""
        totals = manifest.agg(F.sum("rows"), F.max("buckets"), F.max("written"), F.max("generation")).first()
        return totals[0] or 0, totals[1] or 0, totals[2] or 0, totals[3]

    def _stored(self, generation: str) -> DataFrame:
        """All partitions of a generation, superseded ones among them."""
        return self.spark.read.schema(f"{self.schema}, {MERGE} string, {BUCKET} int").parquet(f"{self.root}/data/{generation}")

    def _current(self, manifest: DataFrame, generation: str | None) -> DataFrame:
        """The rows of the buckets that ``manifest`` lists."""
        if generation is None:
            return self.spark.createDataFrame([], self.schema)
        # The filter lets Spark prune the scan to the partitions that the manifest names.
        listed = manifest.where("rows > 0").select(MERGE, BUCKET)
        return self._stored(generation).join(listed, [MERGE, BUCKET]).drop(MERGE, BUCKET)

    def read(self) -> DataFrame:
        """The table's current rows."""
        manifest = self.manifest()
        return self._current(manifest, self.size(manifest)[3])

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``updates``: ``combine(current rows, update rows)`` gives the new rows of the touched buckets.

        ``combine`` must keep every key of the current rows it is given.  The
        updates are computed once and stored for the length of the merge.
        """
        checkpoint_dir(self.spark)
        updates = updates.checkpoint()
        arriving = updates.count()
        if not arriving:
            return
        manifest = self.manifest()
        rows, buckets, written, generation = self.size(manifest)
        version = new_version_id()
        if rows + arriving > 2 * self.rows_per_bucket * buckets or written > 5 * (rows + arriving):
            buckets = 1 << (-(-(rows + arriving) // self.rows_per_bucket) - 1).bit_length()
            current, kept = self._current(manifest, generation), manifest.limit(0)
            written, generation = 0, version
        else:
            touched = updates.select(self._bucket(buckets)).distinct()
            current = self._current(manifest.join(touched, BUCKET, "left_semi"), generation)
            kept = manifest.join(touched, BUCKET, "left_anti")
        merged = combine(current, updates).withColumn(BUCKET, self._bucket(buckets))
        # One writer per bucket: one file per touched bucket instead of one per task and bucket.
        folder = f"{self.root}/data/{generation}/{MERGE}={version}"
        merged.repartition(buckets, BUCKET).write.partitionBy(BUCKET).parquet(folder)
        counted = self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(folder).groupBy(BUCKET).agg(F.count(F.lit(1)).alias("rows"))
        added = counted.agg(F.sum("rows")).first()[0]
        entries = kept.select(BUCKET, MERGE, "rows").unionByName(counted.withColumn(MERGE, F.lit(version)))
        entries = entries.withColumns(
            {"buckets": F.lit(buckets), "generation": F.lit(generation), "written": F.lit(written + added).cast("long")}
        )
        entries.coalesce(1).write.parquet(f"{version_path(self.root, version)}/manifest")
        mark_committed(self.spark, self.root, version)
