"""Versioned folders: write a new version, then mark it committed.

Object stores and HDFS have no multi-file transaction.  A table (or a set of
tables) is therefore written into a fresh version folder, and only after the
last file is written does a small marker - a one-row JSON written through
Spark's own commit protocol - make the version visible.  Readers pick the
newest committed version, so they never see a partial write, and a writer
that dies leaves only an uncommitted folder behind.  Nothing is ever
overwritten in place; removing superseded versions is left to the storage's
retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITTED = "_committed"
MARKER_SCHEMA = "version string, source string, fingerprint string"


def new_version_id() -> str:
    """Sortable, unique version id: UTC time to the microsecond, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def mark_committed(
    spark: SparkSession, root: str, version: str, source: str = "", fingerprint: str = ""
) -> None:
    """Make ``version`` under ``root`` visible to readers."""
    marker = spark.createDataFrame([(version, source, fingerprint)], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{version_path(root, version)}/{COMMITTED}")


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """Markers of all committed versions under ``root``, or None if there are none."""
    try:
        return spark.read.schema(MARKER_SCHEMA).json(f"{root.rstrip('/')}/versions/*/{COMMITTED}")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, fingerprint: str | None = None) -> str | None:
    """The newest committed version under ``root`` (optionally of one source fingerprint)."""
    markers = committed_versions(spark, root)
    if markers is None:
        return None
    if fingerprint is not None:
        markers = markers.where(F.col("fingerprint") == fingerprint)
    row = markers.agg(F.max("version").alias("version")).first()
    return row["version"] if row else None


def commit_table(df: DataFrame, root: str, source: str = "", fingerprint: str = "") -> str:
    """Write ``df`` as a new committed version of the table at ``root``; return its path."""
    version = new_version_id()
    path = version_path(root, version)
    df.write.mode("errorifexists").parquet(f"{path}/data")
    mark_committed(df.sparkSession, root, version, source, fingerprint)
    return path


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None.

    With ``schema``, an absent table reads as an empty DataFrame of that schema.
    """
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(f"{version_path(root, version)}/data")
