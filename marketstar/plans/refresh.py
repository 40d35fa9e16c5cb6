"""Strict all-or-nothing refresh of the warehouse.

Where the regular load quarantines bad raw rows and publishes the rest, the
strict refresh publishes only a clean load: it first counts every raw row
that breaks a quarantine rule, and publishes the six tables only when that
count is zero.  Otherwise nothing is written, and readers keep the
previously published warehouse.  Publishing goes through the same versioned
folders as the regular load, so a refresh stopped midway leaves no visible
partial tables and a rerun starts over from the raw extracts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.screening import screen_raw
from marketstar.plans.warehouse import Warehouse, build_warehouse, publish_load, source_fingerprint
from marketstar.sources.raw import read_raw_extracts


@dataclass(frozen=True)
class RefreshResult:
    published: bool
    violations: int
    fact_rows: int
    warehouse: Warehouse | None


def refresh_warehouse_atomic(spark: SparkSession, raw_dir: str, root: str) -> RefreshResult:
    """Publish a new warehouse under ``root`` only if no raw row breaks a rule."""
    fingerprint = source_fingerprint(spark, raw_dir)
    screening = screen_raw(read_raw_extracts(spark, raw_dir), persist=True)
    try:
        violations = screening.rule_counts().agg(F.sum("n").alias("v")).first()["v"] or 0
    except BaseException:
        screening.release()
        raise
    if violations:
        screening.release()
        return RefreshResult(False, int(violations), 0, None)
    # publish_load releases the cached screening once the tables are written.
    wh = publish_load(spark, build_warehouse(screening), root, raw_dir, fingerprint)
    return RefreshResult(True, 0, wh.fact.count(), wh)


def refresh_summary(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """One row ``published, violations, fact_rows`` describing a refresh."""
    return spark.createDataFrame(
        [(result.published, result.violations, result.fact_rows)],
        "published boolean, violations bigint, fact_rows bigint",
    )
