"""Writing tables: staging copies, appends by name or position, catalog registration.

Reloads that replace a table's contents go through versioned folders
(:mod:`marketstar.sources.versions`) so that nothing is deleted in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstar.sources.raw import RawExtracts


def stage_extracts(raw: RawExtracts, staging_root: str) -> dict[str, str]:
    """Write each raw extract (already read with its declared schema) as a staging table.

    Rows are copied value for value, repeats and NULLs kept.  Returns the
    path of each staging table.
    """
    paths = {}
    for name, df in raw.items():
        path = f"{staging_root.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitioned_by: tuple[str, ...] = (),
) -> str:
    """Create an empty Parquet table ``name`` (``table`` or ``database.table``) at ``location``.

    Columns keep ``schema``'s order; ``partitioned_by`` names folder partition columns.
    """
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioning = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {quoted} ({columns}) USING parquet{partitioning} LOCATION '{location}'")
    return name


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def append_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to a stored table, matching columns by name rather than position."""
    view = unique_table_name("append_source")
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    df.createOrReplaceTempView(view)
    try:
        df.sparkSession.sql(f"INSERT INTO {quoted} BY NAME SELECT * FROM `{view}`")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to a stored table, matching columns by position."""
    df.write.insertInto(table)


def register_tables(
    spark: SparkSession,
    tables: dict[str, str],
    database: str = "default",
    partitions: dict[str, tuple[str, ...]] | None = None,
) -> list[str]:
    """Point catalog tables ``database.<name>`` at stored Parquet folders (replacing old entries).

    For tables named in ``partitions`` (stored in ``column=value`` folders)
    the partitions are recovered from storage.  The tables are external:
    dropping them later removes only the catalog entries, never the files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, location in tables.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        if (partitions or {}).get(name):
            # Partition columns are inferred from the folder names; register the folders.
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        names.append(f"{database}.{name}")
    return names


def drop_tables(spark: SparkSession, names: list[str], views: list[str] = ()) -> None:
    """Drop views first, then tables (catalog entries only)."""
    for view in views:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.catalog.dropTempView(view)
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
