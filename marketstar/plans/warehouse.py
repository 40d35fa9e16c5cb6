"""The star-schema load: raw extracts in, six published tables out.

A load screens the raw extracts, builds the five dimensions and the fact,
and writes them - plus the quarantined raw rows with table and rule - into a
new version folder.  Only when every table is written does it write the run's
completion marker; readers open the newest run that has one.  A load that
stops midway therefore publishes nothing, the previous warehouse stays
readable throughout, and a rerun simply starts a new version folder: the tables
are a deterministic function of the raw extracts, so it yields the same rows.

Layout under a warehouse root::

    versions/<id>/dim_geography/ ... fact_order_items/order_year=/order_month=/
    versions/<id>/quarantine/table_name=/rule=/
    versions/<id>/_committed/          (written last)

The fact is stored partitioned by purchase year and month and sorted by its
key inside each file, so a date-range read opens only the matching months
and Parquet row-group statistics skip most of the rest.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketstar.operators import dimensions as dims
from marketstar.operators.fact import adjust_low_prices, delete_null_prices
from marketstar.operators.keys import assign_dense_keys
from marketstar.operators.screening import LINE_ATTRIBUTES, LINE_SEQUENCE, RULES, Screening, ScreenedLines, screen_raw
from marketstar.schema import FACT_COLUMNS, FACT_KEY_ORDER, FACT_PARTITION_COLUMNS, WAREHOUSE_SCHEMAS
from marketstar.session import ScratchFolder, smaller_scans
from marketstar.sources.raw import RAW_SCHEMAS, RawExtracts, raw_path, read_raw_extracts
from marketstar.sources.versions import latest_version, mark_committed, new_version_id, version_path


@dataclass(frozen=True)
class Warehouse:
    """The six star tables, as DataFrames."""

    dim_geography: DataFrame
    dim_customers: DataFrame
    dim_sellers: DataFrame
    dim_products: DataFrame
    dim_dates: DataFrame
    fact: DataFrame
    location: str | None = None
    # The fact with its dimension attributes joined once at load time (see ``build_sales``).
    sales: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return self.fact if name == "fact_order_items" else getattr(self, name)

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in WAREHOUSE_SCHEMAS]


@dataclass(frozen=True)
class LoadPlan:
    """A built (not yet written) warehouse and the raw rows it rejects."""

    warehouse: Warehouse
    screening: Screening
    lines: ScreenedLines
    scratch: ScratchFolder

    def sales(self) -> DataFrame:
        return build_sales(self.screening, self.lines)

    def quarantine(self) -> DataFrame:
        return self.screening.quarantined(self.lines, f"{self.scratch.path}/conflicts/{new_version_id()}")

    def release(self) -> None:
        """Drop cached frames and remove the stored lines; the plan can't be read afterwards."""
        self.screening.release()
        self.scratch.remove()


LINE_NUMBER = "__line_number"


def build_warehouse(screening: Screening) -> LoadPlan:
    """Build the six tables from screened raw tables.

    The kept order lines are joined, sorted and stored once, as Parquet in a
    scratch folder that :meth:`LoadPlan.release` removes.  Clean lines sort
    before quarantined ones, so the numbers given to all of them are 1..n for
    the fact; the quarantine is read from the same copy.  Everything else
    stays lazy until written.
    """
    scratch = ScratchFolder(screening.lines.flagged.sparkSession)
    kept = screening.lines.flagged.drop("purchase_instant")  # used only by lateness rules
    order = [F.size(RULES) > 0, *FACT_KEY_ORDER, LINE_SEQUENCE]
    lines = ScreenedLines(assign_dense_keys(kept, order, LINE_NUMBER, path=f"{scratch.path}/lines"))
    keyed = screening.fact_rows(lines, F.col(LINE_NUMBER).alias("order_item_id")).select(*FACT_COLUMNS)
    fact = delete_null_prices(adjust_low_prices(keyed))
    geography = dims.build_dim_geography(screening.buyers, screening.sellers, f"{scratch.path}/places")
    warehouse = Warehouse(
        dim_geography=geography,
        dim_customers=dims.build_dim_customers(screening.buyers, geography),
        dim_sellers=dims.build_dim_sellers(screening.sellers, geography),
        dim_products=dims.build_dim_products(screening.products),
        dim_dates=dims.build_dim_dates(screening.orders),
        fact=fact,
    )
    return LoadPlan(warehouse, screening, lines, scratch)


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact partitioned by purchase year and month, sorted by key in each file.

    Zstandard halves the ids, which are random hexadecimal digits; Snappy leaves them as they are.
    """
    year_col, month_col = FACT_PARTITION_COLUMNS
    dated = fact.withColumn(year_col, F.year("order_date")).withColumn(month_col, F.month("order_date"))
    with smaller_scans(fact.sparkSession):  # so that no task has more to sort than fits in memory
        (
            dated.sortWithinPartitions(year_col, month_col, "order_item_id")
            .write.mode(mode)
            .option("compression", "zstd")
            .partitionBy(year_col, month_col)
            .parquet(path)
        )


def _stored_fact_schema() -> StructType:
    fields = list(WAREHOUSE_SCHEMAS["fact_order_items"].fields)
    fields += [StructField(c, IntegerType(), True) for c in FACT_PARTITION_COLUMNS]
    return StructType(fields)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact with its declared schema, without the storage partition columns.

    The declared schema makes an empty fact (no partition folders) readable.
    """
    return spark.read.schema(_stored_fact_schema()).parquet(path).select(*FACT_COLUMNS)


def read_fact_date_range(
    spark: SparkSession, path: str, first: _dt.date, last: _dt.date
) -> DataFrame:
    """Fact rows with ``first <= order_date <= last``, opening only matching months.

    The month bounds become a filter on the partition columns (pruning whole
    folders) and the date bounds a pushed-down Parquet filter.
    """
    year_col, month_col = FACT_PARTITION_COLUMNS
    month = F.col(year_col) * 100 + F.col(month_col)
    return (
        spark.read.schema(_stored_fact_schema())
        .parquet(path)
        .where(month.between(first.year * 100 + first.month, last.year * 100 + last.month))
        .where(F.col("order_date").between(F.lit(first), F.lit(last)))
        .select(*FACT_COLUMNS)
    )


SALES_TABLE = "sales_wide"

# Version of the stored layout; a published warehouse of another layout is not reused.
LAYOUT_VERSION = "layout3"


def build_sales(screening: Screening, lines: ScreenedLines) -> DataFrame:
    """Fact rows with their dimension attributes, for analyses that would otherwise join.

    Adds the buyer's person and normalised state, the seller's state, the
    product's category and weight, and the purchase year and month.  Screening
    met these rows when it looked up each line's order, product and seller, so
    the numbered ``lines`` carry them and nothing is joined again.
    """
    attributes = [F.col(f"__{c}").alias(c) for c in LINE_ATTRIBUTES]
    keyed = screening.fact_rows(lines, F.col(LINE_NUMBER).alias("order_item_id"), *attributes)
    return delete_null_prices(adjust_low_prices(keyed)).select(
        *FACT_COLUMNS,
        *LINE_ATTRIBUTES,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )


def write_run(plan: LoadPlan, run_path: str) -> None:
    """Write the six tables, the wide sales table and the quarantine into ``run_path`` (unpublished)."""
    wh = plan.warehouse
    for name, df in wh.tables():
        if name == "fact_order_items":
            write_fact(df, f"{run_path}/{name}")
        else:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{run_path}/{name}")
    # Read from the sorted lines, like the fact, so that each task writes few months.
    write_fact(plan.sales(), f"{run_path}/{SALES_TABLE}")
    (
        plan.quarantine()
        .write.mode("errorifexists")
        .partitionBy("table_name", "rule")
        .parquet(f"{run_path}/quarantine")
    )


def open_run(spark: SparkSession, run_path: str) -> Warehouse:
    """Read the six tables of a written run."""
    tables = {
        name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{run_path}/{name}")
        for name in WAREHOUSE_SCHEMAS
        if name != "fact_order_items"
    }
    try:
        sales = spark.read.parquet(f"{run_path}/{SALES_TABLE}").drop(*FACT_PARTITION_COLUMNS)
    except AnalysisException:
        sales = None  # written by older versions of the load, or still being written
    return Warehouse(
        fact=read_fact(spark, f"{run_path}/fact_order_items"), location=run_path, sales=sales, **tables
    )


def open_published(spark: SparkSession, root: str, fingerprint: str | None = None) -> Warehouse | None:
    """The newest published warehouse under ``root``, or None."""
    version = latest_version(spark, root, fingerprint)
    return open_run(spark, version_path(root, version)) if version else None


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Quarantined raw rows of a published run: ``table_name, rule, record``."""
    stored = spark.read.schema("table_name string, rule string, record string")  # there are no files if no row was bad
    return stored.parquet(f"{wh.location}/quarantine").select("table_name", "rule", "record")


def source_fingerprint(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> str:
    """Order-free digest of the raw extracts' file paths, sizes and modification times.

    Lists files through the ``binaryFile`` source without reading their
    content; the digest is a sum of per-file hashes, computed on executors.
    It ends with the stored layout's version, so a warehouse published by a
    load that stored its tables differently is rebuilt rather than reused.
    """
    paths = [raw_path(raw_dir, t, fmt) for t in RAW_SCHEMAS]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}-{LAYOUT_VERSION}"


def publish_load(spark: SparkSession, plan: LoadPlan, root: str, source: str, fingerprint: str) -> Warehouse:
    """Write a load into a new version under ``root``, publish it, and open it."""
    version = new_version_id()
    run_path = version_path(root, version)
    try:
        write_run(plan, run_path)
    finally:
        plan.release()
    mark_committed(spark, root, version, source, fingerprint)
    return open_run(spark, run_path)


def load_star_warehouse(
    spark: SparkSession, raw_dir: str, root: str, fingerprint: str | None = None, fmt: str = "parquet"
) -> Warehouse:
    """Load the raw extracts of ``raw_dir`` into a new published warehouse under ``root``."""
    fingerprint = fingerprint or source_fingerprint(spark, raw_dir, fmt)
    plan = build_warehouse(screen_raw(read_raw_extracts(spark, raw_dir, fmt), persist=True))
    return publish_load(spark, plan, root, raw_dir, fingerprint)


def open_or_load(spark: SparkSession, raw_dir: str, root: str, fingerprint: str | None = None) -> Warehouse:
    """The published warehouse of the current raw extracts, loading it if there is none."""
    fingerprint = fingerprint or source_fingerprint(spark, raw_dir)
    found = open_published(spark, root, fingerprint)
    if found is not None:
        return found
    plan = build_warehouse(screen_raw(read_raw_extracts(spark, raw_dir), persist=True))
    return publish_load(spark, plan, root, raw_dir, fingerprint)


def build_from_raw(raw: RawExtracts) -> LoadPlan:
    """Screen and build in one call (nothing written)."""
    return build_warehouse(screen_raw(raw))


def register_warehouse(spark: SparkSession, wh: Warehouse, database: str = "default") -> list[str]:
    """Expose a published warehouse as catalog tables ``database.dim_*`` and ``fact_order_items``.

    Lets SQL users query the star with ``spark.sql``.  Re-registering after a
    new load points the names at the new version.
    """
    from marketstar.sources.sinks import register_tables

    if wh.location is None:
        raise ValueError("only a written warehouse can be registered")
    locations = {name: f"{wh.location}/{name}" for name in WAREHOUSE_SCHEMAS}
    return register_tables(spark, locations, database, {"fact_order_items": FACT_PARTITION_COLUMNS})


def drop_warehouse(spark: SparkSession, database: str = "default", views: tuple[str, ...] = ("vw_sales_summary",)) -> None:
    """Remove the warehouse's catalog entries (view first, then the fact, then dimensions)."""
    from marketstar.sources.sinks import drop_tables

    order = ["fact_order_items"] + [n for n in WAREHOUSE_SCHEMAS if n != "fact_order_items"]
    drop_tables(spark, [f"`{database}`.`{n}`" for n in order], list(views))


def required_columns(table: str) -> set[str]:
    """Columns of a star table that a load never leaves NULL."""
    columns = [f.name for f in WAREHOUSE_SCHEMAS[table]]
    always = {"city", "state", "customer_unique_id", "geography_id"}
    if table == "fact_order_items":
        always = {"order_id", "customer_id", "seller_id", "product_id", "order_date"}
    return {columns[0], *always.intersection(columns)}


def insert_warehouse(wh: Warehouse, database: str) -> None:
    """Append a warehouse to the tables that :func:`create_star_schema` made in ``database``."""
    from marketstar.sources.sinks import append_by_name

    year_col, month_col = FACT_PARTITION_COLUMNS
    for name, df in wh.tables():
        if name == "fact_order_items":
            df = df.withColumns({year_col: F.year("order_date"), month_col: F.month("order_date")})
        append_by_name(df, f"{database}.{name}")


def create_star_schema(spark: SparkSession, root: str, database: str = "default") -> list[str]:
    """Create the six star tables empty, typed as declared, at ``root``/<table>.

    The fact is partitioned by purchase year and month, as every load stores
    it.  Tables that already exist are left as they are.
    """
    from marketstar.sources.sinks import create_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            names.append(qualified)
            continue
        if name == "fact_order_items":
            full = _stored_fact_schema()
            create_table(spark, qualified, full, f"{root}/{name}", partitioned_by=FACT_PARTITION_COLUMNS)
        else:
            create_table(spark, qualified, schema, f"{root}/{name}")
        names.append(qualified)
    return names
