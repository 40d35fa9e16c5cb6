"""Runnable jobs: each takes a Spark session and a folder of raw extracts.

These are the entry points a scheduler calls.  Every job reads the five raw
extracts of ``raw_dir`` (or the warehouse loaded from them) and returns a
DataFrame.  Analyses share one published warehouse per raw folder: the first
job to need it runs the load, later jobs open the newest published version
whose source fingerprint still matches the raw files.

Everything a job writes goes under :func:`marketstar.session.work_root`, the
shared checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import quality
from marketstar.operators.fact import adjust_low_prices as _adjust_low_prices
from marketstar.operators.fact import assign_fact_item_keys as _assign_fact_item_keys
from marketstar.operators.merge import (
    BUYER_RECORD_SCHEMA,
    buyer_records,
    insert_new,
    keep_each_landing,
    place_versions,
    upsert_latest,
)
from marketstar.operators.accounting import account_for_lines
from marketstar.operators.profile import profile_table
from marketstar.operators.screening import screen_products, screen_raw
from marketstar.operators import dimensions
from marketstar.plans import refresh
from marketstar.plans import warehouse as wh_plan
from marketstar.plans.analytics import customers, geography, models, products, sellers, trends
from marketstar.plans.versioned_sales import build_versioned_sales
from marketstar.schema import RAW_TABLES, WAREHOUSE_SCHEMAS
from marketstar.session import ScratchFolder, work_root
from marketstar.sources.raw import RawExtracts, read_raw, read_raw_extracts
from marketstar.sources.sinks import (
    append_by_name,
    create_table,
    stage_extracts,
    unique_table_name,
)
from marketstar.sources.keyed_table import KeyedTable
from marketstar.sources.versions import commit_table, mark_committed, new_version_id, read_current, version_path
from marketstar.streaming.buyers import buyer_table, start_buyer_upsert

# ---------------------------------------------------------------- locations


def source_key(raw_dir: str) -> str:
    """Short stable name for a raw folder, used to separate its outputs."""
    normalised = raw_dir.rstrip("/")
    if "://" not in normalised:
        normalised = os.path.abspath(normalised)
    return hashlib.sha1(normalised.encode("utf-8")).hexdigest()[:16]


def output_root(spark: SparkSession, kind: str, raw_dir: str) -> str:
    return f"{work_root(spark)}/{kind}/{source_key(raw_dir)}"


# Opened warehouses per (application, root, source fingerprint).  A published
# version never changes, so reopening it would only repeat the lookup.
_OPENED: dict[tuple[str, str, str], wh_plan.Warehouse] = {}


def warehouse(spark: SparkSession, raw_dir: str) -> wh_plan.Warehouse:
    """The published warehouse of the current ``raw_dir`` extracts, loading it first if needed."""
    root = output_root(spark, "warehouse", raw_dir)
    fingerprint = wh_plan.source_fingerprint(spark, raw_dir)
    key = (spark.sparkContext.applicationId, root, fingerprint)
    if key not in _OPENED:
        _OPENED[key] = wh_plan.open_or_load(spark, raw_dir, root, fingerprint)
    return _OPENED[key]


# ---------------------------------------------------------------- load


def load_star_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the full load (screen, build, write, publish) and return the published fact."""
    root = output_root(spark, "warehouse", raw_dir)
    fingerprint = wh_plan.source_fingerprint(spark, raw_dir)  # of what is read, should extracts change meanwhile
    wh = wh_plan.load_star_warehouse(spark, raw_dir, root, fingerprint)
    _OPENED[(spark.sparkContext.applicationId, root, fingerprint)] = wh
    return wh.fact


def load_warehouse_from_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full load from CSV extracts, ``<table>.csv`` with a header row; return the published fact."""
    return wh_plan.load_star_warehouse(spark, raw_dir, output_root(spark, "warehouse", raw_dir), fmt="csv").fact


def load_sales_with_buyer_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load sales with the buyer version that held at the purchase; publish versions, sales and quarantine together."""
    root, version = output_root(spark, "versioned_sales", raw_dir), new_version_id()
    path, scratch = version_path(root, version), ScratchFolder(spark)
    try:
        built = build_versioned_sales(read_raw_extracts(spark, raw_dir), f"{scratch.path}/conflicts")
        built.buyer_versions.write.option("compression", "zstd").parquet(f"{path}/buyer_versions")
        built.sales.write.option("compression", "zstd").parquet(f"{path}/sales")
        built.quarantine.write.partitionBy("table_name", "rule").parquet(f"{path}/quarantine")
    finally:
        scratch.remove()
    mark_committed(spark, root, version)
    return spark.read.schema(built.sales.schema).parquet(f"{path}/sales")


def recreate_warehouse_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drop, create and fill the catalogue's star tables and summary view; list every column with its fill.

    They live in a database of their own per raw folder.  Dropping removes
    catalogue entries only, so each run creates its tables in a new folder.
    """
    loaded = warehouse(spark, raw_dir)
    database = f"star_{source_key(raw_dir)}"
    wh_plan.drop_warehouse(spark, database)
    wh_plan.create_star_schema(spark, f"{output_root(spark, 'catalogue', raw_dir)}/{new_version_id()}", database)
    wh_plan.insert_warehouse(loaded, database)
    stored = wh_plan.Warehouse(
        fact=spark.table(f"{database}.fact_order_items").select(*WAREHOUSE_SCHEMAS["fact_order_items"].names),
        **{name: spark.table(f"{database}.{name}") for name in WAREHOUSE_SCHEMAS if name != "fact_order_items"},
    )
    report = quality.column_fill(trends.publish_sales_summary_view(stored), trends.SUMMARY_VIEW)
    for name, df in stored.tables():
        report = report.unionByName(quality.column_fill(df, name, wh_plan.required_columns(name)))
    return report


def account_for_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``outcome, n, raw_price, fact_price``: what a load does with every raw order line.

    The lines left out are stored with their outcome.
    """
    left_out = f"{output_root(spark, 'lines_left_out', raw_dir)}/{new_version_id()}"
    return account_for_lines(read_raw_extracts(spark, raw_dir), left_out)


def compare_warehouse_loads(
    spark: SparkSession, raw_dir: str, before: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Changes per purchase month since a load of what had landed ``before`` an instant."""
    raw = read_raw_extracts(spark, raw_dir)
    early = lambda df: df.where(F.col("loaded_at") < F.lit(before).cast("timestamp"))
    landed = {name: early(df) if "loaded_at" in df.columns else df for name, df in raw.items()}
    rows = screen_raw(RawExtracts(**landed)).fact_rows()
    earlier = wh_plan.delete_null_prices(wh_plan.adjust_low_prices(rows))
    return trends.compare_facts(earlier, warehouse(spark, raw_dir).fact)


def build_dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyer places of the published place dimension (keys 1..n by state, city)."""
    wh = warehouse(spark, raw_dir)
    buyer_places = wh.dim_customers.select("geography_id").distinct()
    return wh.dim_geography.join(buyer_places, "geography_id", "left_semi")


def build_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published customer dimension."""
    return warehouse(spark, raw_dir).dim_customers


def build_dim_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published date dimension."""
    return warehouse(spark, raw_dir).dim_dates


def build_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published product dimension."""
    return warehouse(spark, raw_dir).dim_products


def build_dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published seller dimension (its new places are in the place dimension)."""
    return warehouse(spark, raw_dir).dim_sellers


def build_fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kept, unquarantined order lines with buyer and purchase date, before keys and price changes."""
    return screen_raw(read_raw_extracts(spark, raw_dir)).fact_rows()


def assign_fact_item_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows numbered 1..n in key order, before price changes."""
    return _assign_fact_item_keys(build_fact_order_items(spark, raw_dir))


def adjust_low_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``order_item_id, price`` after the low-price uplift, NULL prices still present."""
    return _adjust_low_prices(assign_fact_item_keys(spark, raw_dir)).select("order_item_id", "price")


def delete_null_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``order_item_id, price`` of the final fact (NULL prices deleted, key gaps kept)."""
    return warehouse(spark, raw_dir).fact.select("order_item_id", "price")


def warehouse_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row with the row counts of the published tables."""
    wh = warehouse(spark, raw_dir)
    labels = {
        "dim_geography": "total_geographies",
        "dim_customers": "total_customers",
        "dim_products": "total_products",
        "dim_dates": "total_dates",
        "fact_order_items": "total_fact_rows",
    }
    tagged = None
    for table, label in labels.items():
        part = wh.table(table).select(F.lit(label).alias("t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("t") == label).cast("long").alias(label) for label in labels.values()])


def preview_dimension(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the date dimension by key."""
    return warehouse(spark, raw_dir).dim_dates.orderBy("date_id").limit(n)


def check_unique_places(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``city, state, n``: places stored more than once in the published place dimension."""
    return quality.check_unique(warehouse(spark, raw_dir).dim_geography, ["city", "state"])


def write_date_clustered_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rewrite the fact partitioned by purchase month and read back the first quarter of 2023."""
    fact = warehouse(spark, raw_dir).fact
    path = f"{output_root(spark, 'clustered_fact', raw_dir)}/{new_version_id()}"
    wh_plan.write_fact(fact, path)
    return wh_plan.read_fact_date_range(spark, path, _dt.date(2023, 1, 1), _dt.date(2023, 3, 31))


def refresh_warehouse_atomic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Strict refresh: publish only if no raw row breaks a rule; one summary row."""
    root = output_root(spark, "warehouse", raw_dir)
    return refresh.refresh_summary(spark, refresh.refresh_warehouse_atomic(spark, raw_dir, root))


def check_warehouse_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, key, n``: NULL or repeated primary keys in the published tables (none if sound)."""
    return quality.check_warehouse_keys(dict(warehouse(spark, raw_dir).tables()))


def check_warehouse_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, column_name, key, n``: published rows whose reference has no parent row."""
    return quality.check_warehouse_foreign_keys(dict(warehouse(spark, raw_dir).tables()))


def quarantine_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, rule, record``: raw rows the published load quarantined, one row per rule broken.

    ``record`` holds the raw row as JSON, for data stewards to correct at
    the source.
    """
    return wh_plan.read_quarantine(spark, warehouse(spark, raw_dir))


# ---------------------------------------------------------------- raw checks


def validate_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, rule, n``: raw rows the load must quarantine, per table and rule.

    The screened tables are cached while the counts run (each feeds several
    counts); the result has at most one row per rule.
    """
    screening = screen_raw(read_raw_extracts(spark, raw_dir), persist=True)
    try:
        counts = screening.rule_counts().collect()
    finally:
        screening.release()
    return spark.createDataFrame(counts, "table_name string, rule string, n bigint")


def profile_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every column of the raw extracts."""
    profiles = [profile_table(read_raw(spark, raw_dir, name), name) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, key, n``: raw ids carrying more than one distinct tuple of loaded values."""
    return quality.check_primary_keys(read_raw_extracts(spark, raw_dir))


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, column_name, n``: missing values in the columns the star schema requires."""
    return quality.check_not_null(read_raw_extracts(spark, raw_dir))


def check_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, column_name, n``: negative weights, prices and freight values."""
    return quality.check_ranges(read_raw_extracts(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, column_name, key, n``: raw references to ids missing from their parent extract."""
    return quality.check_foreign_keys(read_raw_extracts(spark, raw_dir))


def staging_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, n``: imported buyer, order header and order line rows."""
    return quality.staging_row_counts(read_raw_extracts(spark, raw_dir))


def duplicate_line_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines delivered more than once as identical rows, with ``copies``."""
    return quality.duplicate_line_report(read_raw_extracts(spark, raw_dir))


# ---------------------------------------------------------------- tables


def stage_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write one staging table per raw extract and return ``table_name, n`` of what was staged."""
    staging_root = f"{output_root(spark, 'staging', raw_dir)}/{new_version_id()}"
    paths = stage_extracts(read_raw_extracts(spark, raw_dir), staging_root)
    return quality.row_counts([(name, spark.read.parquet(path)) for name, path in paths.items()])


def append_catalog_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append every catalogue row into a fresh table whose columns are in another order."""
    target_schema = WAREHOUSE_SCHEMAS["dim_products"]
    reordered = type(target_schema)([target_schema["weight_g"], target_schema["category"], target_schema["product_id"]])
    name = unique_table_name("catalog_rows")
    create_table(spark, name, reordered, f"{work_root(spark)}/tables/{name}")
    catalog = read_raw(spark, raw_dir, "product_catalog").select(
        "product_id",
        F.col("product_category_name").alias("category"),
        F.col("product_weight_g").alias("weight_g"),
    )
    append_by_name(catalog, name)
    return spark.table(name).select("product_id", "category", "weight_g")


def reload_dim_products(spark: SparkSession, raw_dir: str, runs: int = 2) -> DataFrame:
    """Empty and reload the stored product dimension ``runs`` times; return the stored rows.

    Each reload commits the freshly built dimension as a new version of the
    stored table, replacing the previous version for every reader, so rows
    never accumulate and a reload that stops midway leaves the previous
    contents in place.
    """
    root = f"{output_root(spark, 'reloaded', raw_dir)}/dim_products"
    for _ in range(runs):
        built = dimensions.build_dim_products(screen_products(read_raw(spark, raw_dir, "product_catalog")))
        commit_table(built, root)
    return read_current(spark, root)


def _merge_buyers(spark: SparkSession, raw_dir: str, kind: str, combine, runs: int = 2) -> DataFrame:
    """Merge buyer records ``runs`` times into a new, initially empty keyed table."""
    root = f"{output_root(spark, kind, raw_dir)}/{new_version_id()}"
    table = KeyedTable(spark, root, "customer_id", BUYER_RECORD_SCHEMA)
    records = buyer_records(read_raw(spark, raw_dir, "buyer_accounts"))
    for _ in range(runs):
        table.merge(records, combine)
    return table.read()


def upsert_latest_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge buyer records by customer_id, the latest landed version winning; rerun is a no-op."""
    return _merge_buyers(spark, raw_dir, "buyers_latest", upsert_latest)


def insert_or_ignore_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Insert buyer records with a new customer_id, first landed version; existing keys are kept."""
    combine = lambda current, updates: current.unionByName(insert_new(current, updates))
    return _merge_buyers(spark, raw_dir, "buyers_first", combine)


def buyer_place_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each buyer record with its period of validity, from a stored history."""
    return place_versions(_merge_buyers(spark, raw_dir, "buyer_history", keep_each_landing))


def stream_upsert_latest_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer table after streaming all landed buyer records into it."""
    root = f"{output_root(spark, 'buyers_streamed', raw_dir)}/{new_version_id()}"
    landed = f"{raw_dir.rstrip('/')}/buyer_accounts*.parquet"  # a file stream takes a single file by pattern only
    start_buyer_upsert(spark, landed, root).awaitTermination()
    return buyer_table(spark, root).read()


# ---------------------------------------------------------------- analyses


def _analysis(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(warehouse(spark, raw_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


revenue_by_state = _analysis(geography.revenue_by_state)
items_by_state = _analysis(geography.items_by_state)
avg_ticket_by_state = _analysis(geography.avg_ticket_by_state)
top_states_by_revenue = _analysis(geography.top_states_by_revenue)
revenue_share_by_state = _analysis(geography.revenue_share_by_state)
avg_order_value_by_state = _analysis(geography.avg_order_value_by_state)
freight_ratio_by_state = _analysis(geography.freight_ratio_by_state)
revenue_by_state_month = _analysis(geography.revenue_by_state_month)
approx_distinct_buyers_by_state = _analysis(geography.approx_distinct_buyers_by_state)
cross_state_sales = _analysis(geography.cross_state_sales)
seller_revenue_by_state = _analysis(geography.seller_revenue_by_state)
revenue_by_city = _analysis(geography.revenue_by_city)

product_weight_class = _analysis(products.product_weight_class)
revenue_by_category = _analysis(products.revenue_by_category)
top_category = _analysis(products.top_category)
items_by_category = _analysis(products.items_by_category)
avg_price_by_category = _analysis(products.avg_price_by_category)
premium_categories = _analysis(products.premium_categories)
category_revenue_rank = _analysis(products.category_revenue_rank)
revenue_by_weight_class = _analysis(products.revenue_by_weight_class)
extreme_item_prices = _analysis(products.extreme_item_prices)
category_monthly_growth = _analysis(products.category_monthly_growth)
category_pairs_in_orders = _analysis(products.category_pairs_in_orders)
approx_price_quantiles_by_category = _analysis(products.approx_price_quantiles_by_category)

monthly_revenue = _analysis(trends.monthly_revenue)
monthly_growth = _analysis(trends.monthly_growth)
month_revenue_rank = _analysis(trends.month_revenue_rank)
yearly_revenue = _analysis(trends.yearly_revenue)
monthly_avg_ticket = _analysis(trends.monthly_avg_ticket)
months_above_average = _analysis(trends.months_above_average)
cumulative_monthly_revenue = _analysis(trends.cumulative_monthly_revenue)
daily_revenue = _analysis(trends.daily_revenue)
publish_sales_summary_view = _analysis(trends.publish_sales_summary_view)
sales_summary_by_revenue = _analysis(trends.sales_summary_by_revenue)

customer_spend = _analysis(customers.customer_spend)
customer_segments = _analysis(customers.customer_segments)
customers_without_purchases = _analysis(customers.customers_without_purchases)
customer_rank_in_state = _analysis(customers.customer_rank_in_state)
segment_counts_by_state = _analysis(customers.segment_counts_by_state)
spend_by_person = _analysis(customers.spend_by_person)
repeat_buyers = _analysis(customers.repeat_buyers)
first_purchase_cohorts = _analysis(customers.first_purchase_cohorts)

top_sellers_by_revenue = _analysis(sellers.top_sellers_by_revenue)
approx_heavy_sellers = _analysis(sellers.approx_heavy_sellers)

customer_value_clusters = _analysis(models.customer_value_clusters)
monthly_revenue_forecast = _analysis(models.monthly_revenue_forecast)


def publish_sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store sales at every level of period, buyer state and category as one table, and return it."""
    root = output_root(spark, "sales_cube", raw_dir)
    commit_table(trends.sales_cube(warehouse(spark, raw_dir)), root)
    return read_current(spark, root)


def revenue_by_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published revenue per purchase month and order status."""
    return trends.revenue_by_order_status(warehouse(spark, raw_dir), read_raw(spark, raw_dir, "order_headers"))


def months_above_mean_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``year, month, revenue``: months whose exact revenue beats the mean monthly revenue."""
    return trends.months_above_average(warehouse(spark, raw_dir), baseline="month")
