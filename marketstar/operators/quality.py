"""Data-quality checks that return the violations as rows.

Parquet enforces no primary key, uniqueness, NOT NULL or range rule, so each
rule is a distributed job whose result lists what breaks it.  An empty (or
all-zero) result is a pass.  Checks on raw extracts use the same
normalisation and parsing as the load, so they report exactly what the load
would reject.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.text import is_missing_text, normalise_place
from marketstar.functions.time import purchase_date
from marketstar.sources.raw import RawExtracts


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Values each raw table loads into the warehouse, per id (see the screening rules).
def _loaded_values(raw: RawExtracts) -> list[tuple[str, str, DataFrame, list[Column]]]:
    return [
        (
            "buyer_accounts",
            "customer_id",
            raw.buyer_accounts,
            [
                F.col("customer_unique_id"),
                normalise_place("customer_city"),
                normalise_place("customer_state"),
            ],
        ),
        (
            "order_headers",
            "order_id",
            raw.order_headers,
            [F.col("customer_id"), purchase_date("order_purchase_timestamp")],
        ),
        (
            "product_catalog",
            "product_id",
            raw.product_catalog,
            [F.col("product_category_name"), F.col("product_weight_g")],
        ),
        (
            "seller_accounts",
            "seller_id",
            raw.seller_accounts,
            [normalise_place("seller_city"), normalise_place("seller_state")],
        ),
    ]


def check_primary_keys(raw: RawExtracts) -> DataFrame:
    """``table_name, key, n``: ids carrying more than one distinct tuple of loaded values.

    Over all raw rows; NULL equals NULL and exact repeats count once.  Distinct
    (id, tuple) pairs are formed first (a partial aggregation), then counted
    per id.
    """
    frames = []
    for table, id_col, df, values in _loaded_values(raw):
        tuples = df.select(F.col(id_col).alias("key"), F.struct(*values).alias("t")).distinct()
        frames.append(
            tuples.groupBy("key")
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), "key", "n")
        )
    return _union(frames)


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns..., n``: value combinations occurring in more than one row (exact comparison)."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(raw: RawExtracts) -> DataFrame:
    """``table_name, column_name, n``: missing values in the star schema's mandatory columns.

    Missing is NULL; for city and state also empty after normalisation; for
    the purchase time also unparsable.  One row per column, n may be 0.
    """
    checks: list[tuple[str, DataFrame, list[tuple[str, Column]]]] = [
        (
            "buyer_accounts",
            raw.buyer_accounts,
            [
                ("customer_unique_id", F.col("customer_unique_id").isNull()),
                ("customer_city", is_missing_text(normalise_place("customer_city"))),
                ("customer_state", is_missing_text(normalise_place("customer_state"))),
            ],
        ),
        (
            "order_headers",
            raw.order_headers,
            [
                ("customer_id", F.col("customer_id").isNull()),
                ("order_purchase_timestamp", purchase_date("order_purchase_timestamp").isNull()),
            ],
        ),
        (
            "order_lines",
            raw.order_lines,
            [
                ("product_id", F.col("product_id").isNull()),
                ("seller_id", F.col("seller_id").isNull()),
            ],
        ),
        (
            "seller_accounts",
            raw.seller_accounts,
            [
                ("seller_city", is_missing_text(normalise_place("seller_city"))),
                ("seller_state", is_missing_text(normalise_place("seller_state"))),
            ],
        ),
    ]
    return _counts_per_column(checks)


def check_ranges(raw: RawExtracts) -> DataFrame:
    """``table_name, column_name, n``: negative weights, prices and freight; zero and NULL pass."""
    checks = [
        ("product_catalog", raw.product_catalog, [("product_weight_g", F.col("product_weight_g") < 0)]),
        (
            "order_lines",
            raw.order_lines,
            [("price", F.col("price") < 0), ("freight_value", F.col("freight_value") < 0)],
        ),
    ]
    return _counts_per_column(checks)


def _counts_per_column(checks: list[tuple[str, DataFrame, list[tuple[str, Column]]]]) -> DataFrame:
    """One aggregation pass per table, unpivoted to one row per checked column."""
    frames = []
    for table, df, conditions in checks:
        counts = df.agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name) for name, cond in conditions]
        )
        frames.append(
            counts.unpivot([], [name for name, _ in conditions], "column_name", "n").select(
                F.lit(table).alias("table_name"), "column_name", "n"
            )
        )
    return _union(frames)


def check_foreign_keys(raw: RawExtracts) -> DataFrame:
    """``table_name, column_name, key, n``: child values absent from their parent table.

    Relationships: lines to orders, orders to buyers, lines to products and
    lines to sellers.  Child values are counted per value first (map-side),
    so the anti join shuffles one row per distinct value, not per child row.
    """
    relations = [
        ("order_lines", "order_id", raw.order_lines, raw.order_headers, "order_id"),
        ("order_headers", "customer_id", raw.order_headers, raw.buyer_accounts, "customer_id"),
        ("order_lines", "product_id", raw.order_lines, raw.product_catalog, "product_id"),
        ("order_lines", "seller_id", raw.order_lines, raw.seller_accounts, "seller_id"),
    ]
    frames = []
    for table, column, child, parent, parent_key in relations:
        values = (
            child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
        )
        parents = parent.select(F.col(parent_key).alias("key")).distinct()
        frames.append(
            values.join(parents, "key", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key", "n"
            )
        )
    return _union(frames)


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name, n``: row counts, repeats included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(
                F.lit(name).alias("table_name"), "n"
            )
            for name, df in tables
        ]
    )


def staging_row_counts(raw: RawExtracts) -> DataFrame:
    """``table_name, n`` for the imported buyers, order headers and order lines."""
    return row_counts(
        [
            ("buyer_accounts", raw.buyer_accounts),
            ("order_headers", raw.order_headers),
            ("order_lines", raw.order_lines),
        ]
    )


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once (all columns equal, NULL equal to NULL), with their count."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_line_report(raw: RawExtracts) -> DataFrame:
    """Order lines delivered more than once as identical rows, with ``copies``."""
    return duplicate_rows(raw.order_lines)


# Primary key of each warehouse table.
WAREHOUSE_KEYS = {
    "dim_geography": "geography_id",
    "dim_customers": "customer_id",
    "dim_sellers": "seller_id",
    "dim_products": "product_id",
    "dim_dates": "date_id",
    "fact_order_items": "order_item_id",
}

# Foreign keys of the warehouse: (child table, column, parent table, parent key).
WAREHOUSE_FOREIGN_KEYS = (
    ("dim_customers", "geography_id", "dim_geography", "geography_id"),
    ("dim_sellers", "geography_id", "dim_geography", "geography_id"),
    ("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "order_date", "dim_dates", "date_id"),
)


def check_warehouse_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key, n``: NULL or repeated primary keys in the warehouse tables."""
    frames = []
    for table, key in WAREHOUSE_KEYS.items():
        counts = tables[table].groupBy(F.col(key).cast("string").alias("key")).agg(
            F.count(F.lit(1)).cast("long").alias("n")
        )
        frames.append(
            counts.where((F.col("n") > 1) | F.col("key").isNull()).select(
                F.lit(table).alias("table_name"), "key", "n"
            )
        )
    return _union(frames)


def check_warehouse_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, key, n``: warehouse rows whose reference has no parent row."""
    frames = []
    for child, column, parent, parent_key in WAREHOUSE_FOREIGN_KEYS:
        values = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
        )
        parents = tables[parent].select(F.col(parent_key).alias("key")).distinct()
        frames.append(
            values.join(parents, "key", "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("key").cast("string").alias("key"),
                "n",
            )
        )
    return _union(frames)


def column_fill(df: DataFrame, table: str, required: Iterable[str] = ()) -> DataFrame:
    """``table_name, column_name, position, data_type, required, n, missing`` for each column of a table."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(df.schema, 1)])
    needed = set(required)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString().upper()).alias("data_type"),
            F.lit(f.name in needed).alias("required"),
            F.col("n"),
            (F.col("n") - F.col(f"c{i}")).alias("missing"),
        )
        for i, f in enumerate(df.schema, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))
