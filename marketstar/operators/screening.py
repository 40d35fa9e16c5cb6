"""Quarantine rules: which raw rows the star load accepts and which it rejects.

Each raw table is screened in two stages.

1. **Row rules** look at one row: a buyer or seller lacking a person or a
   non-empty place, an order with no customer or an unparsable purchase
   time, a product with a negative weight.
2. **Conflicting ids**: among the rows that pass stage 1, every row of an id
   whose rows disagree on the values the warehouse would load is rejected.
   Exact repeats collapse into one accepted row.

Stage 2 is one grouped aggregation per table that keeps only the least and
greatest tuple of loaded values per id: the id is consistent exactly when
the two are equal.  Partial aggregation runs before the shuffle, so an id
with very many rows costs no more than any other.

Order lines are screened against the accepted tables: a line is kept when
its order was accepted and that order's buyer was accepted (other lines are
dropped, as the fact join drops them); a kept line is quarantined when its
product or seller is NULL or not among the accepted ones, or when its price
or freight is negative.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.text import is_missing_text, normalise_place
from marketstar.functions.time import parse_purchase_instant, utc_date
from marketstar.schema import MONEY, RAW_SCHEMAS
from marketstar.session import ScratchFolder
from marketstar.sources.raw import RawExtracts

RULES = "rules"
LINE_SEQUENCE = "__line_seq"

# What the accepted buyer, seller and product of a kept line add to it, each under "__" and its name.
LINE_ATTRIBUTES = ("customer_unique_id", "state", "seller_state", "category", "weight_g")

# Quarantine rule names per raw table.
TABLE_RULES = {
    "buyer_accounts": ("missing_person", "missing_place", "conflicting_id"),
    "order_headers": ("missing_customer", "bad_timestamp", "conflicting_id"),
    "product_catalog": ("negative_weight", "conflicting_id"),
    "seller_accounts": ("missing_place", "conflicting_id"),
    "order_lines": ("unknown_product", "unknown_seller", "negative_price", "negative_freight"),
}


def _rule_array(rules: dict[str, Column]) -> Column:
    """Names of the rules a row breaks; a NULL condition counts as passing."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    ).cast("array<string>")


@dataclass(frozen=True)
class ScreenedTable:
    """One raw table after screening.

    ``flagged`` holds every raw row with the loaded values derived and the
    row rules it breaks; ``groups`` holds one row per id of the rows that pass
    the row rules, with the least and greatest loaded tuple and the row count.
    """

    table: str
    id_column: str
    loaded_columns: tuple[str, ...]
    flagged: DataFrame
    groups: DataFrame
    extra_aggregates: dict = field(default_factory=dict)
    stored: DataFrame | None = None

    @property
    def clean(self) -> DataFrame:
        """Rows breaking no row rule."""
        return self.flagged.where(F.size(RULES) == 0)

    @property
    def accepted(self) -> DataFrame:
        """One row per accepted id with its loaded values."""
        if self.stored is not None:
            return self.stored
        return self.groups.where(F.col("__least").eqNullSafe(F.col("__greatest"))).select(
            self.id_column, *[F.col(f"__least.{c}").alias(c) for c in self.loaded_columns],
            *[c for c in self.groups.columns if not c.startswith("__") and c != self.id_column],
        )

    @property
    def conflicting(self) -> DataFrame:
        """Ids whose clean rows disagree, with ``rows`` = their clean row count."""
        return self.groups.where(~F.col("__least").eqNullSafe(F.col("__greatest"))).select(
            self.id_column, F.col("__rows").alias("rows")
        )

    def with_stored_accepted(self, path: str) -> ScreenedTable:
        """The same screening with the accepted rows stored at ``path``.

        Spark then knows their size, and joins a small table without shuffling the other side.
        """
        self.accepted.write.option("compression", "zstd").parquet(path)
        return replace(self, stored=self.flagged.sparkSession.read.schema(self.accepted.schema).parquet(path))

    def store_conflicting(self, path: str) -> DataFrame:
        """The conflicting ids, stored at ``path``.

        Spark then knows how few they are and can look them up without shuffling every row.
        """
        ids = self.conflicting.select(self.id_column)
        ids.write.parquet(path)
        return ids.sparkSession.read.schema(ids.schema).parquet(path)

    def quarantined(self, path: str | None = None, conflicting: DataFrame | None = None) -> DataFrame:
        """Rejected raw rows as ``table_name, rule, record`` (one row per rule broken).

        With ``path``, the conflicting ids are stored there first; ``conflicting``
        takes ids that :meth:`store_conflicting` has stored before.
        """
        if conflicting is None:
            conflicting = self.conflicting.select(self.id_column) if path is None else self.store_conflicting(path)
        raw_columns = [f.name for f in RAW_SCHEMAS[self.table].fields]
        record = F.to_json(F.struct(*raw_columns))
        by_row_rule = self.flagged.where(F.size(RULES) > 0).select(
            F.explode(RULES).alias("rule"), record.alias("record")
        )
        by_conflict = self.clean.join(conflicting, self.id_column, "left_semi").select(
            F.lit("conflicting_id").alias("rule"), record.alias("record")
        )
        return by_row_rule.unionByName(by_conflict).select(
            F.lit(self.table).alias("table_name"), "rule", "record"
        )

    def rule_counts(self) -> DataFrame:
        """``table_name, rule, n`` for every rule with at least one row."""
        by_row_rule = (
            self.flagged.where(F.size(RULES) > 0)
            .select(F.explode(RULES).alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        by_conflict = self.conflicting.agg(F.sum("rows").alias("n")).select(
            F.lit("conflicting_id").alias("rule"), "n"
        )
        return (
            by_row_rule.unionByName(by_conflict)
            .where(F.col("n") > 0)
            .select(F.lit(self.table).alias("table_name"), "rule", F.col("n").cast("long"))
        )


def screen_table(
    df: DataFrame,
    table: str,
    id_column: str,
    loaded: dict[str, Column],
    rules: dict[str, Column],
    extra_aggregates: dict[str, Column] | None = None,
) -> ScreenedTable:
    """Derive loaded values, flag row rules and group clean rows per id."""
    flagged = df.withColumns(loaded) if loaded else df
    flagged = flagged.withColumn(RULES, _rule_array(rules))
    groups = _group_clean_rows(flagged, id_column, tuple(loaded), extra_aggregates or {})
    return ScreenedTable(table, id_column, tuple(loaded), flagged, groups, extra_aggregates or {})


def _group_clean_rows(
    flagged: DataFrame, id_column: str, loaded: tuple[str, ...], extra_aggregates: dict[str, Column]
) -> DataFrame:
    loaded_tuple = F.struct(*[F.col(c) for c in loaded])
    aggregates = [
        F.min(loaded_tuple).alias("__least"),
        F.max(loaded_tuple).alias("__greatest"),
        F.count(F.lit(1)).alias("__rows"),
    ]
    aggregates += [expr.alias(name) for name, expr in extra_aggregates.items()]
    return flagged.where(F.size(RULES) == 0).groupBy(id_column).agg(*aggregates)


def screen_table_from_flagged(flagged: DataFrame, like: ScreenedTable) -> ScreenedTable:
    """Rebuild ``like``'s screening on top of an equivalent (for example cached) flagged frame."""
    groups = _group_clean_rows(flagged, like.id_column, like.loaded_columns, like.extra_aggregates)
    return replace(like, flagged=flagged, groups=groups)


def screen_buyers(buyers: DataFrame) -> ScreenedTable:
    """Buyers load (person, city, state); they need a person and a place."""
    loaded = {
        "customer_unique_id": F.col("customer_unique_id"),
        "city": normalise_place("customer_city"),
        "state": normalise_place("customer_state"),
    }
    rules = {
        "missing_person": F.col("customer_unique_id").isNull(),
        "missing_place": is_missing_text(normalise_place("customer_city"))
        | is_missing_text(normalise_place("customer_state")),
    }
    return screen_table(buyers, "buyer_accounts", "customer_id", loaded, rules)


def screen_orders(orders: DataFrame) -> ScreenedTable:
    """Orders load (customer, purchase date); they need both.

    The earliest purchase instant of an accepted order is kept as
    ``purchase_instant`` for lateness rules.
    """
    instant = parse_purchase_instant("order_purchase_timestamp")
    flagged_input = orders.withColumn("purchase_instant", instant)
    loaded = {"customer_id": F.col("customer_id"), "order_date": utc_date("purchase_instant")}
    rules = {
        "missing_customer": F.col("customer_id").isNull(),
        "bad_timestamp": F.col("purchase_instant").isNull(),
    }
    return screen_table(
        flagged_input,
        "order_headers",
        "order_id",
        loaded,
        rules,
        extra_aggregates={"purchase_instant": F.min("purchase_instant")},
    )


def screen_products(products: DataFrame) -> ScreenedTable:
    """Products load (category, weight) as given; a negative weight is rejected."""
    loaded = {
        "category": F.col("product_category_name"),
        "weight_g": F.col("product_weight_g"),
    }
    rules = {"negative_weight": F.col("product_weight_g") < 0}
    return screen_table(products, "product_catalog", "product_id", loaded, rules)


def screen_sellers(sellers: DataFrame) -> ScreenedTable:
    """Sellers load (city, state); they need a non-empty place."""
    loaded = {"city": normalise_place("seller_city"), "state": normalise_place("seller_state")}
    rules = {
        "missing_place": is_missing_text(normalise_place("seller_city"))
        | is_missing_text(normalise_place("seller_state"))
    }
    return screen_table(sellers, "seller_accounts", "seller_id", loaded, rules)


@dataclass(frozen=True)
class ScreenedLines:
    """Order lines whose order and buyer were accepted, with line rules flagged."""

    flagged: DataFrame

    @property
    def clean(self) -> DataFrame:
        return self.flagged.where(F.size(RULES) == 0)

    def quarantined(self) -> DataFrame:
        raw_columns = [f.name for f in RAW_SCHEMAS["order_lines"].fields]
        return self.flagged.where(F.size(RULES) > 0).select(
            F.lit("order_lines").alias("table_name"),
            F.explode(RULES).alias("rule"),
            F.to_json(F.struct(*raw_columns)).alias("record"),
        )

    def rule_counts(self) -> DataFrame:
        return (
            self.flagged.where(F.size(RULES) > 0)
            .select(F.explode(RULES).alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("order_lines").alias("table_name"), "rule", "n")
        )


def eligible_orders(orders: ScreenedTable, buyers: ScreenedTable) -> DataFrame:
    """Accepted orders whose buyer was accepted: ``order_id, customer_id, order_date, purchase_instant``.

    The buyer's person and state come along as line attributes.
    """
    known_buyers = buyers.accepted.select(
        "customer_id",
        F.col("customer_unique_id").alias("__customer_unique_id"),
        F.col("state").alias("__state"),
    )
    return orders.accepted.join(known_buyers, "customer_id").select(
        "order_id", "customer_id", "order_date", "purchase_instant", "__customer_unique_id", "__state"
    )


def screen_lines(
    lines: DataFrame,
    orders: ScreenedTable,
    buyers: ScreenedTable,
    products: ScreenedTable,
    sellers: ScreenedTable,
) -> ScreenedLines:
    """Keep lines of eligible orders and flag the line rules.

    Buyer acceptance is applied to the (smaller) order table first, so the
    line table is shuffled once for the order join.  The product and seller
    lookups come before it, while the lines are still narrow.  They are left
    joins that are broadcast when the accepted dimension is known to be small
    (see :meth:`ScreenedTable.with_stored_accepted`), and otherwise run as
    sort-merge joins with skewed partitions split.
    """
    # Scan position of each raw line: the last sort key of the fact numbering,
    # so that even a run of identical lines can be split across partitions.
    lines = lines.withColumn(LINE_SEQUENCE, F.monotonically_increasing_id())
    known_products = products.accepted.select(
        "product_id",
        F.lit(True).alias("__known_product"),
        F.col("category").alias("__category"),
        F.col("weight_g").alias("__weight_g"),
    )
    known_sellers = sellers.accepted.select(
        "seller_id", F.lit(True).alias("__known_seller"), F.col("state").alias("__seller_state")
    )
    kept = (
        lines.join(known_products, "product_id", "left")
        .join(known_sellers, "seller_id", "left")
        .join(eligible_orders(orders, buyers), "order_id", "inner")
    )
    rules = {
        "unknown_product": F.col("__known_product").isNull(),
        "unknown_seller": F.col("__known_seller").isNull(),
        "negative_price": F.col("price") < 0,
        "negative_freight": F.col("freight_value") < 0,
    }
    flagged = kept.withColumn(RULES, _rule_array(rules)).drop("__known_product", "__known_seller")
    return ScreenedLines(flagged)


@dataclass(frozen=True)
class Screening:
    """All five raw tables screened together."""

    buyers: ScreenedTable
    orders: ScreenedTable
    products: ScreenedTable
    sellers: ScreenedTable
    lines: ScreenedLines
    scratch: ScratchFolder | None = None

    def tables(self) -> list[ScreenedTable]:
        return [self.buyers, self.orders, self.products, self.sellers]

    def quarantined(self, lines: ScreenedLines | None = None, path: str | None = None) -> DataFrame:
        """Rejected rows of all tables; conflicting ids are stored under ``path``, if given."""
        out = (self.lines if lines is None else lines).quarantined()
        for table in self.tables():
            out = table.quarantined(path and f"{path}/{table.table}").unionByName(out)
        return out

    def rule_counts(self) -> DataFrame:
        out = self.lines.rule_counts()
        for table in self.tables():
            out = table.rule_counts().unionByName(out)
        return out.select("table_name", "rule", F.col("n").cast("long").alias("n"))

    def release(self) -> None:
        """Drop cached frames and stored lookups (see ``screen_raw(persist=True)``)."""
        if self.scratch is not None:
            self.scratch.remove()
        for table in self.tables():
            table.groups.unpersist()
            table.flagged.unpersist()

    def fact_rows(self, lines: ScreenedLines | None = None, *extra: Column) -> DataFrame:
        """Kept, unquarantined lines in fact shape (before keys and price changes), after ``extra`` columns."""
        lines = self.lines if lines is None else lines
        return lines.clean.select(
            *extra,
            "order_id",
            "customer_id",
            "seller_id",
            "product_id",
            "order_date",
            F.col("price").cast(MONEY).alias("price"),
            F.col("freight_value").cast(MONEY).alias("freight_value"),
        )


def screen_raw(raw: RawExtracts, persist: bool = False) -> Screening:
    """Screen the five raw extracts.

    With ``persist``, the per-id groups of the four keyed tables (read by the
    dimensions, the line screening and the quarantine) are kept in memory and
    on local disk while a load runs, and the accepted products and sellers are
    stored in a scratch folder; call :meth:`Screening.release` after.
    Order lines, by far the largest table, are never cached.
    Lost cached blocks are recomputed from lineage.
    """
    tables = [
        screen_buyers(raw.buyer_accounts),
        screen_orders(raw.order_headers),
        screen_products(raw.product_catalog),
        screen_sellers(raw.seller_accounts),
    ]
    scratch = None
    if persist:
        scratch = ScratchFolder(raw.order_lines.sparkSession)
        tables = [_persisted(t) for t in tables]
        tables[2:] = [t.with_stored_accepted(f"{scratch.path}/{t.table}") for t in tables[2:]]
    buyers, orders, products, sellers = tables
    lines = screen_lines(raw.order_lines, orders, buyers, products, sellers)
    return Screening(buyers, orders, products, sellers, lines, scratch)


def _persisted(table: ScreenedTable) -> ScreenedTable:
    """The same screening with flagged rows and groups cached (memory, then local disk)."""
    flagged = table.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    rebuilt = screen_table_from_flagged(flagged, table)
    return replace(rebuilt, groups=rebuilt.groups.persist(StorageLevel.MEMORY_AND_DISK))
