"""What became of each raw order line: published, or left out for one stated reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketstar.functions.money import MONEY, uplift_low_price
from marketstar.operators.screening import (
    ScreenedTable,
    screen_buyers,
    screen_orders,
    screen_products,
    screen_sellers,
)
from marketstar.sources.raw import RawExtracts

PUBLISHED = "published"


def _judged(table: ScreenedTable, flag: str, *columns: str) -> DataFrame:
    """Every id of a raw table; ``flag`` tells whether it was accepted."""
    accepted = table.accepted.select(table.id_column, *columns, F.lit(True).alias("__accepted"))
    return table.flagged.select(table.id_column).distinct().join(accepted, table.id_column, "left").select(
        table.id_column, *columns, F.col("__accepted").isNotNull().alias(flag)
    )


def line_outcomes(raw: RawExtracts) -> DataFrame:
    """Every raw order line with ``outcome``, the first of the load's rules that decides it."""
    orders = _judged(screen_orders(raw.order_headers), "__order", "customer_id")
    buyers = _judged(screen_buyers(raw.buyer_accounts), "__buyer")
    by_order = orders.join(buyers, "customer_id", "left").select(
        "order_id",
        F.when(~F.col("__order"), "order_rejected")
        .when(F.col("__buyer").isNull(), "buyer_missing")
        .when(~F.col("__buyer"), "buyer_rejected")
        .otherwise("")
        .alias("__by_order"),
    )
    products = screen_products(raw.product_catalog).accepted.select("product_id", F.lit(True).alias("__product"))
    sellers = screen_sellers(raw.seller_accounts).accepted.select("seller_id", F.lit(True).alias("__seller"))
    joined = (
        raw.order_lines.join(by_order, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    outcome = (
        F.when(F.col("__by_order").isNull(), "order_missing")
        .when(F.col("__by_order") != "", F.col("__by_order"))
        .when(F.col("__product").isNull(), "unknown_product")
        .when(F.col("__seller").isNull(), "unknown_seller")
        .when(F.col("price") < 0, "negative_price")
        .when(F.col("freight_value") < 0, "negative_freight")
        .when(F.col("price").isNull(), "null_price")
        .otherwise(PUBLISHED)
    )
    return joined.select(*raw.order_lines.columns, outcome.alias("outcome"))


def account_for_lines(raw: RawExtracts, left_out_path: str) -> DataFrame:
    """``outcome, n, raw_price, fact_price``, after storing every line left out at ``left_out_path``.

    The published lines are counted in the pass that stores the others.
    """
    published = F.col("outcome") == PUBLISHED
    totals = Observation()
    lines = line_outcomes(raw).observe(
        totals,
        F.count_if(published).alias("n"),
        F.sum(F.when(published, F.col("price"))).cast("decimal(38,2)").alias("raw_price"),
        F.sum(F.when(published, uplift_low_price(F.col("price").cast(MONEY)))).cast("decimal(38,4)").alias("fact_price"),
    )
    lines.where(~published).write.parquet(left_out_path)
    spark = lines.sparkSession
    left_out = spark.read.schema(lines.schema).parquet(left_out_path).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").cast("decimal(38,2)").alias("raw_price"),
        F.lit(None).cast("decimal(38,4)").alias("fact_price"),
    )
    kept = totals.get
    row = (PUBLISHED, kept["n"], kept["raw_price"], kept["fact_price"])
    return left_out.unionByName(spark.createDataFrame([row] if kept["n"] else [], left_out.schema))
