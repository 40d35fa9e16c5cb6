"""Product and category performance.

The category is the product dimension's text, compared exactly: case or
space variants are separate groups and a NULL category is a group of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.money import mean_half_up, round_cents
from marketstar.plans.analytics.enrich import (
    fact_totals,
    items,
    revenue,
    with_month,
    with_product,
)
from marketstar.plans.warehouse import Warehouse

LIGHT_BELOW_G = 500
HEAVY_ABOVE_G = 2000
EXTREME_FACTOR = 100


def weight_class(weight: Column | str, low: int = LIGHT_BELOW_G, high: int = HEAVY_ABOVE_G) -> Column:
    """``Light`` under ``low`` grams, ``Medium`` from ``low`` to ``high`` inclusive, else ``Heavy``.

    An unknown (NULL) weight falls through to ``Heavy``.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    return (
        F.when(w < low, F.lit("Light"))
        .when(w.between(low, high), F.lit("Medium"))
        .otherwise(F.lit("Heavy"))
    )


def product_weight_class(wh: Warehouse, low: int = LIGHT_BELOW_G, high: int = HEAVY_ABOVE_G) -> DataFrame:
    """``product_id, category, weight_class`` for every product, sold or not."""
    return wh.dim_products.select("product_id", "category", weight_class("weight_g", low, high).alias("weight_class"))


def _by_category(wh: Warehouse) -> DataFrame:
    return with_product(wh).groupBy("category").agg(revenue().alias("s"), items().alias("n"))


def revenue_by_category(wh: Warehouse) -> DataFrame:
    """``category, revenue``: revenue per category, rounded half up to cents."""
    return _by_category(wh).select("category", round_cents("s").alias("revenue"))


def top_category(wh: Warehouse) -> DataFrame:
    """``category``: the one category with the highest unrounded revenue.

    A tie goes to the smallest category, NULL counting as smallest; the
    answer may be NULL.  No row when there are no sales.
    """
    return (
        _by_category(wh)
        .orderBy(F.desc("s"), F.asc_nulls_first("category"))
        .limit(1)
        .select("category")
    )


def items_by_category(wh: Warehouse) -> DataFrame:
    """``category, items_sold``: items sold per category."""
    return _by_category(wh).select("category", F.col("n").alias("items_sold"))


def avg_price_by_category(wh: Warehouse) -> DataFrame:
    """``category, avg_price``: mean price of items sold (not of the catalogue), rounded."""
    return _by_category(wh).select("category", mean_half_up("s", "n").alias("avg_price"))


def premium_categories(wh: Warehouse) -> DataFrame:
    """``category, avg_price``: categories whose exact mean price beats the mean of all items.

    ``s_c / n_c > S / N`` is tested as ``s_c * N > S * n_c`` so that no
    rounded quotient decides a close call.
    """
    total, count = fact_totals(wh)
    grouped = _by_category(wh).withColumns({"__total": total, "__count": count})
    above = (F.col("s") * F.col("__count").cast("decimal(20,0)")) > (
        F.col("__total") * F.col("n").cast("decimal(20,0)")
    )
    return grouped.where(above).select("category", mean_half_up("s", "n").alias("avg_price"))


def category_revenue_rank(wh: Warehouse) -> DataFrame:
    """``category, revenue, category_rank``: rank by **rounded** revenue, highest first.

    Ties share a rank and leave gaps.  One row per category, so a single
    ordered window is small.
    """
    rounded = revenue_by_category(wh)
    return rounded.withColumn(
        "category_rank", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("long")
    )


def revenue_by_weight_class(wh: Warehouse) -> DataFrame:
    """``weight_class, items, revenue`` by the sold product's weight class."""
    return (
        with_product(wh)
        .groupBy(weight_class("weight_g").alias("weight_class"))
        .agg(items().alias("items"), revenue().alias("revenue"))
    )


def category_monthly_growth(wh: Warehouse) -> DataFrame:
    """``category, year, month, revenue, growth``: change of rounded revenue within a category.

    Growth compares with the same category's previous month that had sales,
    across year ends, and is NULL on its first month.  The window holds one
    row per month of one category.
    """
    monthly = (
        with_month(wh, with_product(wh))
        .groupBy("category", "year", "month")
        .agg(round_cents(F.sum("price")).alias("revenue"))
    )
    previous = F.lag("revenue").over(Window.partitionBy("category").orderBy("year", "month"))
    return monthly.withColumn("growth", (F.col("revenue") - previous).cast("decimal(38,2)"))


def category_pairs_in_orders(wh: Warehouse) -> DataFrame:
    """``category_a, category_b, orders``: orders containing both categories (a < b).

    Orders are first reduced to their set of distinct non-NULL categories and
    identical sets are counted together, so pairs are generated once per
    distinct basket (weighted by its order count), never once per order line.
    A basket holds at most one entry per category, which bounds its pairs by
    the size of the result.
    """
    per_order = (
        with_product(wh)
        .where(F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("basket"))
        .where(F.size("basket") >= 2)
    )
    baskets = per_order.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    pairs = F.flatten(
        F.transform(
            "basket",
            lambda a, i: F.transform(
                F.slice("basket", i + 2, F.size("basket")),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return (
        baskets.select(F.explode(pairs).alias("pair"), "orders")
        .groupBy("pair.category_a", "pair.category_b")
        .agg(F.sum("orders").cast("long").alias("orders"))
    )


def approx_price_quantiles_by_category(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """``category, p50, p90, p99``: approximate price percentiles per category.

    Greenwald-Khanna summaries merged across partitions; with the default
    accuracy the rank error is at most n / 10000.
    """
    quantiles = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        with_product(wh)
        .groupBy("category")
        .agg(quantiles.alias("q"))
        .select(
            "category",
            F.col("q")[0].cast("decimal(18,4)").alias("p50"),
            F.col("q")[1].cast("decimal(18,4)").alias("p90"),
            F.col("q")[2].cast("decimal(18,4)").alias("p99"),
        )
    )



def extreme_item_prices(wh: Warehouse, factor: int = EXTREME_FACTOR) -> DataFrame:
    """Items priced above ``factor`` times the median price of their category, with that ``usual_price``.

    The median is exact.  Prices are counted per category first, so the running
    total that finds the middle reads one row per distinct price, not per item.
    Products without a category form one.
    """
    sales = with_product(wh)
    in_category = Window.partitionBy("category")
    counted = sales.groupBy("category", "price").agg(items().alias("n"))
    placed = counted.withColumns({"upto": F.sum("n").over(in_category.orderBy("price")), "all": F.sum("n").over(in_category)})
    covers = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    middle = placed.where(covers(F.expr("(all + 1) div 2")) | covers(F.expr("all div 2 + 1")))
    usual = middle.groupBy(F.col("category").alias("__category")).agg(
        ((F.min("price") + F.max("price")) * F.lit(Decimal("0.5"))).cast("decimal(19,5)").alias("usual_price")
    )
    extreme = F.col("price") > F.col("usual_price") * F.lit(factor)
    return sales.join(usual, F.col("category").eqNullSafe(F.col("__category")) & extreme).select(
        "order_item_id", "order_id", "product_id", "category", "price", "usual_price"
    )
