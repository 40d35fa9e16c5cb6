"""Revenue over time: days, months and years of purchase.

Year and month come from the date dimension (fact ``order_date`` =
``date_id``).  Months without sales are absent and never filled, so
"previous month" always means the previous month that had sales.  The
per-month tables hold one row per month, so the ordered windows over them
are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.money import AMOUNT, mean_half_up, round_cents
from marketstar.functions.time import parse_purchase_instant
from marketstar.plans.analytics.enrich import fact_totals, items, revenue, with_buyer, with_month, with_product
from marketstar.plans.warehouse import Warehouse
from marketstar.schema import FACT_COLUMNS

SUMMARY_VIEW = "vw_sales_summary"


def _monthly(wh: Warehouse) -> DataFrame:
    """``year, month, s, n``: unrounded revenue and items per month (shared by the month queries)."""
    return with_month(wh).groupBy("year", "month").agg(revenue().alias("s"), items().alias("n"))


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """``year, month, revenue``: revenue per purchase month, rounded to cents."""
    return _monthly(wh).select("year", "month", round_cents("s").alias("revenue"))


def monthly_growth(wh: Warehouse) -> DataFrame:
    """``year, month, revenue, monthly_growth``: rounded revenue minus the previous month's.

    An amount, not a percentage; NULL on the earliest month; runs across
    year ends and skips months without sales.
    """
    by_month = Window.orderBy("year", "month")
    return monthly_revenue(wh).withColumn(
        "monthly_growth", (F.col("revenue") - F.lag("revenue").over(by_month)).cast("decimal(38,2)")
    )


def month_revenue_rank(wh: Warehouse) -> DataFrame:
    """``year, month, revenue, revenue_rank``: months ranked by **unrounded** revenue.

    Ranked before rounding, so months equal after rounding may rank apart.
    """
    ranked = _monthly(wh).withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("s"))).cast("long")
    )
    return ranked.select("year", "month", round_cents("s").alias("revenue"), "revenue_rank")


def yearly_revenue(wh: Warehouse) -> DataFrame:
    """``year, revenue``: item revenue per year rounded once (not a sum of rounded months)."""
    return with_month(wh).groupBy("year").agg(round_cents(F.sum("price")).alias("revenue"))


def monthly_avg_ticket(wh: Warehouse) -> DataFrame:
    """``year, month, avg_ticket``: mean item price per month, rounded."""
    return _monthly(wh).select("year", "month", mean_half_up("s", "n").alias("avg_ticket"))


def months_above_average(wh: Warehouse, baseline: str = "item") -> DataFrame:
    """``year, month, revenue``: months whose exact total beats a baseline; output rounded.

    ``baseline="item"`` (the default) compares each month's total revenue with
    the mean price of a single item over the whole fact, i.e.
    ``s_month * N > S``.  ``baseline="month"`` compares with the mean monthly
    total instead.
    """
    monthly = _monthly(wh)
    if baseline == "item":
        total, count = fact_totals(wh)
        above = F.col("s") * count.cast("decimal(20,0)") > total
    elif baseline == "month":
        mean_month = monthly.agg(F.sum("s").alias("t"), F.count(F.lit(1)).alias("m"))
        t, m = mean_month.select("t").scalar(), mean_month.select("m").scalar()
        above = F.col("s") * m.cast("decimal(20,0)") > t
    else:
        raise ValueError(f"baseline must be 'item' or 'month', not {baseline!r}")
    return monthly.where(above).select("year", "month", round_cents("s").alias("revenue"))


def cumulative_monthly_revenue(wh: Warehouse) -> DataFrame:
    """``year, month, revenue, cumulative_revenue``: running total over months, unrounded."""
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _monthly(wh).select(
        "year",
        "month",
        F.col("s").alias("revenue"),
        F.sum("s").over(running).cast(AMOUNT).alias("cumulative_revenue"),
    )


def daily_revenue(wh: Warehouse) -> DataFrame:
    """``order_date, items, revenue`` per purchase day; days without sales are absent."""
    return wh.fact.groupBy("order_date").agg(items().alias("items"), revenue().alias("revenue"))


def sales_summary(wh: Warehouse) -> DataFrame:
    """``year, month, category, total_items, total_revenue`` (unrounded) per month and category."""
    return (
        with_month(wh, with_product(wh))
        .groupBy("year", "month", "category")
        .agg(items().alias("total_items"), revenue().alias("total_revenue"))
    )


def publish_sales_summary_view(wh: Warehouse, name: str = SUMMARY_VIEW) -> DataFrame:
    """Register :func:`sales_summary` as the temporary view ``name`` and return the view."""
    sales_summary(wh).createOrReplaceTempView(name)
    return wh.fact.sparkSession.table(name)


def sales_summary_by_revenue(wh: Warehouse, name: str = SUMMARY_VIEW) -> DataFrame:
    """All rows of the sales summary view, highest revenue first.

    Ties by year, month, then category ascending with NULL first.
    """
    view = publish_sales_summary_view(wh, name)
    return view.orderBy(
        F.desc("total_revenue"), F.asc("year"), F.asc("month"), F.asc_nulls_first("category")
    )


def latest_order_status(orders: DataFrame) -> DataFrame:
    """``order_id, order_status`` of each order's latest usable header (ties to the smallest text)."""
    usable = orders.where(F.col("customer_id").isNotNull() & parse_purchase_instant("order_purchase_timestamp").isNotNull())
    latest = F.min(F.struct(-F.unix_micros("loaded_at"), "order_status"))
    return usable.groupBy("order_id").agg(latest["order_status"].alias("order_status"))


def revenue_by_order_status(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """``year, month, order_status, orders, items, revenue``: a load counts cancelled orders as sales too."""
    per_order = with_month(wh).groupBy("order_id", "year", "month").agg(items().alias("n"), revenue().alias("s"))
    return per_order.join(latest_order_status(orders), "order_id").groupBy("year", "month", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("items"), F.sum("s").cast("decimal(38,4)").alias("revenue")
    )


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items and revenue per purchase month in two facts, with the rows ``added`` and ``removed``.

    Rows are compared on all columns but the key, which a new load may number
    anew; repeats count.
    """
    columns = [c for c in FACT_COLUMNS if c != "order_item_id"]
    both = before.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    rows = both.groupBy(*columns).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    total = lambda n: F.coalesce(F.sum(F.col("price") * F.col(n).cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,4)")
    return rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("b").alias("items_before"),
        F.sum("a").alias("items_after"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("removed"),
        total("b").alias("revenue_before"),
        total("a").alias("revenue_after"),
    )


def sales_cube(wh: Warehouse) -> DataFrame:
    """Sales by month, year or in all, by buyer state or in all, by product category or in all.

    ``year, month, state, by_category, category, items, orders, persons, revenue``;
    a column is NULL in totals over it, and ``by_category`` tells such totals from
    products without a category.

    Sales are first totalled per order and category.  An order counts once in its
    categories' total, through its first category.  One aggregation per level and
    person then gives every sum, and its rows are the distinct persons, so that no
    level sees single sales or needs a distinct count of its own.

    Each sale counts in twelve levels, so a task needs many times the memory of what
    it reads.  The number of partitions is therefore given: Spark would otherwise
    join them into few large ones.
    """
    partitions = int(wh.fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sales = with_month(wh, with_product(wh, with_buyer(wh))).repartition(partitions, "order_id")
    keys = ["year", "month", "state", "category", "customer_unique_id"]
    per_order = sales.groupBy("order_id", *keys).agg(items().alias("items"), revenue().alias("revenue"))
    order = Window.partitionBy("order_id").orderBy("category")
    first = per_order.withColumn("first", (F.row_number().over(order) == 1).cast("long"))
    levels = [
        [*period, *state, *category, "customer_unique_id"]
        for period in (["year", "month"], ["year"], [])
        for state in (["state"], [])
        for category in (["category"], [])
    ]
    per_person = first.groupingSets(levels, *keys).agg(
        (F.grouping("category") == 0).alias("by_category"),
        F.grouping_id().alias("level"),
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("in_category"),
        F.sum("first").alias("in_all"),
        F.sum("revenue").alias("revenue"),
    )
    orders = F.when(F.col("by_category"), F.col("in_category")).otherwise(F.col("in_all"))
    cube = per_person.groupBy("level", "year", "month", "state", "by_category", "category").agg(
        F.sum("items").alias("items"),
        F.sum(orders).alias("orders"),
        F.count(F.lit(1)).alias("persons"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    return cube.drop("level")
