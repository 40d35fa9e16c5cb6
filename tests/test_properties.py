"""Properties that tie the analyses together on a sample extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketstar import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_revenue_splits_add_up_to_the_fact_total(spark, folder):
    wh = jobs.warehouse(spark, folder)
    total = _total(wh.fact, "price")
    assert _total(jobs.revenue_by_state(spark, folder), "revenue") == total
    assert _total(jobs.publish_sales_summary_view(spark, folder), "total_revenue") == total
    assert _total(jobs.customer_segments(spark, folder), "total_spent") == total
    assert _total(jobs.cumulative_monthly_revenue(spark, folder), "revenue") == total
    assert _total(jobs.daily_revenue(spark, folder), "revenue") == total
    assert _total(jobs.cross_state_sales(spark, folder), "revenue") == total
    assert _total(jobs.items_by_state(spark, folder), "total_items") == wh.fact.count()


def test_buyers_with_and_without_purchases_partition_the_customers(spark, folder):
    customers = {r.customer_id for r in jobs.build_dim_customers(spark, folder).collect()}
    buying = {r.customer_id for r in jobs.customer_spend(spark, folder).collect()}
    idle = {r.customer_id for r in jobs.customers_without_purchases(spark, folder).collect()}
    assert buying | idle == customers and not buying & idle


def test_monthly_growth_telescopes(spark, folder):
    rows = jobs.monthly_growth(spark, folder).orderBy("year", "month").collect()
    assert rows[0].monthly_growth is None
    assert sum(r.monthly_growth for r in rows[1:]) == rows[-1].revenue - rows[0].revenue


def test_results_do_not_depend_on_the_shuffle_partition_count(spark, folder):
    before = sorted(map(tuple, jobs.customer_rank_in_state(spark, folder).collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.customer_rank_in_state(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
