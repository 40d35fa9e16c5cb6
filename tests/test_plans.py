"""Physical plans: JVM-only expressions, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from marketstar import jobs

ANALYSES = [
    "revenue_by_state",
    "avg_ticket_by_state",
    "revenue_share_by_state",
    "premium_categories",
    "months_above_average",
    "monthly_growth",
    "customer_rank_in_state",
    "spend_by_person",
    "category_pairs_in_orders",
    "cross_state_sales",
    "approx_price_quantiles_by_category",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plans_stay_in_the_jvm_without_cartesian_products(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.revenue_by_state(spark, str(data_root / "sf0.001"))
    df.collect()
    plan = _plan(df)
    fact_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "price" in line]
    assert fact_scans, plan
    # The adaptive plan prints both its initial and its final form.
    for scan in fact_scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "price" in schema
        for unused in ("order_id", "seller_id", "product_id", "freight_value"):
            assert unused not in schema, schema


def test_state_analyses_read_the_wide_sales_table_without_joins(spark, data_root):
    df = jobs.revenue_by_state(spark, str(data_root / "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "Join" not in plan.split("== Initial Plan ==")[0]
    assert "ReadSchema: struct<price:decimal(18,4),state:string>" in plan
