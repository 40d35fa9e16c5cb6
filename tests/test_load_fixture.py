"""The star load on hand-built extracts, checked against hand-computed tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketstar import jobs
from marketstar.plans.warehouse import open_published
from marketstar.schema import RAW_SCHEMAS
from tests.raw_fixture import LINES, write_raw


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_place_dimension_keys_buyer_places_first_then_seller_places(spark, raw_dir):
    wh = jobs.warehouse(spark, raw_dir)
    assert rows(wh.dim_geography) == [
        (1, "Água", "mg"),
        (2, "água", "mg"),
        (3, "\tbeta", "rj"),
        (4, "alpha", "rj"),
        (5, "beta", "rj"),
        (6, "alpha", "sp"),
        (7, "depot", "sp"),
    ]
    assert rows(jobs.build_dim_geography(spark, raw_dir)) == rows(wh.dim_geography.where("geography_id <= 6"))


def test_customer_seller_product_and_date_dimensions(spark, raw_dir):
    wh = jobs.warehouse(spark, raw_dir)
    assert rows(wh.dim_customers) == [
        ("c1", "u1", 6),
        ("c2", "u1", 6),
        ("c3", "u2", 4),
        ("c4", "u3", 1),
        ("c5", "u4", 2),
        ("c6", "u5", 5),
        ("c7", "u6", 3),
    ]
    assert rows(wh.dim_sellers) == [("s1", 7), ("s2", 7), ("s4", 6)]
    assert sorted(wh.dim_products.collect(), key=lambda r: r.product_id) == [
        ("p1", "toys", 499),
        ("p2", "toys", 500),
        ("p3", "books", 2000),
        ("p4", "garden", 2001),
        ("p5", None, None),
        ("p6", "Toys ", 10),
    ]
    dates = [r.date_id for r in wh.dim_dates.orderBy("date_id").collect()]
    assert dates == [
        dt.date(2017, 11, 5),
        dt.date(2017, 12, 31),
        dt.date(2018, 1, 31),
        dt.date(2018, 2, 1),
        dt.date(2018, 3, 10),
        dt.date(2018, 4, 2),
        dt.date(2018, 5, 1),
        dt.date(2018, 6, 1),
        dt.date(2018, 7, 1),
    ]
    first = wh.dim_dates.orderBy("date_id").first()
    assert (first.day, first.month, first.year) == (5, 11, 2017)


EXPECTED_FACT = [
    (1, "o1", "c1", "s1", "p1", dt.date(2017, 11, 5), D("50.0000"), D("5.0000")),
    (2, "o1", "c1", "s1", "p1", dt.date(2017, 11, 5), D("50.0000"), D("5.0000")),
    (3, "o2", "c2", "s4", "p2", dt.date(2017, 12, 31), D("100.0000"), D("0.0000")),
    (4, "o2", "c2", "s4", "p2", dt.date(2017, 12, 31), D("100.0000"), D("0.0000")),
    (5, "o3", "c3", "s2", "p3", dt.date(2018, 1, 31), D("500.0000"), D("10.0000")),
    (6, "o11", "c3", "s1", "p6", dt.date(2018, 2, 1), D("20.4000"), D("2.0000")),
    (7, "o4", "c4", "s2", "p4", dt.date(2018, 2, 1), D("500.0000"), D("10.0000")),
    (8, "o4", "c4", "s2", "p5", dt.date(2018, 2, 1), D("0.2550"), None),
    (9, "o5", "c5", "s1", "p5", dt.date(2018, 3, 10), D("50.9898"), D("1.0000")),
]


def test_published_fact_keys_uplift_and_purge(spark, raw_dir):
    fact = jobs.load_star_warehouse(spark, raw_dir)
    assert sorted(tuple(r) for r in fact.collect()) == EXPECTED_FACT


def test_fact_stages_before_price_changes(spark, raw_dir):
    keyed = rows(jobs.assign_fact_item_keys(spark, raw_dir))
    assert [r[0] for r in keyed] == list(range(1, 11))
    assert keyed[9][1] == "o6" and keyed[9][6] is None
    adjusted = dict(rows(jobs.adjust_low_prices(spark, raw_dir)))
    assert adjusted[9] == D("50.9898") and adjusted[1] == D("50.0000") and adjusted[10] is None
    assert sorted(rows(jobs.delete_null_prices(spark, raw_dir))) == [(r[0], r[6]) for r in EXPECTED_FACT]
    assert len(rows(jobs.build_fact_order_items(spark, raw_dir))) == 10


def test_quarantine_rule_counts(spark, raw_dir):
    counts = {(t, r): n for t, r, n in jobs.validate_raw_extracts(spark, raw_dir).collect()}
    assert counts == {
        ("buyer_accounts", "missing_person"): 1,
        ("buyer_accounts", "missing_place"): 1,
        ("buyer_accounts", "conflicting_id"): 2,
        ("order_headers", "bad_timestamp"): 2,
        ("order_headers", "missing_customer"): 1,
        ("order_headers", "conflicting_id"): 2,
        ("product_catalog", "negative_weight"): 1,
        ("product_catalog", "conflicting_id"): 2,
        ("seller_accounts", "missing_place"): 1,
        ("order_lines", "unknown_product"): 3,
        ("order_lines", "unknown_seller"): 2,
        ("order_lines", "negative_price"): 1,
        ("order_lines", "negative_freight"): 1,
    }


def test_quarantined_rows_are_stored_with_table_and_rule(spark, raw_dir):
    from marketstar.plans.warehouse import read_quarantine

    wh = jobs.warehouse(spark, raw_dir)
    stored = read_quarantine(spark, wh)
    per_rule = {(r.table_name, r.rule): r["count"] for r in stored.groupBy("table_name", "rule").count().collect()}
    assert per_rule[("order_lines", "unknown_product")] == 3
    assert per_rule[("buyer_accounts", "conflicting_id")] == 2
    record = stored.where("rule = 'missing_person'").first().record
    assert '"customer_id":"c8"' in record


def test_state_and_month_analyses(spark, raw_dir):
    assert rows(jobs.revenue_by_state(spark, raw_dir)) == [
        ("mg", D("551.2448")),
        ("rj", D("520.4000")),
        ("sp", D("300.0000")),
    ]
    assert rows(jobs.avg_ticket_by_state(spark, raw_dir)) == [
        ("mg", D("183.75")),
        ("rj", D("260.20")),
        ("sp", D("75.00")),
    ]
    top = [tuple(r) for r in jobs.top_states_by_revenue(spark, raw_dir).collect()]
    assert top == [("mg", D("551.2448")), ("rj", D("520.4000")), ("sp", D("300.0000"))]
    assert rows(jobs.revenue_share_by_state(spark, raw_dir)) == [
        ("mg", D("40.19")),
        ("rj", D("37.94")),
        ("sp", D("21.87")),
    ]
    assert rows(jobs.monthly_growth(spark, raw_dir)) == [
        (2017, 11, D("100.00"), None),
        (2017, 12, D("200.00"), D("100.00")),
        (2018, 1, D("500.00"), D("300.00")),
        (2018, 2, D("520.66"), D("20.66")),
        (2018, 3, D("50.99"), D("-469.67")),
    ]
    # The mean item price is 1371.6448 / 9 = 152.41, so November 2017 is below it.
    assert rows(jobs.months_above_average(spark, raw_dir)) == [
        (2017, 12, D("200.00")),
        (2018, 1, D("500.00")),
        (2018, 2, D("520.66")),
    ]


def test_customer_and_product_analyses(spark, raw_dir):
    assert rows(jobs.customers_without_purchases(spark, raw_dir)) == [("c6",), ("c7",)]
    assert rows(jobs.customer_rank_in_state(spark, raw_dir)) == [
        ("mg", "c4", D("500.26"), 1),
        ("mg", "c5", D("50.99"), 2),
        ("rj", "c3", D("520.40"), 1),
        ("sp", "c1", D("100.00"), 2),
        ("sp", "c2", D("200.00"), 1),
    ]
    assert rows(jobs.product_weight_class(spark, raw_dir)) == [
        ("p1", "toys", "Light"),
        ("p2", "toys", "Medium"),
        ("p3", "books", "Medium"),
        ("p4", "garden", "Heavy"),
        ("p5", None, "Heavy"),
        ("p6", "Toys ", "Light"),
    ]
    assert [tuple(r) for r in jobs.top_category(spark, raw_dir).collect()] == [("books",)]
    # No order holds two non-NULL categories here.
    assert rows(jobs.category_pairs_in_orders(spark, raw_dir)) == []
    segments = dict((r.customer_id, r.customer_segment) for r in jobs.customer_segments(spark, raw_dir).collect())
    assert segments == {
        "c1": "Medium Value",
        "c2": "Medium Value",
        "c3": "High Value",
        "c4": "High Value",
        "c5": "Low Value",
    }


def test_sales_summary_order_and_view(spark, raw_dir):
    ordered = [tuple(r) for r in jobs.sales_summary_by_revenue(spark, raw_dir).collect()]
    assert ordered[0] == (2018, 1, "books", 1, D("500.0000"))
    assert ordered[1] == (2018, 2, "garden", 1, D("500.0000"))
    assert ordered[-1] == (2018, 2, None, 1, D("0.2550"))
    assert spark.table("vw_sales_summary").count() == len(ordered)


def test_zero_prices_give_null_shares_and_ratios(spark, tmp_path):
    zero_lines = [(o, i, p, s, D("0.00"), f, t) for (o, i, p, s, _, f, t) in LINES]
    raw = write_raw(spark, str(tmp_path), {"order_lines": zero_lines})
    shares = rows(jobs.revenue_share_by_state(spark, raw))
    assert shares and all(r[1] is None for r in shares)
    ratios = rows(jobs.freight_ratio_by_state(spark, raw))
    assert ratios and all(r[1] == 0 and r[3] is None for r in ratios)


def test_no_lines_leaves_only_catalogue_and_customers(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path), {"order_lines": []})
    assert jobs.load_star_warehouse(spark, raw).count() == 0
    assert len(rows(jobs.product_weight_class(spark, raw))) == 6
    assert len(rows(jobs.customers_without_purchases(spark, raw))) == 7
    assert rows(jobs.revenue_by_state(spark, raw)) == []
    assert rows(jobs.top_category(spark, raw)) == []


STATE_OF = {"c1": "sp", "c2": "sp", "c3": "rj", "c4": "mg", "c5": "mg"}
CATEGORY_OF = {"p1": "toys", "p2": "toys", "p3": "books", "p4": "garden", "p5": None, "p6": "Toys "}


def _sums(key):
    """Items and revenue of the expected fact rows by a key of (buyer, product, date)."""
    out = {}
    for _, _, buyer, _, product, day, price, _ in EXPECTED_FACT:
        items, revenue = out.get(key(buyer, product, day), (0, D(0)))
        out[key(buyer, product, day)] = (items + 1, revenue + price)
    return out


def test_grouped_analyses_follow_from_the_expected_fact(spark, raw_dir):
    by_state = _sums(lambda buyer, product, day: STATE_OF[buyer])
    assert dict(rows(jobs.items_by_state(spark, raw_dir))) == {k: n for k, (n, _) in by_state.items()}
    ranked = sorted(by_state.items(), key=lambda x: -x[1][1])
    assert [tuple(r)[:2] for r in jobs.top_states_by_revenue(spark, raw_dir).collect()] == [(k, v) for k, (_, v) in ranked]
    by_category = _sums(lambda buyer, product, day: CATEGORY_OF[product])
    cents = lambda value: value.quantize(D("0.01"), "ROUND_HALF_UP")
    assert dict(map(tuple, jobs.items_by_category(spark, raw_dir).collect())) == {k: n for k, (n, _) in by_category.items()}
    assert dict(map(tuple, jobs.revenue_by_category(spark, raw_dir).collect())) == {
        k: cents(v) for k, (_, v) in by_category.items()
    }
    by_year = _sums(lambda buyer, product, day: day.year)
    assert dict(rows(jobs.yearly_revenue(spark, raw_dir))) == {k: cents(v) for k, (_, v) in by_year.items()}


def test_sales_summary_follows_from_the_expected_fact(spark, raw_dir):
    expected = _sums(lambda buyer, product, day: (day.year, day.month, CATEGORY_OF[product]))
    expected = {(*key, items, revenue) for key, (items, revenue) in expected.items()}
    for job in (jobs.publish_sales_summary_view, jobs.sales_summary_by_revenue):
        got = [(r.year, r.month, r[2], r[3], r[4]) for r in job(spark, raw_dir).collect()]
        assert set(got) == expected and len(got) == len(expected)
    assert [r[4] for r in got] == sorted((r[4] for r in got), reverse=True)


def _clean_raw(spark, folder, with_lines=True):
    """Extracts that break no rule; the single sale is left out on request."""
    at = dt.datetime(2023, 1, 1)
    tables = {
        "buyer_accounts": [("c1", "u1", "Alpha", "SP", at)],
        "order_headers": [("o1", "c1", "delivered", "2023-01-01 10:00:00", at)],
        "order_lines": [("o1", 1, "p1", "s1", D("80.00"), D("1.00"), at)] if with_lines else [],
        "product_catalog": [("p1", "toys", 10)],
        "seller_accounts": [("s1", "Alpha", "SP")],
    }
    for name, values in tables.items():
        spark.createDataFrame(values, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_analyses_read_what_a_strict_refresh_published(spark, tmp_path):
    folder = _clean_raw(spark, str(tmp_path))
    assert [tuple(r) for r in jobs.refresh_warehouse_atomic(spark, folder).collect()] == [(True, 0, 1)]
    root = jobs.output_root(spark, "warehouse", folder)
    published = open_published(spark, root)
    assert jobs.warehouse(spark, folder).location == published.location
    assert jobs.quarantine_report(spark, folder).count() == 0


def test_models_return_no_rows_without_sales(spark, tmp_path):
    folder = _clean_raw(spark, str(tmp_path), with_lines=False)
    assert jobs.customer_value_clusters(spark, folder).count() == 0
    assert jobs.monthly_revenue_forecast(spark, folder).count() == 0
