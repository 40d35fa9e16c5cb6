"""Stored tables: atomic publishing, keyed merges, appends, reloads and date-range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.operators.merge import buyer_records, insert_new, upsert_latest
from marketstar.operators.screening import screen_buyers
from marketstar.plans import refresh
from marketstar.plans import warehouse as wh_plan
from marketstar.schema import RAW_SCHEMAS
from marketstar.sources.raw import read_raw, read_raw_extracts
from marketstar.sources.versions import commit_table, new_version_id, read_current
from tests import raw_fixture as fx


def _clean_fixture_tables():
    """The fixture without any row that breaks a quarantine rule."""
    return {
        "buyer_accounts": [r for r in fx.BUYERS if r[0] not in ("c8", "c9", "c10")],
        "order_headers": [r for r in fx.ORDERS if r[0] not in ("o8", "o9", "o12", "o13")],
        "product_catalog": [r for r in fx.PRODUCTS if r[0] not in ("p7", "p8")],
        "seller_accounts": [r for r in fx.SELLERS if r[0] != "s3"],
        "order_lines": [r for r in fx.LINES if not (r[0] == "o1" and r[1] >= 3)],
    }


def test_strict_refresh_publishes_clean_extracts_and_keeps_them_on_failure(spark, tmp_path):
    clean = fx.write_raw(spark, str(tmp_path / "clean"), _clean_fixture_tables())
    dirty = fx.write_raw(spark, str(tmp_path / "dirty"))
    root = str(tmp_path / "warehouse")

    first = refresh.refresh_warehouse_atomic(spark, clean, root)
    assert first.published and first.violations == 0 and first.fact_rows == 9
    published = wh_plan.open_published(spark, root)
    before = sorted(tuple(r) for r in published.fact.collect())

    second = refresh.refresh_warehouse_atomic(spark, dirty, root)
    assert not second.published and second.violations == 20 and second.fact_rows == 0
    still = wh_plan.open_published(spark, root)
    assert still.location == published.location
    assert sorted(tuple(r) for r in still.fact.collect()) == before


def test_a_run_stopped_before_its_marker_is_never_visible(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    root = str(tmp_path / "warehouse")
    published = wh_plan.load_star_warehouse(spark, raw, root)
    plan = wh_plan.build_from_raw(read_raw_extracts(spark, raw))
    stopped = f"{root}/versions/{new_version_id()}"
    wh_plan.write_run(plan, stopped)  # tables written, marker never written
    assert wh_plan.open_published(spark, root).location == published.location


def test_wide_sales_come_from_the_stored_lines_and_equal_the_joined_star(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    plan = wh_plan.build_from_raw(read_raw_extracts(spark, raw))
    lines = plan.sales().inputFiles()
    assert lines and all(plan.scratch.path in name for name in lines)  # no dimension is read and joined again
    plan.release()

    wh = wh_plan.load_star_warehouse(spark, raw, str(tmp_path / "warehouse"))
    places = wh.dim_geography.select("geography_id", "state")
    sellers = wh.dim_sellers.join(places, "geography_id").select("seller_id", F.col("state").alias("seller_state"))
    joined = (
        wh.fact.join(wh.dim_customers, "customer_id")
        .join(places, "geography_id")
        .join(sellers, "seller_id")
        .join(wh.dim_products, "product_id")
        .join(wh.dim_dates.withColumnRenamed("date_id", "order_date"), "order_date")
        .select(*wh.sales.columns)
    )
    assert sorted(map(repr, wh.sales.collect())) == sorted(map(repr, joined.collect()))


def test_conflicting_ids_are_stored_before_they_are_looked_up(spark, tmp_path):
    buyers = screen_buyers(spark.createDataFrame(fx.BUYERS, RAW_SCHEMAS["buyer_accounts"]))
    path = str(tmp_path / "conflicts")
    rejected = buyers.quarantined(path)
    assert rejected.inputFiles() and all(path in name for name in rejected.inputFiles())
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, buyers.quarantined().collect()))


def test_rerun_of_the_load_yields_the_same_tables(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    root = str(tmp_path / "warehouse")
    a = wh_plan.load_star_warehouse(spark, raw, root)
    b = wh_plan.load_star_warehouse(spark, raw, root)
    assert a.location != b.location
    for name, df in a.tables():
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, b.table(name).collect())), name


# Made-up buyer records for the merge tests.
T = [dt.datetime(2020, 1, d) for d in range(1, 6)]
MERGE_ROWS = [
    ("k1", "u1", "Rio", "RJ", T[0]),
    ("k1", "u1", "Niteroi", "RJ", T[2]),  # later: upsert takes it, insert keeps the first
    ("k2", "u2", "b", "SP", T[1]),
    ("k2", "u2", "a", "SP", T[1]),  # same instant: smallest values win either way
    ("k3", None, "c", "SP", T[0]),  # no person: ignored
    ("k3", "u3", "c", "SP", T[3]),
    ("k4", "u4", "  ", "SP", T[4]),  # blank place: ignored
]


def _records(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMAS["buyer_accounts"])
    return buyer_records(df)


def _as_dict(df):
    return {r.customer_id: (r.customer_unique_id, r.city, r.state, r.loaded_at) for r in df.collect()}


def test_upsert_latest_wins_and_is_idempotent_and_batch_order_free(spark, tmp_path):
    records = _records(spark, MERGE_ROWS)
    root_all = str(tmp_path / "all")
    empty = read_current(spark, root_all, "customer_id string, customer_unique_id string, city string, state string, loaded_at timestamp")
    commit_table(upsert_latest(empty, records), root_all)
    once = _as_dict(read_current(spark, root_all))
    commit_table(upsert_latest(read_current(spark, root_all), records), root_all)
    assert _as_dict(read_current(spark, root_all)) == once
    assert once == {
        "k1": ("u1", "niteroi", "rj", T[2]),
        "k2": ("u2", "a", "sp", T[1]),
        "k3": ("u3", "c", "sp", T[3]),
    }
    root_split = str(tmp_path / "split")
    current = empty
    for lo, hi in [(T[0], T[1]), (T[1], T[4] + dt.timedelta(days=1))]:
        batch = records.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi))
        commit_table(upsert_latest(current, batch), root_split)
        current = read_current(spark, root_split)
    assert _as_dict(current) == once


def test_insert_or_ignore_keeps_first_version(spark, tmp_path):
    records = _records(spark, MERGE_ROWS)
    target = spark.createDataFrame([("k1", "u9", "old", "rj", T[0])], "customer_id string, customer_unique_id string, city string, state string, loaded_at timestamp")
    added = _as_dict(insert_new(target, records))
    assert added == {"k2": ("u2", "a", "sp", T[1]), "k3": ("u3", "c", "sp", T[3])}


def test_merge_jobs_match_their_rules_on_the_fixture(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    latest = _as_dict(jobs.upsert_latest_buyers(spark, raw))
    first = _as_dict(jobs.insert_or_ignore_buyers(spark, raw))
    assert latest["c10"][2] == "sp" and first["c10"][2] == "rj"
    assert "c8" not in latest and "c9" not in latest
    assert len(latest) == len(first) == 8


def test_append_by_name_into_reordered_table(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    got = sorted(map(tuple, jobs.append_catalog_rows(spark, raw).collect()), key=repr)
    expected = sorted(map(tuple, read_raw(spark, raw, "product_catalog").collect()), key=repr)
    assert got == expected and len(got) == 10


def test_reload_does_not_accumulate_rows(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    first = jobs.reload_dim_products(spark, raw).count()
    again = jobs.reload_dim_products(spark, raw, runs=3).count()
    assert first == again == 6


def test_staging_copies_every_row(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    counts = {r.table_name: r.n for r in jobs.stage_raw_extracts(spark, raw).collect()}
    assert counts == {name: len(rows) for name, rows in fx.TABLES.items()}


def test_missing_or_unreadable_columns_fail(spark, tmp_path):
    from marketstar.sources.raw import RawSchemaError, conform

    good = spark.createDataFrame([("s1", "x", "y", 1)], "seller_id string, seller_city string, seller_state string, extra int")
    assert conform(good, RAW_SCHEMAS["seller_accounts"], "seller_accounts").columns == ["seller_id", "seller_city", "seller_state"]
    missing = good.drop("seller_state")
    bad_type = spark.createDataFrame([("p", "c", "heavy")], "product_id string, product_category_name string, product_weight_g string")
    for df, table in [(missing, "seller_accounts"), (bad_type, "product_catalog")]:
        try:
            conform(df, RAW_SCHEMAS[table], table)
        except RawSchemaError:
            continue
        raise AssertionError(f"{table} should have been rejected")


def test_date_range_read_prunes_partitions(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    fact = jobs.warehouse(spark, raw).fact
    path = str(tmp_path / "clustered")
    wh_plan.write_fact(fact, path)
    q = wh_plan.read_fact_date_range(spark, path, dt.date(2018, 1, 1), dt.date(2018, 2, 28))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "order_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "PushedFilters: [" in plan and "order_date" in plan.split("PushedFilters: [")[1].split("]")[0]
    expected = fact.where(F.col("order_date").between(dt.date(2018, 1, 1), dt.date(2018, 2, 28)))
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, expected.collect()))
    assert q.count() == 4


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    from marketstar.operators.merge import BUYER_RECORD_SCHEMA
    from marketstar.sources.keyed_table import KeyedTable

    table = KeyedTable(spark, str(tmp_path / "buyers"), "customer_id", BUYER_RECORD_SCHEMA, rows_per_bucket=5)
    # Made-up buyer records spread over the buckets.
    first = [(f"k{i}", f"u{i}", "c", "s", T[0]) for i in range(40)]
    table.merge(spark.createDataFrame(first, BUYER_RECORD_SCHEMA), upsert_latest)
    merges = lambda: {r["__bucket"]: r["__merge"] for r in table.manifest().collect()}
    before = merges()
    table.merge(spark.createDataFrame([("k3", "u3", "new", "s", T[1])], BUYER_RECORD_SCHEMA), upsert_latest)
    after = merges()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1
    rows = _as_dict(table.read())
    assert len(rows) == 40 and rows["k3"][1] == "new" and rows["k4"][1] == "c"
    assert "dynamicpruning" in table.read()._jdf.queryExecution().optimizedPlan().toString()


def test_a_merge_computes_its_updates_once_and_old_rows_are_left_behind(spark, tmp_path):
    from marketstar.operators.merge import BUYER_RECORD_SCHEMA
    from marketstar.sources.keyed_table import KeyedTable

    table = KeyedTable(spark, str(tmp_path / "buyers"), "customer_id", BUYER_RECORD_SCHEMA)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(value):
        seen.add(1)
        return value

    generations = []
    for k in range(12):
        # Made-up buyer records, all of them new versions of the same ten keys.
        rows = spark.createDataFrame([(f"k{i}", f"u{k}", "c", "s", T[0].replace(minute=k)) for i in range(10)], BUYER_RECORD_SCHEMA)
        table.merge(rows.withColumn("customer_id", noted("customer_id")), upsert_latest)
        generations.append(table.size(table.manifest())[3])
    assert seen.value == 120
    assert {r.customer_unique_id for r in table.read().collect()} == {"u11"} and table.read().count() == 10
    assert 1 < len(set(generations)) < 4
