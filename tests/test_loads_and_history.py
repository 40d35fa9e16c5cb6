"""What a load leaves behind, changes between loads, buyer history, and tables that grow."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D
from pathlib import Path

from marketstar import jobs
from marketstar.operators.merge import BUYER_RECORD_SCHEMA, keep_each_landing, place_versions, upsert_latest
from marketstar.operators.screening import screen_raw
from marketstar.plans import warehouse as wh_plan
from marketstar.plans.analytics.trends import compare_facts
from marketstar.schema import RAW_SCHEMAS, WAREHOUSE_SCHEMAS
from marketstar.session import smaller_scans, work_root
from marketstar.sources.keyed_table import KeyedTable
from marketstar.sources.raw import read_raw_extracts
from marketstar.streaming.buyers import buyer_table, start_buyer_upsert
from tests import raw_fixture as fx

T = [dt.datetime(2020, 1, d) for d in range(1, 7)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_load_writes_few_files_and_leaves_no_intermediate_copy(spark, data_root, tmp_path):
    wide = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {key: spark.conf.get(key) for key in wide}
    files = lambda folder, pattern="*": {str(p) for p in Path(folder).rglob(pattern) if p.is_file()}
    shared = Path(work_root(spark)).parent
    present = files(shared)
    try:
        for key, value in wide.items():
            spark.conf.set(key, value)
        wh = wh_plan.load_star_warehouse(spark, str(data_root / "sf0.001"), str(tmp_path / "warehouse"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    fact, sales = (len(files(f"{wh.location}/{name}", "*.parquet")) for name in ("fact_order_items", wh_plan.SALES_TABLE))
    assert sales <= fact + 32
    assert files(shared) == present
    assert wh.sales.count() == wh.fact.count() > 0


def test_fact_changes_count_repeats_and_null_freight(spark):
    fact = lambda rows: spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["fact_order_items"])
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    row = lambda key, day, price, freight=D(1): (key, "o", "c", "s", "p", day, D(price), freight)
    before = fact([row(1, may, 10, None), row(2, may, 10, None), row(3, june, 5)])
    after = fact([row(1, may, 10, None), row(2, june, 5), row(3, june, 5), row(4, june, 6)])
    assert _rows(compare_facts(before, after)) == [
        (2020, 5, 2, 1, 0, 1, D(20), D(10)),
        (2020, 6, 1, 3, 2, 0, D(5), D(16)),
    ]


def test_buyer_history_is_the_same_for_every_order_of_batches(spark, tmp_path):
    # Made-up buyer records: k1 moves away and back, k2 is delivered twice in one instant.
    rows = [
        ("k1", "u1", "a", "s", T[0]),
        ("k1", "u1", "a", "s", T[1]),
        ("k1", "u1", "b", "s", T[2]),
        ("k1", "u1", "a", "s", T[3]),
        ("k2", "u2", "z", "s", T[0]),
        ("k2", "u2", "y", "s", T[0]),
    ]
    expected = [
        ("k1", 1, "u1", "a", "s", T[0], T[2]),
        ("k1", 2, "u1", "b", "s", T[2], T[3]),
        ("k1", 3, "u1", "a", "s", T[3], None),
        ("k2", 1, "u2", "y", "s", T[0], None),
    ]
    for name, batches in {"whole": [rows, rows], "single": [[r] for r in rows], "backwards": [[r] for r in rows[::-1]]}.items():
        table = KeyedTable(spark, str(tmp_path / name), "customer_id", BUYER_RECORD_SCHEMA)
        for batch in batches:
            table.merge(spark.createDataFrame(batch, BUYER_RECORD_SCHEMA), keep_each_landing)
        assert _rows(place_versions(table.read())) == sorted(expected, key=repr)


def test_a_keyed_table_gets_more_buckets_as_it_grows(spark, tmp_path):
    batches = [[(f"k{i}", f"u{i}", "c", "s", T[0]) for i in range(low, high)] for low, high in ((0, 4), (4, 60), (50, 64))]
    contents = []
    for rows_per_bucket in (2, 1000):
        table = KeyedTable(spark, str(tmp_path / str(rows_per_bucket)), "customer_id", BUYER_RECORD_SCHEMA, rows_per_bucket)
        sizes = []
        for batch in batches:
            table.merge(spark.createDataFrame(batch, BUYER_RECORD_SCHEMA), upsert_latest)
            sizes.append(table.size(table.manifest())[1])
        assert sizes == ([2, 32, 32] if rows_per_bucket == 2 else [1, 1, 1])
        contents.append(_rows(table.read()))
    assert contents[0] == contents[1] and len(contents[0]) == 64


def test_streamed_buyers_equal_the_batch_merge_after_a_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for part in (fx.BUYERS[6:], fx.BUYERS[:8]):
        spark.createDataFrame(part, RAW_SCHEMAS["buyer_accounts"]).repartition(3).write.mode("append").parquet(landing)
        start_buyer_upsert(spark, landing, root).awaitTermination()
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    expected = _rows(jobs.upsert_latest_buyers(spark, raw))
    assert _rows(buyer_table(spark, root).read()) == expected
    assert _rows(jobs.stream_upsert_latest_buyers(spark, raw)) == expected


def test_recreated_schema_lists_every_column_and_can_be_repeated(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    first = _rows(jobs.recreate_warehouse_schema(spark, raw))
    assert first == _rows(jobs.recreate_warehouse_schema(spark, raw)) and len(first) == 28
    assert ("fact_order_items", "freight_value", 8, "DECIMAL(18,4)", False, 9, 1) in first
    assert ("dim_products", "category", 2, "STRING", False, 6, 1) in first
    assert not [r for r in first if r[4] and r[6]]


def test_a_load_stores_its_lookups_so_that_their_size_is_known(spark, tmp_path):
    raw = read_raw_extracts(spark, fx.write_raw(spark, str(tmp_path / "raw")))
    screening = screen_raw(raw, persist=True)
    for lookup in (screening.products.accepted, screening.sellers.accepted):
        assert lookup.inputFiles() and all(screening.scratch.path in name for name in lookup.inputFiles())
    screening.release()
    assert not os.path.exists(screening.scratch.path)


def test_tasks_that_sort_stored_files_read_less_of_them(spark, tmp_path):
    path, name = str(tmp_path / "numbers"), "spark.sql.files.maxPartitionBytes"
    spark.range(400_000).selectExpr("xxhash64(id) AS h").coalesce(1).write.parquet(path)
    before = spark.conf.get(name)
    tasks = lambda: spark.read.parquet(path).rdd.getNumPartitions()
    usual = tasks()
    with smaller_scans(spark, megabytes=1):
        assert tasks() > usual
    assert spark.conf.get(name) == before
