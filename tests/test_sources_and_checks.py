"""CSV extracts, catalog registration and the checks on a published warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.operators import quality
from marketstar.plans import warehouse as wh_plan
from marketstar.schema import RAW_SCHEMAS
from marketstar.sources.raw import read_raw_extracts
from tests import raw_fixture as fx


def _write_csv(spark, folder):
    """The fixture as CSV files with columns reversed and an extra column added."""
    for name, rows in fx.TABLES.items():
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        reordered = df.select(F.lit("ignored").alias("extra"), *reversed(df.columns))
        (
            reordered.repartition(1)
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{name}.csv")
        )
    return folder


def test_csv_extracts_stage_the_same_rows_and_load_the_same_warehouse(spark, tmp_path):
    parquet = fx.write_raw(spark, str(tmp_path / "parquet"))
    csv = _write_csv(spark, str(tmp_path / "csv"))
    from_parquet = read_raw_extracts(spark, parquet)
    from_csv = read_raw_extracts(spark, csv, fmt="csv")
    for name, df in from_parquet.items():
        assert from_csv.table(name).columns == df.columns
        assert sorted(map(tuple, from_csv.table(name).collect()), key=repr) == sorted(
            map(tuple, df.collect()), key=repr
        ), name
    fact_csv = wh_plan.build_from_raw(from_csv).warehouse.fact
    fact_parquet = wh_plan.build_from_raw(from_parquet).warehouse.fact
    assert sorted(map(tuple, fact_csv.collect())) == sorted(map(tuple, fact_parquet.collect()))


def test_registered_warehouse_answers_sql_and_drops_cleanly(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    wh = jobs.warehouse(spark, raw)
    names = wh_plan.register_warehouse(spark, wh, "star_test")
    assert len(names) == 6
    by_sql = spark.sql(
        "SELECT g.state, SUM(f.price) AS revenue FROM star_test.fact_order_items f "
        "JOIN star_test.dim_customers c ON f.customer_id = c.customer_id "
        "JOIN star_test.dim_geography g ON c.geography_id = g.geography_id GROUP BY g.state"
    )
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, jobs.revenue_by_state(spark, raw).collect()))
    wh_plan.drop_warehouse(spark, "star_test")
    assert spark.catalog.listTables("star_test") == []
    assert wh.fact.count() == 9  # files are untouched


def test_warehouse_checks_pass_on_a_load_and_find_planted_faults(spark, tmp_path):
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    wh = jobs.warehouse(spark, raw)
    tables = dict(wh.tables())
    assert quality.check_warehouse_keys(tables).count() == 0
    assert quality.check_warehouse_foreign_keys(tables).count() == 0
    broken = dict(tables)
    broken["dim_customers"] = tables["dim_customers"].unionByName(tables["dim_customers"].where("customer_id = 'c1'"))
    broken["dim_products"] = tables["dim_products"].where("product_id <> 'p3'")
    keys = {(r.table_name, r.key, r.n) for r in quality.check_warehouse_keys(broken).collect()}
    assert keys == {("dim_customers", "c1", 2)}
    orphans = {(r.table_name, r.column_name, r.key, r.n) for r in quality.check_warehouse_foreign_keys(broken).collect()}
    assert orphans == {("fact_order_items", "product_id", "p3", 1)}


def test_quarantine_report_agrees_with_the_rule_counts(spark, data_root):
    folder = str(data_root / "odd")
    report = jobs.quarantine_report(spark, folder).groupBy("table_name", "rule").count()
    got = {(r.table_name, r.rule): r["count"] for r in report.collect()}
    expected = {(r.table_name, r.rule): r.n for r in jobs.validate_raw_extracts(spark, folder).collect()}
    assert got == expected and got


def test_star_schema_is_created_empty_and_typed(spark, tmp_path):
    from marketstar.schema import WAREHOUSE_SCHEMAS

    names = wh_plan.create_star_schema(spark, str(tmp_path / "star"), "star_empty")
    assert sorted(names) == sorted(f"star_empty.{n}" for n in WAREHOUSE_SCHEMAS)
    for name, schema in WAREHOUSE_SCHEMAS.items():
        table = spark.table(f"star_empty.{name}")
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema.fields][: len(schema.fields)] == [
            (f.name, f.dataType) for f in schema.fields
        ]
    wh_plan.drop_warehouse(spark, "star_empty")
    assert spark.catalog.listTables("star_empty") == []


def test_command_line_runs_a_job_and_writes_its_result(spark, tmp_path, capsys):
    from marketstar.__main__ import available_jobs, main

    assert {"load_star_warehouse", "revenue_by_state", "validate_raw_extracts"} <= set(available_jobs())
    raw = fx.write_raw(spark, str(tmp_path / "raw"))
    out = str(tmp_path / "report")
    assert main(["revenue_by_state", raw, "--output", out], spark=spark) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.revenue_by_state(spark, raw).collect()))
    assert main(["top_category", raw], spark=spark) == 0
    assert "books" in capsys.readouterr().out


def test_csv_fields_keep_inner_spaces_read_empty_as_null_and_reject_bad_numbers(spark, tmp_path):
    from marketstar.sources.raw import read_raw

    folder = tmp_path / "csv"
    (folder / "product_catalog.csv").mkdir(parents=True)
    # Made-up catalogue rows: a padded category, an empty weight, no category, an empty one.
    (folder / "product_catalog.csv" / "part-0.csv").write_text(
        'product_id,product_weight_g,product_category_name\n'
        'p1,500," toys "\n'
        'p2,,books\n'
        'p3,7,\n'
        'p5,8,""\n',
        encoding="utf-8",
    )
    rows = {r.product_id: (r.product_category_name, r.product_weight_g) for r in read_raw(spark, str(folder), "product_catalog", "csv").collect()}
    assert rows == {"p1": (" toys ", 500), "p2": ("books", None), "p3": (None, 7), "p5": ("", 8)}
    (folder / "product_catalog.csv" / "part-1.csv").write_text(
        "product_id,product_weight_g,product_category_name\np4,heavy,garden\n", encoding="utf-8"
    )
    with pytest.raises(Exception):
        read_raw(spark, str(folder), "product_catalog", "csv").collect()
