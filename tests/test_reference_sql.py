"""Every job with reference SQL returns the same rows as that SQL on the sample extracts.

The SQL runs in DuckDB over views named after the raw tables; Spark runs the
job.  Rows are compared as multisets after normalising Python values
(decimals by value, timestamps in UTC).  The ``odd`` sample carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from marketstar import jobs
from marketstar.plans.reference_sql import reference_queries
from marketstar.schema import RAW_TABLES

QUERIES = reference_queries()
SAMPLES = ["sf0.001", "odd"]


def _value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("date", v)
    return ("text", str(v))


def _multiset(rows):
    return sorted((tuple(_value(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    return {}


def _duck_for(cache, folder):
    if folder not in cache:
        con = duckdb.connect()
        for table in RAW_TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        cache[folder] = con
    return cache[folder]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_root, duck, sample, name):
    folder = str(data_root / sample)
    job = getattr(jobs, name)
    result = job(spark, folder)
    cursor = _duck_for(duck, folder).execute(QUERIES[name])
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert result.columns == expected_columns
    got = result.collect()
    assert _multiset(got) == _multiset(expected)
