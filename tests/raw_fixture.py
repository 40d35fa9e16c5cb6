"""A small set of raw extracts covering every quarantine rule and edge case.

All ids, places and amounts below are made up for the tests.  The expected
warehouse (see ``test_load_fixture.py``) was worked out by hand from the
load rules, independently of the code under test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from marketstar.schema import RAW_SCHEMAS

T1 = dt.datetime(2018, 1, 1, 0, 0, 0)
T2 = dt.datetime(2018, 1, 2, 0, 0, 0)

BUYERS = [
    ("c1", "u1", " Alpha ", "SP", T1),
    ("c2", "u1", "alpha", "sp ", T1),  # same place as c1 after normalising
    ("c3", "u2", "Alpha", "RJ", T1),
    ("c4", "u3", "ÁGUA", "MG", T1),  # only A-Z fold: becomes "Água"
    ("c5", "u4", "água", "MG", T1),  # a different place from c4
    ("c6", "u5", "beta", "RJ", T1),
    ("c6", "u5", "beta", "RJ", T1),  # exact repeat collapses
    ("c7", "u6", "\tbeta", "RJ", T1),  # a tab is not trimmed
    ("c8", None, "gamma", "RJ", T1),  # missing person
    ("c9", "u7", "  ", "RJ", T1),  # blank city
    ("c10", "u8", "delta", "RJ", T1),
    ("c10", "u8", "delta", "SP", T2),  # conflicting place
]

ORDERS = [
    ("o1", "c1", "delivered", "2017-11-05 10:00:00", T1),
    ("o2", "c2", "delivered", "2017-12-31T23:59:59Z", T1),
    ("o3", "c3", "delivered", "2018-02-01T02:30:00+03:00", T1),  # UTC 2018-01-31
    ("o4", "c4", "delivered", "2018-02-01 12:00:00.250", T1),
    ("o5", "c5", "delivered", "2018-03-09T22:00:00-03:00", T1),  # UTC 2018-03-10
    ("o6", "c7", "delivered", "2018-04-02 09:00:00", T1),
    ("o7", "cX", "delivered", "2018-05-01 09:00:00", T1),  # unknown buyer
    ("o8", "c1", "delivered", "2018-13-01 00:00:00", T1),  # impossible month
    ("o9", None, "created", "2018-07-01 00:00:00", T1),  # no customer
    ("o10", "c10", "delivered", "2018-06-01 00:00:00", T1),  # buyer quarantined
    ("o11", "c3", "delivered", "2018-02-01 10:00:00", T1),
    ("o11", "c3", "delivered", "2018-02-01T11:00:00Z", T2),  # same loaded values
    ("o12", "c3", "delivered", "2018-02-01 10:00:00", T1),
    ("o12", "c4", "delivered", "2018-02-01 10:00:00", T2),  # conflicting customer
    ("o13", "c1", "delivered", "junk", T1),
]

PRODUCTS = [
    ("p1", "toys", 499),
    ("p1", "toys", 499),  # exact repeat
    ("p2", "toys", 500),
    ("p3", "books", 2000),
    ("p4", "garden", 2001),
    ("p5", None, None),
    ("p6", "Toys ", 10),  # a separate category: text compared exactly
    ("p7", "toys", -5),  # negative weight
    ("p8", "x", 1),
    ("p8", "x", 2),  # conflicting weight
]

SELLERS = [
    ("s1", "Depot", "SP"),
    ("s2", "depot ", "sp"),
    ("s3", None, "SP"),  # missing city
    ("s4", "alpha", "SP"),  # a buyer place
]

L = dt.datetime(2018, 8, 1)
LINES = [
    ("o1", 1, "p1", "s1", D("50.00"), D("5.00"), L),
    ("o1", 2, "p1", "s1", D("50.00"), D("5.00"), L),
    ("o2", 1, "p2", "s4", D("100.00"), D("0.00"), L),
    ("o2", 1, "p2", "s4", D("100.00"), D("0.00"), L),  # delivered twice
    ("o3", 1, "p3", "s2", D("500.00"), D("10.00"), L),
    ("o4", 1, "p4", "s2", D("500.00"), D("10.00"), L),
    ("o4", 2, "p5", "s2", D("0.25"), None, L),
    ("o5", 1, "p5", "s1", D("49.99"), D("1.00"), L),
    ("o6", 1, "p1", "s1", None, D("1.00"), L),  # NULL price: keyed, then deleted
    ("o7", 1, "p1", "s1", D("10.00"), D("1.00"), L),  # dropped: buyer unknown
    ("o99", 1, "p1", "s1", D("10.00"), D("1.00"), L),  # dropped: order unknown
    ("o10", 1, "p1", "s1", D("10.00"), D("1.00"), L),  # dropped: buyer quarantined
    ("o11", 1, "p6", "s1", D("20.00"), D("2.00"), L),
    ("o12", 1, "p1", "s1", D("10.00"), D("1.00"), L),  # dropped: order quarantined
    ("o1", 3, "p7", "s1", D("10.00"), D("1.00"), L),  # unknown product (rejected)
    ("o1", 4, "p8", "s1", D("10.00"), D("1.00"), L),  # unknown product (conflict)
    ("o1", 5, None, "s1", D("10.00"), D("1.00"), L),  # unknown product (NULL)
    ("o1", 6, "p1", "s3", D("10.00"), D("1.00"), L),  # unknown seller (rejected)
    ("o1", 7, "p1", None, D("10.00"), D("1.00"), L),  # unknown seller (NULL)
    ("o1", 8, "p1", "s1", D("-1.00"), D("1.00"), L),  # negative price
    ("o1", 9, "p1", "s1", D("1.00"), D("-1.00"), L),  # negative freight
]

TABLES = {
    "buyer_accounts": BUYERS,
    "order_headers": ORDERS,
    "order_lines": LINES,
    "product_catalog": PRODUCTS,
    "seller_accounts": SELLERS,
}


def write_raw(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write the fixture (with optional per-table row overrides) as Parquet extracts."""
    tables = dict(TABLES, **(overrides or {}))
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
