"""The column profile against plain Python over rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from marketstar.operators.profile import profile_table
from marketstar.schema import RAW_SCHEMAS

EARLY, LATE = dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 29, 1, 2, 3, 4)


def test_profile_equals_a_plain_count_in_any_session_zone(spark):
    utc = lambda moment: moment.replace(tzinfo=dt.timezone.utc)
    rows = [
        ("b", 10, None, "  ", Decimal("-1.50"), None, utc(LATE)),
        ("a", 9, None, "", Decimal("10.00"), None, utc(EARLY)),
        ("a", 10, None, "É", Decimal("9.99"), None, utc(EARLY)),
        ("b", -2, None, "\t", None, None, None),
    ]
    table = spark.createDataFrame(rows, RAW_SCHEMAS["order_lines"])
    write = lambda v: f"{v:%Y-%m-%d %H:%M:%S.%f}" if isinstance(v, dt.datetime) else str(v)
    expected = {}
    for name, values in zip(table.columns, zip(*rows)):
        known = [v for v in values if v is not None]
        counts = Counter(known)
        top = min(counts, key=lambda v: (-counts[v], v)) if known else None
        ends = [write(v) if known else None for v in (min(known, default=0), max(known, default=0), top)]
        blank = sum(isinstance(v, str) and not v.strip(" ") for v in known)
        expected[name] = (4, 4 - len(known), blank, len(counts), *ends, counts[top])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in (zone, "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = {r.column_name: tuple(r)[2:] for r in profile_table(table, "order_lines").collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_empty_table_has_a_row_of_zeros_for_each_column(spark):
    got = profile_table(spark.createDataFrame([], RAW_SCHEMAS["seller_accounts"]), "seller_accounts").collect()
    assert {tuple(r)[2:] for r in got} == {(0, 0, 0, 0, None, None, None, 0)} and len(got) == 3
