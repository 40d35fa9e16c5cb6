"""Column functions and operators checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketstar.functions.money import mean_half_up, ratio_half_up, uplift_low_price
from marketstar.functions.text import normalise_place
from marketstar.functions.time import parse_purchase_instant, purchase_date
from marketstar.operators.keys import assign_dense_keys
from marketstar.operators.ranking import rank_desc

PURCHASE_TEXTS = [
    ("2021-07-13 10:34:53", dt.date(2021, 7, 13)),
    ("2021-07-13T10:34:53Z", dt.date(2021, 7, 13)),
    ("2021-12-31T22:13:58-03:00", dt.date(2022, 1, 1)),
    ("2021-01-01T01:00:00+03:00", dt.date(2020, 12, 31)),
    ("2021-11-22 04:00:07.896", dt.date(2021, 11, 22)),
    ("2024-02-29 23:59:59.999999", dt.date(2024, 2, 29)),
    ("2023-02-29 10:00:00", None),
    ("2023-13-01 00:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("2023-01-01 24:00:00", None),
    ("2023-01-01 23:60:00", None),
    ("2023-01-01 23:59:60", None),
    ("31/12/2022 10:15", None),
    ("1.6e9", None),
    ("yesterday", None),
    ("N/A", None),
    ("", None),
    (" 2023-01-01 10:00:00", None),
    ("2023-01-01", None),
    ("2021-07-13 10:34:53\n", None),
    (None, None),
]


def test_purchase_dates_follow_the_iso_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in PURCHASE_TEXTS], "t string")
    got = [r.d for r in df.select(purchase_date("t").alias("d")).collect()]
    assert got == [d for _, d in PURCHASE_TEXTS]


def test_purchase_instant_keeps_fraction_and_offset(spark):
    df = spark.createDataFrame([("2021-12-31T22:13:58.5-03:00",)], "t string")
    micros = df.select(F.unix_micros(parse_purchase_instant("t")).alias("m")).first().m
    expected = dt.datetime(2022, 1, 1, 1, 13, 58, 500000, tzinfo=dt.timezone.utc)
    assert micros == int(expected.timestamp()) * 1_000_000 + 500000


def test_purchase_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2021-12-31T22:13:58-03:00",), ("2021-06-01 23:30:00",)], "t string")
    before = [r.d for r in df.select(purchase_date("t").alias("d")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = [r.d for r in df.select(purchase_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [dt.date(2022, 1, 1), dt.date(2021, 6, 1)]


def test_place_normalisation_folds_only_ascii_and_spaces(spark):
    cases = [
        (" Alpha ", "alpha"),
        ("SÃO PAULO", "sÃo paulo"),
        ("\tBeta", "\tbeta"),
        ("Nova  Eldandor", "nova  eldandor"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r.n for r in df.select(normalise_place("c").alias("n")).collect()] == [n for _, n in cases]


def _half_up(value: Fraction, scale: int) -> Decimal:
    quantum = Decimal(1).scaleb(-scale)
    sign = -1 if value < 0 else 1
    magnitude = abs(value) * 10**scale
    whole = int(magnitude)
    if magnitude - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) * quantum).quantize(quantum)


def test_exact_half_up_means_and_ratios(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        n = rng.choice([1, 2, 3, 7, 200, 12345, 10**9 + 7])
        total = Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-4)
        rows.append((total, n))
    # Values sitting exactly on half a cent, and a hair below it.
    rows += [(Decimal("0.0050"), 1), (Decimal("0.0149"), 1), (Decimal("2.0100"), 4), (Decimal("-0.0050"), 1)]
    rows += [(Decimal("100004999.9999"), 10**10)]
    df = spark.createDataFrame(rows, "s decimal(38,4), n long")
    got = df.select(mean_half_up("s", "n").alias("m"), ratio_half_up("s", "n", 4).alias("r")).collect()
    for (s, n), row in zip(rows, got):
        assert row.m == _half_up(Fraction(s) / n, 2), (s, n)
        assert row.r == _half_up(Fraction(s) / n, 4), (s, n)


def test_ratio_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(Decimal("5"), Decimal("0"))], "a decimal(38,4), b decimal(38,4)")
    assert df.select(ratio_half_up("a", "b").alias("r")).first().r is None


def test_uplift_is_exact_and_applies_below_fifty_only(spark):
    prices = [Decimal("49.99"), Decimal("50.00"), Decimal("0.00"), Decimal("0.01"), None, Decimal("987654.32")]
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(12,2)")
    got = [r.u for r in df.select(uplift_low_price("p").alias("u")).collect()]
    assert got == [Decimal("50.9898"), Decimal("50.0000"), Decimal("0.0000"), Decimal("0.0102"), None, Decimal("987654.3200")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_match_a_sorted_enumeration(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (rng.choice([None, "a", "b", "c", "hot"]) if rng.random() > 0.1 else "hot", rng.choice([None, 1, 2, 3]), rng.randrange(3))
        for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    keyed = assign_dense_keys(df, ["k", "v", "w"], "id", start=10, num_partitions=partitions).collect()
    by_key = sorted(keyed, key=lambda r: r.id)
    assert [r.id for r in by_key] == list(range(10, 10 + len(rows)))

    def order(r):
        return tuple((x is not None, x) for x in r)

    assert [(r.k, r.v, r.w) for r in by_key] == sorted(rows, key=order)


def test_rank_within_groups_matches_brute_force_with_a_dominant_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        group = "big" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((group, f"id{i}", Decimal(rng.randrange(0, 400)).scaleb(-1)))
    df = spark.createDataFrame(rows, "g string, id string, v decimal(18,1)")
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", num_partitions=7).collect()}
    for g, i, v in rows:
        expected = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        assert got[i] == expected


@pytest.mark.parametrize("partitions", [2, 7])
def test_rank_with_ties_spread_over_partitions(spark, partitions):
    rng = random.Random(partitions)
    rows = []
    for i in range(3000):
        group = "big" if rng.random() < 0.7 else rng.choice(["a", None])
        rows.append((group, f"id{i}", rng.choice([5, 5, 5, 7, 1])))
    df = spark.createDataFrame(rows, "g string, id string, v long")
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", num_partitions=partitions).collect()}
    for g, i, v in rows:
        assert got[i] == 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)


def test_global_rank_without_groups(spark):
    rows = [("x", 5), ("y", 7), ("z", 5), ("w", 1)]
    df = spark.createDataFrame(rows, "id string, v long")
    got = {r.id: r.rk for r in rank_desc(df, [], "v", "rk", num_partitions=3).collect()}
    assert got == {"y": 1, "x": 2, "z": 2, "w": 4}


def test_category_pairs_match_all_pairs_per_order(spark):
    from marketstar.plans.analytics.products import category_pairs_in_orders
    from marketstar.plans.warehouse import Warehouse

    rng = random.Random(11)
    categories = ["a", "b", "c", "d", None]
    products = [(f"p{i}", categories[i % 5], 1) for i in range(10)]
    lines = [(f"o{rng.randrange(60)}", f"p{rng.randrange(10)}") for _ in range(300)]
    fact = spark.createDataFrame(lines, "order_id string, product_id string")
    wh = Warehouse(None, None, None, spark.createDataFrame(products, "product_id string, category string, weight_g long"), None, fact)
    got = {(r.category_a, r.category_b): r.orders for r in category_pairs_in_orders(wh).collect()}
    cats_by_order: dict[str, set] = {}
    for o, p in lines:
        c = dict((pid, cat) for pid, cat, _ in products)[p]
        if c is not None:
            cats_by_order.setdefault(o, set()).add(c)
    expected: dict[tuple, int] = {}
    for cats in cats_by_order.values():
        for a in cats:
            for b in cats:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected
