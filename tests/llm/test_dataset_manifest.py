"""The dataset manifest against a plain computation of the whole tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketstar.llm.dataset_manifest import prove_rows, record_digest
from tests.llm.rows import no_documents, odd_documents


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the (before, after) digests of every level."""
    level, members, ways = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        for at, leaves_below in enumerate(members):
            start = at // 3 * 3
            beside = "".join(level[start:at]), "".join(level[at + 1 : start + 3])
            for leaf in leaves_below:
                ways[leaf].append(beside)
        members = [sum(members[k : k + 3], []) for k in range(0, len(level), 3)]
        level = [digest("".join(level[k : k + 3])) for k in range(0, len(level), 3)]
    return level[0], ways


def expected(rows):
    """id, leaf, subroot, root, proof and folded root of (source, id, leaf, presented) rows."""
    sources = {}
    for source, *row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1:])):
        sources.setdefault(source, []).append(row)
    trees = [tree([leaf for _, leaf, _ in members]) for members in sources.values()]
    root, above = tree([subroot for subroot, _ in trees])
    for members, (subroot, ways), outer in zip(sources.values(), trees, above):
        for (number, leaf, node), way in zip(members, ways):
            for before, after in way + outer:
                node = digest(before + node + after)
            yield number, leaf, subroot, root, digest("".join(b + a for b, a in way + outer)), node, node == root


@pytest.mark.parametrize("height", [1, 2, 7])
@pytest.mark.parametrize("sources", [["a"], [None, "é", "z", "b", "B", "a", "c", "d", "e", "f", "g"]])
def test_proofs_equal_those_of_the_whole_tree(spark, height, sources):
    sizes = [29, 1, 3, 9, 10, 2, 4, 27, 28, 1, 1]
    rows = [(s, 100 * k + i, digest(f"{s}{i}"), digest(f"{s}{i + i % 2}")) for k, s in enumerate(sources) for i in range(sizes[k])]
    given = spark.createDataFrame(rows, "source string, doc_id long, mine string, theirs string").repartition(3)
    got = prove_rows(given, F.col("mine"), F.col("theirs"), height=height).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_fields_are_told_apart_and_null_differs_from_a_dash(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "-", "")], "a long, b string, c string")
    assert [r[0] for r in rows.select(record_digest("a", "b", "c")).collect()] == [digest("1:12:é-"), digest("-1:-0:")]


def test_odd_rows_repeated_rows_and_empty_tables(spark):
    docs = odd_documents(spark).union(odd_documents(spark).where("doc_id = 1").selectExpr("cast(null as long)", "text", "source", "kept"))
    got = prove_rows(docs, record_digest("doc_id", "text", "source")).collect()
    assert len(got) == 10 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert prove_rows(no_documents(spark), record_digest("text")).collect() == []
    alone = prove_rows(docs.where("doc_id = 4"), record_digest("text")).first()
    assert alone.root == alone.leaf == alone.subroot and alone.proof_sha256 == digest("")
