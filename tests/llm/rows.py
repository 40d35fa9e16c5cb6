"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds look on from their tree".split()


def prose(seed: int, count: int) -> str:
    """Deterministic plain text."""
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(count))


def odd_documents(spark):
    """NULL, empty, blank, repeated and long texts, with an extra column whose name operators also use."""
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "word", "b"), (5, prose(1, 300), "b"), (6, prose(1, 300), None)]
    rows += [(7, "x" * 50_000, "c"), (8, prose(2, 20_000), "c"), (8, prose(2, 20_000), "c")]
    return spark.createDataFrame([(i, t, s, 0) for i, t, s in rows], "doc_id long, text string, source string, kept int")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, kept int")
