"""Quality rules: repetition and length limits, then a likelihood ratio against trusted text.

All of it runs on Spark SQL expressions.  The ratio compares two multinomials
over hashed n-grams, single words and adjacent pairs: one counted on trusted
documents, one on the whole corpus.  A document's score is the mean log ratio of
its n-grams, so markup, shouting, keyword lists and shuffled words, whose n-grams
trusted text rarely has, score low at any length.  It is kept if the score
reaches ``min_score``.

The counts have a fixed number of hash buckets, so the model has the same
size however large the corpus is.  NULL and empty texts have no words and fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000  # most trusted documents that are counted
DRAWN = 0.1  # weight of the corpus in the trusted shares
MIN_SCORE = -0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACE = " \t\n\x0b\x0c\r"
_ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    return _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))

        def count(own: Column) -> Column:
            same = lambda i, j: F.get(own, j)["w"].eqNullSafe(F.get(own, i)["w"])
            twice = F.filter(own, lambda _, i: same(i, i - 1) | same(i, i + 1))
            starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
            step = lambda done, i: F.struct(
                (done["n"] + F.least(F.lit(3), i + 3 - done["end"])).alias("n"), (i + 3).alias("end")
            )
            return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]

        return _let(placed, count)

    def windows(own: Column) -> Column:
        return F.transform(
            F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(own, i + 1), F.get(own, i + 2)),
        )

    return _let(
        _let(words, windows),
        lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own)),
    ).cast("long")


def _grams(words: Column) -> Column:
    """Hash buckets of a text's words and of adjacent pairs of them."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return _let(
        words,
        lambda own: F.concat(
            F.transform(own, lambda word: bucket(word)),
            F.transform(F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0))), lambda word, i: bucket(F.get(own, i), word)),
        ),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", id_column: str = "doc_id") -> list[float]:
    """For each bucket, the log of its share in trusted documents over its share in the corpus.

    Counts of the corpus cover every document.  ``trusted`` holds ids; each class
    of their hash gives one, so there are at most ``TRUSTED_DOCUMENTS`` of them and
    they are sent to where the texts are read.  Trusted shares are drawn a little
    towards the corpus's, so that what trusted text lacks counts alike at any size.
    """
    classes = F.pmod(F.xxhash64(id_column), F.lit(TRUSTED_DOCUMENTS))
    drawn = trusted.groupBy(classes.alias("class")).agg(F.min(id_column).alias(id_column)).select(id_column, F.lit(1).alias("trusted"))
    marked = docs.select(id_column, words_of(F.col(text)).alias("words")).join(F.broadcast(drawn), id_column, "left")
    grams = marked.select(F.explode(_grams(F.col("words"))).alias("bucket"), "trusted")
    counts = {
        row["bucket"]: (row["target"], row["raw"])
        for row in grams.groupBy("bucket").agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw")).collect()
    }
    target, raw = (sum(c[k] for c in counts.values()) for k in (0, 1))
    if not target:
        return [0.0] * BUCKETS
    pairs = (counts.get(b, (0, 0)) for b in range(BUCKETS))
    return [math.log((t * raw / r / target + DRAWN) / (1 + DRAWN)) if r else 0.0 for t, r in pairs]


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the measures, ``base_failed``, ``score`` and ``kept`` to every document.

    Without trusted documents all scores are 0.  Columns of the added names
    in the input are replaced.
    """
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in log_ratios(docs, trusted, text, id_column))), ",").cast("array<double>")
    kept = [c for c in docs.columns if c not in _ADDED]
    body = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(*kept, words_of(F.col(text)).alias("__words")).select(
        *kept,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _repeated_lines(F.col(text)).alias("n_dup_lines"),
        _repeated_words(F.col("__words")).alias("n_repeat_words"),
        _let(
            _grams(F.col("__words")),
            lambda own: F.aggregate(own, F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket)) / F.greatest(F.size(own), F.lit(1)),
        ).alias("score"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
