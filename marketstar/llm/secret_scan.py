"""Find secrets: known spellings by pattern, and random-looking strings by two Markov models.

One model holds how characters follow each other in random strings, the other
how they do in ordinary identifiers.  A long unbroken string is reported if the
first explains it better, by the mean log-likelihood ratio of its character
pairs.  Both are trained from labelled samples made of the corpus: its words,
alone and joined as identifiers are, and their hashes written as hexadecimal
and base64 text.  All of it runs on Spark SQL expressions.

NULL and empty texts have no spans.  Positions count code points; the end of a
span is exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
LEAST_VALUE = {"assign": 6, "access": 20, "hex": 24}  # characters of the pattern's group
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
KINDS = (*PATTERNS, "random")
SAMPLE_STRETCHES = 1000  # stretches of text that the labelled samples are made of
MIN_RATIO = 0.4

_ASCII = 128
_SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Places of a pattern's successive matches, with the text of its only group.

    Each match takes the text before it along, so lengths add up to places.
    Texts without a match, nearly all, are only searched once.
    """
    every = lambda group: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(group))
    pieces = F.arrays_zip(every(1).alias("before"), every(2).alias("match"), every(3).alias("value"))

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _pairs(string: Column) -> Column:
    """Each adjacent character pair of an ASCII string as one number."""
    code = lambda i: F.ascii(F.substring(string, i, F.lit(1)))
    places = F.when(F.length(string) > 1, F.sequence(F.lit(1), F.length(string) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: code(i) * _ASCII + code(i + 1))


def _labelled_samples(docs: DataFrame, text: str) -> DataFrame:
    """``string`` and ``random``: identifiers made of the corpus's words, and their hashes."""
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - 300, F.lit(1))).cast("int") + 1
    stretch = docs.where(F.length(text) > 0).select(F.substring(F.col(text), place, F.lit(300)).alias("stretch"))
    drawn = stretch.groupBy(F.pmod(F.xxhash64("stretch"), F.lit(SAMPLE_STRETCHES))).agg(F.min("stretch").alias("stretch"))
    words = F.regexp_extract_all("stretch", F.lit(r"\b([A-Za-z]{2,19})\b"), F.lit(1))
    word = drawn.select(words.alias("words")).select("words", F.posexplode("words").alias("i", "word"), F.get("words", F.col("i") + 1).alias("after"))
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.array_join("words", " "), "i"), 256))
    named = F.array("word", F.concat_ws("_", "word", "after"), F.concat_ws("-", "word", "after"), F.concat_ws("/", "word", "after"), F.concat("word", F.initcap("after")))
    return word.select(F.explode(F.filter(named, lambda n: n.isNotNull())).alias("string"), F.lit(0).alias("random")).union(
        word.select(F.explode(F.array(F.lower(F.hex(digest)), F.base64(digest))), F.lit(1))
    )


def train_ratios(docs: DataFrame, text: str = "text") -> list[float]:
    """For each character pair, the log of its chance in random strings over that in identifiers."""
    pairs = _labelled_samples(docs, text).select(F.explode(_pairs(F.col("string"))).alias("pair"), "random")
    counted = pairs.groupBy("pair").agg(F.sum("random").alias("random"), F.sum(1 - F.col("random")).alias("named")).collect()
    after = {"random": [0] * _ASCII, "named": [0] * _ASCII}
    for row in counted:
        for model in after:
            after[model][row["pair"] // _ASCII] += row[model]
    seen = {row["pair"]: row for row in counted}
    chance = lambda model, pair: math.log(((seen[pair][model] if pair in seen else 0) + 0.5) / (after[model][pair // _ASCII] + 0.5 * 66))
    return [chance("random", pair) - chance("named", pair) for pair in range(_ASCII * _ASCII)]


def find_secrets(docs: DataFrame, text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: arrays of (kind, start, end), by start and then kind.

    ``spans`` has the pattern spans and random-looking strings that touch none
    of them.  Columns of these names in the input are replaced.
    """
    ratios = F.split(F.lit(",".join(f"{r:.3f}" for r in train_ratios(docs, text))), ",").cast("array<double>")
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in ("pattern_spans", "spans")]
    long_enough = lambda name: lambda s: F.length(s["value"]) >= LEAST_VALUE[name]
    known = F.concat(*[F.filter(matches(body, p, k), long_enough(name)) for k, (name, p) in enumerate(PATTERNS.items())])
    ratio = lambda s: F.aggregate(_pairs(s), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair)) / (F.length(s) - 1)
    searched = docs.select(
        *kept,
        F.array_sort(known).alias("__known"),
        F.filter(matches(body, CANDIDATE, len(PATTERNS)), lambda s: ratio(s["value"]) >= min_ratio).alias("__random"),
    )
    apart = lambda s: ~F.exists("__known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    every = F.array_sort(F.concat("__known", F.filter("__random", apart)))
    names = F.array(*map(F.lit, KINDS))
    named = lambda spans: F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    in_order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return searched.select(*kept, named(in_order("__known")).alias("pattern_spans"), named(in_order(every)).alias("spans"))
