"""Reject pages by their address: explicit host and path rules first, then a weighted vocabulary.

A rule names a host and a path prefix.  It fits that host and all of its
subdomains; the longest fitting rule decides.  Every other address is searched
once with an Aho-Corasick automaton for strict and soft terms.  A term counts
only between boundaries (no letter or digit on either side), and each distinct
term counts once: one strict term rejects, and so do ``soft_limit`` soft ones.

NULL addresses and addresses without ``://`` have an empty host and path, fit
no rule and are allowed unless their text holds listed terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that mark an address as unwanted on their own, and terms that do so in company.
STRICT_TERMS = ("porn", "xxx", "casino", "escorts", "jackpot", "warez", "keygen", "viagra")
SOFT_TERMS = (
    "adult", "bet", "bets", "betting", "bonus", "cheap", "crack", "dating", "free", "hot",
    "loan", "loans", "pills", "poker", "sex", "slots", "torrent", "win",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` is ``allow`` or ``block``; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        on_host = (host == self.host) | host.endswith("." + self.host)
        return on_host & path.startswith(self.path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _term_counter(strict: Sequence[str], soft: Sequence[str]):
    terms = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, 0)}

    @F.pandas_udf("strict_hits int, soft_hits int")
    def count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()

        def distinct_hits(url: str) -> tuple[int, int]:
            found = set()
            for end, (term, kind) in automaton.iter(url):
                start = end + 1 - len(term)
                if not url[max(start - 1, 0) : start].isalnum() and not url[end + 1 : end + 2].isalnum():
                    found.add((term, kind))
            soft_hits = sum(kind for _, kind in found)
            return len(found) - soft_hits, soft_hits

        for urls in batches:
            hits = [distinct_hits(url) for url in urls]
            yield pd.DataFrame(hits, columns=["strict_hits", "soft_hits"])

    return count_terms


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits`` to every row.

    ``rule`` is the text of the deciding rule, NULL where none fits.  Columns
    of those names in the input are replaced.  The job is a single scan.
    """
    added = ("host", "path", "rule", "verdict", "strict_hits", "soft_hits")
    text = F.coalesce(F.col(url), F.lit(""))
    kept = [F.col(c) for c in pages.columns if c not in added]
    hits = _term_counter(strict, soft)(_lower_ascii(text))
    judged = pages.select(
        *kept,
        _lower_ascii(F.regexp_extract(text, _ADDRESS, 1)).alias("host"),
        F.regexp_extract(text, _ADDRESS, 2).alias("path"),
        hits.alias("__hits"),
    )
    fitting = [
        F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    rejected = (F.col("__hits.strict_hits") > 0) | (F.col("__hits.soft_hits") >= soft_limit)
    by_terms = F.when(rejected, "block").otherwise("allow")
    decision = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")
    return judged.withColumn("__rule", decision).select(
        *[c for c in judged.columns if c != "__hits"],
        F.col("__rule.rule").alias("rule"),
        F.coalesce(F.col("__rule.verdict"), by_terms).alias("verdict"),
        F.col("__hits.strict_hits").alias("strict_hits"),
        F.col("__hits.soft_hits").alias("soft_hits"),
    )
