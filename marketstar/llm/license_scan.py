"""Find licence notices with a trained paragraph classifier, confirmed against templates.

A paragraph is a run of lines that hold words; comment marks are none.  Every
stretch of it that holds most word pairs of a template, wherever its lines
break, may be a notice.  A logistic regression over sparse word n-grams gives
each stretch the chance of every licence family and of being no known notice.
The chances are calibrated by a temperature fitted on paragraphs held out of
training.  A family is reported if its chance is high and the stretch also
holds most word pairs of one of the family's own templates, with the names and
version numbers that tell it from related licences.  A notice that follows a
negation ("not released under ...") states no licence.

The labelled paragraphs are made of the templates, with words left out and
plain text around, against plain text and templates in scrambled order.  The
plain text comes from a bounded sample of the corpus.  NULL and empty texts
have no notices.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wording by which each licence family is usually stated.
TEMPLATES = {
    "AGPL-3.0": (
        "licensed under the gnu affero general public license version 3",
        "gnu affero general public license version 3",
        "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license",
    ),
    "Apache-1.1": ("licensed under the apache software license version 1.1", "licensed under the apache license version 1.1"),
    "Apache-2.0": ("licensed under the apache license version 2.0", "apache license version 2.0 january 2004"),
    "BSD": (
        "released under the bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    "CC-BY": ("licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"),
    "CC-BY-NC": ("licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license"),
    "CC-BY-SA": ("licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike 4.0 international license"),
    "EPL-1.0": ("under the terms of the eclipse public license v1.0", "eclipse public license version 1.0"),
    "EPL-2.0": ("under the terms of the eclipse public license 2.0", "eclipse public license version 2.0"),
    "GPL-2.0": (
        "licensed under the gnu general public license version 2",
        "gnu general public license version 2",
        "gnu general public license version 2.0",
        "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        "under the terms of the gnu general public license version 2 as published by the free software foundation",
    ),
    "GPL-3.0": (
        "licensed under the gnu general public license version 3",
        "gnu general public license version 3",
        "gnu general public license version 3.0",
        "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        "under the terms of the gnu general public license version 3 as published by the free software foundation",
    ),
    "LGPL": (
        "licensed under the gnu lesser general public license",
        "gnu lesser general public license version",
        "under the terms of the gnu lesser general public license as published by the free software foundation either version",
    ),
    "MIT": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "MPL-1.1": ("subject to the mozilla public license version 1.1", "mozilla public license version 1.1"),
    "MPL-2.0": ("subject to the terms of the mozilla public license v. 2.0", "mozilla public license version 2.0"),
}
FAMILIES = ("", *TEMPLATES)
# Names that a notice must share with its template, besides numbers and hyphenated terms.
NAMES = {"affero", "apache", "attribution", "bsd", "eclipse", "lesser", "mit", "mozilla"}
QUALIFIERS = {"affero", "lesser", "library"}  # make another licence of the one they stand before
NEGATIONS = {"aren", "cannot", "isn", "neither", "never", "no", "nor", "not", "wasn"}
SAMPLE_STRETCHES = 300
ROWS_PER_FAMILY = 60
MIN_CHANCE = 0.6
MIN_OVERLAP = 0.7

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_VERSION_DRESS = re.compile(r"^v(?=\d)|(?<=\d)\.0$")


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def _plain(words: list[str]) -> set[str]:
    """Words with versions written alike: v2.0, 2.0 and 2 are the same."""
    return {_VERSION_DRESS.sub("", word) for word in words}


def _marks(words: list[str]) -> set[str]:
    """The words of a template that tell it from those of related licences."""
    return _plain([w for w in words if w in NAMES or "-" in w or any(c.isdigit() for c in w)])


def _grams(words: list[str]) -> list:
    return list({*words, *_pairs(words), *zip(words, words[1:], words[2:])})


_TEMPLATE_PAIRS = {family: [_pairs(words_of(t)) for t in templates] for family, templates in TEMPLATES.items()}
_TEMPLATE_MARKS = {family: [_marks(words_of(t)) for t in templates] for family, templates in TEMPLATES.items()}
_ALL_PAIRS = [pairs for own in _TEMPLATE_PAIRS.values() for pairs in own]
_HOLDERS = {pair: [k for k, pairs in enumerate(_ALL_PAIRS) if pair in pairs] for pair in set().union(*_ALL_PAIRS)}
_CONTEXT = 3  # words around a stretch that may tell versions apart


def paragraphs(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of each paragraph and the line of each word."""
    words, lines = [], []
    for number, line in enumerate([*text.split("\n"), ""]):
        if own := words_of(line):
            words += own
            lines += [number] * len(own)
        elif words:
            yield words, lines
            words, lines = [], []


def stretches(words: list[str]) -> list[tuple[int, int]]:
    """Start and end of the stretches that hold most pairs of a template, best match first."""
    places: dict[int, list[int]] = {}
    for k, pair in enumerate(zip(words, words[1:])):
        for template in _HOLDERS.get(pair, ()):
            places.setdefault(template, []).append(k)
    found = []
    for template, own in places.items():
        size, low, inside = len(_ALL_PAIRS[template]), 0, Counter()
        for k in own:
            inside[words[k], words[k + 1]] += 1
            while k - own[low] >= size + size // 3 + 1 or inside[words[own[low]], words[own[low] + 1]] > 1:
                first = words[own[low]], words[own[low] + 1]
                inside[first] -= 1
                if not inside[first]:
                    del inside[first]
                low += 1
            if len(inside) >= MIN_OVERLAP * size:
                found.append((-len(inside) / size, -len(inside), own[low], k + 2))
    return [(start, end) for _, _, start, end in sorted(found)]


@dataclass
class LicenseClassifier:
    columns: dict
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, words: list[str]) -> np.ndarray:
        known = [c for gram in _grams(words) if (c := self.columns.get(gram)) is not None]
        return self.weights[0] + self.weights[known].sum(0) / np.sqrt(max(len(known), 1))

    def chances(self, words: list[str]) -> np.ndarray:
        powers = np.exp((s := self.scores(words) / self.temperature) - s.max())
        return powers / powers.sum()

    def notices(self, text: str) -> list[tuple[int, str, float]]:
        """First line, family and chance of every notice in a text."""
        found = []
        for words, lines in paragraphs(text):
            taken = []
            for start, end in stretches(words):
                if any(start < e and s < end for s, e in taken):
                    continue
                if NEGATIONS.intersection(words[max(start - _CONTEXT, 0) : start]):
                    taken.append((start, end))
                elif stated := self.family(words[max(start - _CONTEXT, 0) : end + _CONTEXT]):
                    taken.append((start, end))
                    found.append((lines[start], *stated))
        return sorted(found)

    def family(self, words: list[str]) -> tuple[str, float] | None:
        """The licence that a stretch of words states and its chance."""
        chances = self.chances(words)
        best = int(chances.argmax())
        if not best or chances[best] < MIN_CHANCE:
            return None
        own, plain, name = _pairs(words), _plain(words), FAMILIES[best]
        for pairs, marks in zip(_TEMPLATE_PAIRS[name], _TEMPLATE_MARKS[name]):
            if len(own & pairs) >= MIN_OVERLAP * len(pairs) and marks <= plain and not QUALIFIERS & plain - marks:
                return name, float(chances[best])
        return None


def _labelled(plain: list[list[str]], rng: np.random.Generator) -> Iterator[tuple[list[str], int]]:
    def around() -> list[str]:
        words = plain[rng.integers(len(plain))]
        start = rng.integers(0, len(words) + 1)
        return words[start : start + rng.integers(0, 12)]

    for family, templates in enumerate(TEMPLATES.values(), 1):
        for row in range(ROWS_PER_FAMILY):
            notice = words_of(templates[row % len(templates)])
            kept = [w for w in notice if rng.random() > 0.05] if row % 3 else notice
            yield [*around(), *kept, *around()], family
            yield [*around(), *rng.permutation(notice).tolist(), *around()], 0
            yield around(), 0


def train_classifier(texts: list[str]) -> LicenseClassifier:
    """Fit on labelled paragraphs made with stretches of plain text; every fifth row is for calibration."""
    rng = np.random.default_rng(11)
    rows = list(_labelled([words_of(t) for t in texts] or [[]], rng))
    common = {gram for templates in TEMPLATES.values() for t in templates for gram in _grams(words_of(t))}
    columns = {gram: k for k, gram in enumerate(sorted(common, key=str), 1)}
    x, y = np.zeros((len(rows), len(columns) + 1)), np.eye(len(FAMILIES))[[family for _, family in rows]]
    for row, (words, _) in enumerate(rows):
        known = [columns[gram] for gram in _grams(words) if gram in columns]
        x[row, known] = 1 / np.sqrt(max(len(known), 1))
    x[:, 0] = 1
    held = np.arange(len(rows)) % 5 == 0
    weights = np.zeros((x.shape[1], len(FAMILIES)))

    def chances(scores: np.ndarray) -> np.ndarray:
        powers = np.exp(scores - scores.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)

    for _ in range(400):
        slope = x[~held].T @ (chances(x[~held] @ weights) - y[~held]) / (~held).sum()
        weights -= 8 * (slope + 1e-5 * weights)
    scores = x[held] @ weights
    loss = {t: -np.log((chances(scores / t) * y[held]).sum(1) + 1e-12).mean() for t in np.geomspace(0.2, 5, 30)}
    return LicenseClassifier(columns, weights, float(min(loss, key=loss.get)))


def fit_on_corpus(docs: DataFrame, text: str = "text") -> LicenseClassifier:
    """Train with one stretch of text for each of ``SAMPLE_STRETCHES`` hash classes."""
    stretch = docs.where(F.length(text) > 0).select(F.substring(text, 1, 300).alias("stretch"))
    drawn = stretch.groupBy(F.pmod(F.xxhash64("stretch"), F.lit(SAMPLE_STRETCHES))).agg(F.min("stretch"))
    return train_classifier(sorted(row[1] for row in drawn.collect()))


def scan_licenses(docs: DataFrame, text: str = "text", classifier: LicenseClassifier | None = None) -> DataFrame:
    """Add ``licenses``: an array of (line, family, chance).

    The line is the one on which the notice starts, counted from 0.

    A column of that name in the input is replaced.
    """
    model = classifier or fit_on_corpus(docs, text)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def notices(value: str | None) -> list[dict]:
            return [dict(zip(("line", "family", "chance"), notice)) for notice in model.notices(value or "")]

        for batch in batches:
            yield pd.Series([notices(value) for value in batch])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("licenses", F.pandas_udf(scan, "array<struct<line:int,family:string,chance:double>>")(F.col(text)))
