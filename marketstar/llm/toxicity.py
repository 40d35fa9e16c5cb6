"""Toxicity scores from a string-kernel support vector machine that reads words letter by letter.

Two words are alike in as far as they share subsequences of three letters, each
counted less the more letters it skips.  So ``i.d.i.o.t`` and ``idiooot`` stay
close to ``idiot``, and so do its inflections.  Letters written apart are read
as one word, and digits as the letters they stand for.

The machine is trained on labelled texts, of which only the whole text's label
is known: the worst word of a toxic text is taken as its insult, no word of a
clean one, and choosing the worst words and fitting alternate.  The kernel is
approximated with Nystroem landmarks, a fixed number of training words.  As the
kernel is a sum over subsequences, the fitted machine folds into one weight for
each of them, and scoring a text is one pass of table lookups.

A text's score is the chance that it is toxic given its worst word, fitted on
texts that the machine did not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOXIC_TEXTS, CLEAN_TEXTS = 1500, 4500  # most labelled texts that are read for training
LONGEST_TEXT = 10_000  # characters of a text used for training
LANDMARKS = 240
ROUNDS = 4
DECAY, REACH = 0.6, 5  # a subsequence of three letters spans up to REACH + 1
_BLOCK = 400_000

# Classes of characters: 0 ends a word, 1 to 26 are letters, then other letters and signs.
_KINDS = 40
_CLASS = np.full(0x10000, _KINDS - 1, np.uint8)
_CLASS[0xC0:] = 27 + np.arange(0xC0, 0x10000) % 12
_CLASS[[*range(9, 14), 32]] = 0
_CLASS[97:123] = np.arange(1, 27)
for _sign, _letter in zip("0134578@$", "oieastbas"):
    _CLASS[ord(_sign)] = ord(_letter) - 96


def _pieces(text: str) -> Iterator[str]:
    """A text in parts of bounded length, cut between words where there are any."""
    start = 0
    while len(text) - start > _BLOCK:
        cut = max(text.rfind(" ", start, start + _BLOCK), text.rfind("\n", start, start + _BLOCK)) + 1
        cut = cut if cut > start else start + _BLOCK
        yield text[start:cut]
        start = cut
    yield text[start:]


def _classes(text: str) -> np.ndarray:
    """The classes of a text's characters, with the gaps between letters that stand alone left out."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _CLASS[np.minimum(points, 0xFFFF)]
    space = kinds == 0
    # A lone letter has a space on both sides; a space between two of them goes.
    alone = np.zeros(len(kinds), bool)
    alone[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    between = np.zeros(len(kinds), bool)
    between[1:-1] = space[1:-1] & alone[:-2] & alone[2:]
    return kinds[~between]


def words_of(text: str) -> set[bytes]:
    """A text's distinct words, as strings of classes."""
    return set(_classes(text).tobytes().split(b"\0")) - {b""}


def _subsequences(kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shape of a subsequence, its number and its weight at every place; none crosses a word's end."""
    count = len(kinds)
    padded = np.concatenate((kinds, np.zeros(REACH, np.uint8))).astype(np.int32)
    ends = np.where(padded[1:] == 0, np.arange(1, len(padded), dtype=np.int32), np.int32(len(padded)))
    room = np.minimum.accumulate(ends[::-1])[::-1][:count] - np.arange(count, dtype=np.int32)
    first, second = padded[:count] * _KINDS**2, padded * _KINDS
    for last in range(2, REACH + 1):
        weight = (room >= last) * np.float32(DECAY**last)
        tail = first + padded[last : last + count]
        for middle in range(1, last):
            yield tail + second[middle : middle + count], weight


def _starts(kinds: np.ndarray) -> np.ndarray:
    """The places right before each word."""
    return np.flatnonzero((kinds[:-1] == 0) & (kinds[1:] != 0))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """What a word of distinct letters would give with itself, rooted."""
    spans = np.arange(2, REACH + 1)
    return np.sqrt(np.maximum(lengths[:, None] + 2 - spans, 0) @ ((spans - 1) * DECAY ** (2.0 * spans)) + 1e-9)


def word_sums(kinds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word the normalised sum of its subsequences' entries in ``table``."""
    starts = _starts(kinds)
    if not len(starts):
        return np.zeros((0, *table.shape[1:]), np.float32)
    total = np.zeros((len(kinds), *table.shape[1:]), np.float32)
    for number, weight in _subsequences(kinds):
        total += table[number] * weight.reshape(-1, *[1] * (table.ndim - 1))
    ends = np.flatnonzero((kinds[:-1] != 0) & (kinds[1:] == 0))
    norms = _norms(ends - starts).astype(np.float32)
    return np.add.reduceat(total, starts, axis=0) / norms.reshape(-1, *[1] * (table.ndim - 1))


def _joined(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)


def _feature_table(words: list[bytes]) -> np.ndarray:
    """One column for each word: its normalised weight of every subsequence."""
    kinds = _joined(words)
    starts = _starts(kinds)
    owner = np.searchsorted(starts, np.arange(len(kinds)), "right") - 1
    table = np.zeros((_KINDS**3, len(words)), np.float32)
    for number, weight in _subsequences(kinds):
        np.add.at(table, (number, owner), weight)
    return table / _norms(np.array([len(w) for w in words])).astype(np.float32)


@dataclass
class ToxicityModel:
    """A weight for each subsequence, and the line that turns the worst word's margin into log-odds."""

    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, text: str | None) -> float:
        """The margin of a text's worst word, no less than -1; that of a text without words is -1."""
        worst = -1.0
        for piece in _pieces(text or ""):
            sums = word_sums(_classes(piece), self.table)
            if len(sums):
                worst = max(worst, float(sums.max()) + self.bias)
        return worst

    def score(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _fit_machine(rows: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float = 2e-3) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last entry is the bias."""
    rows = np.column_stack((rows, np.ones(len(rows))))
    ridge = np.eye(rows.shape[1]) * penalty * weights.sum() / 100
    solution, before = np.zeros(rows.shape[1]), None
    for _ in range(30):
        inside = signs * (rows @ solution) < 1
        if before is not None and (inside == before).all():
            break
        part = rows[inside] * weights[inside, None]
        solution, before = np.linalg.solve(ridge + part.T @ rows[inside], part.T @ signs[inside]), inside
    return solution


def _spread(word: bytes, step: int) -> bytes:
    """A word with a sign inserted after every ``step`` letters."""
    return bytes([_KINDS - 1]).join(word[k : k + step] for k in range(0, len(word), step))


def _fit_line(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the margins, drawn slightly towards the mean."""
    rows, solution = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        pull = rows.T @ (toxic - chance) - 0.05 * solution
        solution += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.05 * np.eye(2), pull)
    return float(solution[0]), float(solution[1])


def _worst(words: set[bytes], judge: dict[bytes, float]) -> list[bytes]:
    """The worst word of a text, and those that are nearly as bad."""
    top = max(judge[w] for w in words)
    return [w for w in words if judge[w] >= top - abs(top) / 4]


def train(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Fit on labelled texts; every third one only serves to turn margins into chances.

    Without texts of both kinds every score is the smoothed share of toxic ones.
    """
    fitted = [(words_of(t), x) for k, (t, x) in enumerate(zip(texts, toxic)) if k % 3]
    bad, good = [w for w, x in fitted if x and w], [w for w, x in fitted if not x and w]
    if not bad or not good:
        odds = np.log((sum(toxic) + 0.5) / (len(toxic) - sum(toxic) + 0.5))
        return ToxicityModel(np.zeros(_KINDS**3, np.float32), 0.0, 0.0, float(odds))
    in_bad, in_good = Counter(w for words in bad for w in words), Counter(w for words in good for w in words)
    plain = sorted(in_good, key=lambda w: (-in_good[w], w))
    # How much more often a word stands in toxic texts than in clean ones.
    excess = {w: n / (1 + n) * np.log((n + 0.1) / len(bad) / ((in_good[w] + 0.1) / len(good))) for w, n in in_bad.items()}
    judge = excess
    hard: set[bytes] = set()
    for _ in range(ROUNDS):
        chosen = Counter(w for words in bad for w in _worst(words, judge))
        insults = sorted((w for w in chosen if not in_good[w]), key=lambda w: (-chosen[w], w)) or sorted(chosen)
        ordinary = [*plain[:4000], *sorted(hard - set(plain[:4000]))]
        varied = [*insults, *[_spread(w, step) for w in insults[:LANDMARKS] for step in (1, 2)]]
        third = LANDMARKS // 3
        landmarks = [*insults[:third], *varied[len(insults) :][:third], *[w for w in ordinary if w not in chosen][:third]]
        features = _feature_table(landmarks)
        values, vectors = np.linalg.eigh(word_sums(_joined(landmarks), features).astype(float))
        root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
        rows = np.concatenate([word_sums(_joined(part), features) for part in _parts([*varied, *ordinary])]) @ root
        signs = np.repeat([1.0, -1.0], [len(varied), len(ordinary)])
        times = np.array([min(in_bad[w], 20) if w in in_bad else 2 for w in varied] + [1.0] * len(ordinary))
        times[signs > 0] *= len(ordinary) / 4 / times[signs > 0].sum()
        solution = _fit_machine(rows, signs, times)
        model = ToxicityModel((features @ (root @ solution[:-1])).astype(np.float32), float(solution[-1]))
        every = sorted(in_bad.keys() | in_good.keys())
        sums = np.concatenate([word_sums(_joined(part), model.table) for part in _parts(every)])
        margins = dict(zip(every, sums.tolist()))
        judge = {w: margins[w] + excess[w] / 2 for w in in_bad}
        hard |= set(sorted(in_good, key=lambda w: (-margins[w], w))[:1000])
    rest = [(model.margin(t), x) for k, (t, x) in enumerate(zip(texts, toxic)) if not k % 3]
    model.slope, model.offset = _fit_line(np.array([m for m, _ in rest]), np.array([float(x) for _, x in rest]))
    return model


def _parts(words: list[bytes], size: int = 2000) -> Iterator[list[bytes]]:
    for low in range(0, len(words), size):
        yield words[low : low + size]


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on up to ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` labelled texts of up to ``LONGEST_TEXT`` characters.

    Each class of a hash of the labelled ids gives one, so the ids are few enough to
    be sent to where the texts are read.  Copies count once.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy(id_column).agg((F.max("toxic") > 0).alias("toxic"))
    classes = F.pmod(F.xxhash64(id_column), F.when(F.col("toxic"), F.lit(TOXIC_TEXTS)).otherwise(F.lit(CLEAN_TEXTS)))
    drawn = known.groupBy("toxic", classes.alias("class")).agg(F.min(id_column).alias(id_column))
    short = docs.select(id_column, F.col(text).alias("text")).where(F.length("text").between(1, LONGEST_TEXT))
    texts = short.join(F.broadcast(drawn), id_column).groupBy(id_column).agg(F.min(F.struct("class", "text", "toxic")).alias("row"))
    rows = sorted({r["text"]: (r["class"], r["text"], r["toxic"]) for (r,) in texts.select("row").collect()}.values())
    return train([text for _, text, _ in rows], [toxic for _, _, toxic in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``: the chance, 0 to 1, that a text is toxic.

    Whole texts are read.  A NULL, empty or blank text scores as one without any
    insult.  Repeated rows stay and score alike; an input column called ``score``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in texts:
            yield pd.Series([known.score(known.margin(value)) for value in batch], dtype=float)

    return docs.withColumn("score", score(text))
