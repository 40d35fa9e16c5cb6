"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed; of each ``WINDOW`` successive
hashes the smallest is kept, the rightmost of equals, with its position.  Two
texts that share a passage of at least ``GRAM + WINDOW - 1`` code points
therefore always share a fingerprint entry.  A text shorter than a run is
hashed whole; an empty or NULL text has no entries.  Equal texts have equal
fingerprints.

A fingerprint is binary: for each entry the position and the hash, both as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.char_tagger import code_points
from marketstar.llm.shingles import mix

GRAM, WINDOW = 12, 64
_U = np.uint64
_LOW = _U(0xFFFFFFFF)


def gram_hashes(points: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of code points, by Horner's rule over the whole text at once."""
    gram = min(gram, len(points))
    count = len(points) - gram + 1 if gram else 0
    codes, total = points.astype(np.uint64), np.zeros(count, np.uint64)
    for k in range(gram):
        total = total * _U(0x9E3779B97F4A7C15) + codes[k : k + count] + _U(1)
    return mix(total) >> _U(32)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the kept hashes, ascending."""
    if not len(hashes):
        return np.empty(0, np.int64)
    smallest = (hashes << _U(32)) | (_LOW - np.arange(len(hashes), dtype=np.uint64))  # of equals the last is smaller
    window, reach = min(window, len(hashes)), 1
    while reach < window:
        step = min(reach, window - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    kept = (_LOW - (smallest & _LOW)).astype(np.int64)
    return kept[np.concatenate(([True], kept[1:] != kept[:-1]))]


def fingerprint(text: str | None) -> bytes:
    hashes = gram_hashes(code_points(text or ""))
    kept = winnow(hashes)
    return np.stack([kept, hashes[kept].astype(np.int64)], axis=1).astype("<u4").tobytes()


def _hash_set(entries: bytes) -> np.ndarray:
    return np.unique(np.frombuffer(entries, "<u4")[1::2])


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("binary")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return compute(text)


def _alike(x: np.ndarray, y: np.ndarray) -> float:
    common = len(np.intersect1d(x, y, assume_unique=True))
    every = len(x) + len(y) - common
    return common / every if every else 1.0


def likeness(left: Column | str, right: Column | str) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1; two empty ones are alike."""

    @F.pandas_udf("double")
    def compute(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(_hash_set(x), _hash_set(y)) for x, y in zip(a, b)], dtype=float)

    return compute(left, right)


def compare_fingerprints(text: Column | str, edited: Column | str, other: Column | str) -> Column:
    """The fingerprints of a text and its edited version, and its likeness to that and to another text.

    A struct of ``own``, ``edited``, ``near_edited`` and ``near_other``, as :func:`fingerprint_of`
    and :func:`likeness` give them.  The texts are large, so they go to Python once and are
    taken up row by row.
    """
    fields = {"own": pa.binary(), "edited": pa.binary(), "near_edited": pa.float64(), "near_other": pa.float64()}

    def compare(*texts: pa.Scalar) -> tuple:
        own, changed, third = (fingerprint(t.as_py()) for t in texts)
        mine = _hash_set(own)
        return own, changed, _alike(mine, _hash_set(changed)), _alike(mine, _hash_set(third))

    @F.arrow_udf("own binary, edited binary, near_edited double, near_other double")
    def compute(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        columns = list(zip(*map(compare, a, b, c))) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(columns, fields.values())], list(fields))

    return compute(text, edited, other)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row, replacing a column of that name."""
    return docs.withColumn("fingerprint", fingerprint_of(text))
