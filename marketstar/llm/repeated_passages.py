"""Remove every byte that lies in a long string which also starts somewhere else.

The strings compared are all ``LENGTH``-byte windows of all texts.  Sorting
every suffix of the corpus would write each byte two hundred times, so the
windows are sorted by hashes, and only where that can matter:

1. Each window is filed under an anchor: the ``GRAM`` bytes inside it with the
   smallest hash.  Equal windows have equal anchors at equal places.  Successive
   windows mostly share theirs, which leaves about one row for 50 bytes.
2. Rows are brought together by anchor.  If an anchor occurs once, none of its
   windows repeats.  If the whole stretch that its windows cover occurs again,
   all of them repeat.
3. What is left are the edges of repeated passages.  Only there every window is
   hashed by itself and looked up among its equals.

Texts are compared as UTF-8 and never joined.  NULL counts as empty; texts
shorter than a window lose nothing.  Repeated rows count as separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.shingles import mix, powers
from marketstar.session import checkpoint_dir

LENGTH = 200
GRAM = 100
_U = np.uint64
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_NEAR = LENGTH - GRAM
_ADDED = ("n_bytes", "n_removed", "n_spans", "kept_text")


class _Hashes:
    """64-bit hashes of any stretches of one text."""

    def __init__(self, data: np.ndarray):
        ups, self._downs = powers(len(data) + 1)
        self._sums = np.concatenate(([_U(0)], np.cumsum(_CODES[data] * ups[:-1])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._downs[starts])


def anchors_of(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the place of the smallest, the last of equals."""
    count = len(hashes)
    packed = (hashes & ~_U(0xFFFFFFFF)) | (_U(0xFFFFFFFF) - np.arange(count, dtype=np.uint64))
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        packed, reach = np.minimum(packed[:-step], packed[step:]), reach + step
    return (_U(0xFFFFFFFF) - (packed & _U(0xFFFFFFFF))).astype(np.int64)


def _runs(text: str | None) -> tuple[np.ndarray, ...] | None:
    """First and last window of each anchor, hash of the anchor, hash of all bytes its windows cover."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) < LENGTH:
        return None
    hashes, places = _Hashes(data), np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    anchors = anchors_of(grams, _NEAR + 1)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    anchor = anchors[first]
    lengths = (anchor - first).astype(np.uint64) * _U(1000003) + (last - first).astype(np.uint64)
    around = mix(hashes.of(first, last + LENGTH) + lengths)
    return first, last, grams[anchor].astype(np.int64), around.astype(np.int64)


def _anchor_rows(texts: DataFrame) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                runs = [(key, r) for key, text in zip(part["key"], part["text"]) if (r := _runs(text)) is not None]
                if runs:
                    columns = [np.concatenate(c) for c in zip(*(r for _, r in runs))]
                    keys = np.repeat([key for key, _ in runs], [len(r[0]) for _, r in runs])
                    yield pd.DataFrame(dict(zip(("key", "first", "last", "anchor", "around"), (keys, *columns))))

    return texts.mapInPandas(read, "key long, first int, last int, anchor long, around long")


def _edge_windows(edged: DataFrame, text: str) -> DataFrame:
    """key, start and hash of every window in the ``__edges`` of each text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, value, edges in zip(batch["__key"], batch[text], batch["__edges"]):
                hashes = _Hashes(np.frombuffer(value.encode("utf-8", "replace"), np.uint8))
                starts = np.concatenate([np.arange(e["first"], e["last"] + 1) for e in edges])
                yield pd.DataFrame({"key": key, "first": starts, "window": hashes.of(starts, starts + LENGTH).astype(np.int64)})

    return edged.mapInPandas(read, "key long, first int, window long")


def repeated_windows(keyed: DataFrame, text: str) -> DataFrame:
    """``__key`` and ``__runs``: first and last start of the windows that occur elsewhere too."""
    by_anchor, by_all = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    rows = _anchor_rows(keyed.select(F.col("__key").alias("key"), F.col(text).alias("text")))
    # Counted by anchor first: rows then stay where they are, and unique anchors are gone early.
    shared = rows.select("*", F.count(F.lit(1)).over(by_anchor).alias("near")).where("near > 1")
    counted = shared.select(
        "*",
        F.count(F.lit(1)).over(by_all).alias("same"),
        F.row_number().over(by_all.orderBy("key", "first")).alias("turn"),
    ).select("*", F.min("same").over(by_anchor).alias("least"))
    # One of several equal surroundings stands for all of them where others differ from it.
    edge = (F.col("least") == 1) & (F.col("turn") == 1)
    found = counted.select("key", "first", "last", (F.col("same") > 1).alias("whole"), edge.alias("edge"))
    found = found.where("whole or edge").checkpoint()
    runs = F.collect_list(F.struct("first", "last"))
    edges = found.where("edge").groupBy(F.col("key").alias("__key")).agg(runs.alias("__edges"))
    # All columns go along, so that this join and the last one read one shuffle of the texts.
    windows = _edge_windows(keyed.join(edges, "__key"), text)
    again = windows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("window"))).where("n > 1")
    covered = found.where("whole").select("key", "first", "last").union(again.select("key", "first", F.col("first").alias("last")))
    return covered.groupBy(F.col("key").alias("__key")).agg(runs.alias("__runs"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_text`` (binary) to every row.

    Columns of these names in the input are replaced; the text column goes.
    """
    checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (*_ADDED, text)]
    keyed = docs.select(*kept, text, F.xxhash64(id_column, text).alias("__key"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for values, every in batches:
            out = []
            for value, runs in zip(values, every):
                data = (value or "").encode("utf-8", "replace")
                if runs is None or not len(runs):
                    out.append((len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, [r["first"] for r in runs], 1)
                np.add.at(change, [r["last"] + LENGTH for r in runs], -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=list(_ADDED))

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    removed = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_text binary")
    return keyed.join(repeated_windows(keyed, text), "__key", "left").select(
        *kept, removed(F.col(text), F.col("__runs")).alias("__cut")
    ).select(*kept, *[F.col(f"__cut.{c}").alias(c) for c in _ADDED])
