"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

Two documents are linked if the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form groups.  The steps:

1. Documents with equal sets are one class; only its smallest id goes on.
2. One pass over a set gives all its minima: each hash falls into one bin and
   each bin keeps its smallest.  An empty bin borrows from a filled one chosen
   by a hash of the bin and the attempt, so equal bins borrow alike.
3. Bins are banded into bucket keys.  Small sets, for which minima say little,
   use their lowest hashes as keys instead: two similar sets always share one.
4. All members of a bucket are first compared with a few star centres: the most
   typical ones, which share buckets with the most documents, so that copies of
   one original meet it however many there are, and some drawn by a hash of
   their id.  This joins nearly all of a large group at little cost.
5. Documents that share a bucket but are still in different groups are filed
   anew, each under its shingles that the fewest of them hold.  A document needs
   no more of these than it may lack in a similar one, plus one, to meet all that
   are similar; a passage that many documents share is not among them.  All that
   meet are compared, so that no link is missed.
6. Candidates of similar size whose sketches agree are confirmed on full sets.

Empty and NULL texts have an empty set and are linked with nothing.  Rows that
repeat an id count as one document with the smallest such text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.components import connected_components
from marketstar.llm.shingles import mix, shingle_sets
from marketstar.session import ScratchFolder, checkpoint_dir

BANDS, ROWS = 32, 3
TYPICAL_CENTRES, DRAWN_CENTRES = 3, 6
_SMALL = 64  # sets up to this size are matched by their lowest hashes
_SKETCH_AGREES = 42  # of 64 bits; similarity 0.75 gives 56 on average, unrelated sets 32
_U = np.uint64
_BINS = BANDS * ROWS
_ATTEMPTS = mix(np.arange(_BINS * 4096, dtype=np.uint64).reshape(_BINS, 4096)) % _U(_BINS)


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted set, with empty bins filled from others."""
    bins = ((hashes >> _U(32)) * _U(_BINS)) >> _U(32)
    filled, first = np.unique(bins, return_index=True)
    minima, full = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    minima[filled], full[filled] = hashes[first], True
    source, empty, attempt = np.arange(_BINS), np.flatnonzero(~full), 0
    while len(empty):
        chosen = _ATTEMPTS[empty, attempt % 4096].astype(int) if attempt < 4096 else np.full(len(empty), filled[0], int)
        source[empty] = chosen
        empty, attempt = empty[~full[chosen]], attempt + 1
    return minima[source]


def bucket_keys(hashes: np.ndarray, minima: np.ndarray, percent: int) -> np.ndarray:
    """Bucket keys of one set: bands of bin minima, lowest hashes for small sets, both in between."""
    size, keys = len(hashes), []
    if size > _SMALL:
        rows = minima.reshape(BANDS, ROWS)
        band = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = mix(band * _U(0x9E3779B97F4A7C15) + rows[:, k])
        keys.append(band)
    if 100 * _SMALL >= percent * size:
        keys.append(hashes[: size - -(-percent * size // 100) + 1])
    return np.concatenate(keys).astype(np.int64)


def _sketch(minima: np.ndarray) -> int:
    """One bit from each of 64 bin minima."""
    bits = mix(minima[:64]) & _U(1)
    return int(np.packbits(bits.astype(np.uint8)).view(np.int64)[0])


def _digest(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([hashes.sum(dtype=np.uint64), mix(hashes ^ _U(0xABCDEF1234567)).sum(dtype=np.uint64)]).tobytes()


def _parities(hashes: np.ndarray) -> list[int]:
    """For each of 256 classes of hashes, whether the set holds an odd number: four words of 64 bits.

    Two sets differ in at least as many elements as their parities differ in bits.
    """
    odd = np.bincount((hashes & _U(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """id, size, digest and parities of the set, its sketch and its bucket keys.

    All that is needed of a text to find candidates, so that texts are hashed once and not shuffled for it.
    """
    columns = ["size", "digest", "parities", "sketch", "keys"]

    def of(hashes: np.ndarray) -> tuple:
        if not len(hashes):
            return 0, _digest(hashes), _parities(hashes), 0, []
        minima = bin_minima(hashes)
        keys = bucket_keys(hashes, minima, percent)
        return len(hashes), _digest(hashes), _parities(hashes), _sketch(minima), keys

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([of(s) for s in shingle_sets(texts, words)], columns=columns)

    describe.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    schema = "size long, digest binary, parities array<long>, sketch long, keys array<long>"
    return docs.withColumn("set", F.pandas_udf(describe, schema)("text")).select("id", *[f"set.{c}" for c in columns])


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of some documents, checkpointed.

    The ids are stored first.  Spark then knows how few they are, and can pick their
    texts without shuffling all others.
    """
    scratch = ScratchFolder(texts.sparkSession)
    try:
        wanted = ids.select("id").distinct()
        wanted.write.parquet(f"{scratch.path}/ids")
        wanted = texts.sparkSession.read.schema(wanted.schema).parquet(f"{scratch.path}/ids")
        return texts.join(wanted, "id", "left_semi").checkpoint()
    finally:
        scratch.remove()


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two bucket rows have similar sizes and agreeing sketches."""
    of = lambda row, name: F.col(f"{row}.{name}")
    least, greatest = F.least(of(a, "size"), of(b, "size")), F.greatest(of(a, "size"), of(b, "size"))
    agree = 64 - F.bit_count(of(a, "sketch").bitwiseXOR(of(b, "sketch")))
    return (100 * least >= percent * greatest) & ((agree >= _SKETCH_AGREES) | (least <= 2 * _SMALL))


def _shared_buckets(rows: DataFrame) -> DataFrame:
    """The rows of buckets with at least two members, and their number ``n``."""
    return rows.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")


def _candidates(filed: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of each bucket's members with its star centres."""
    typical = filed.groupBy("id").agg(F.sum("n").alias("typical"))
    members = filed.join(typical, "id").select("key", F.struct("typical", "id", "size", "sketch").alias("m"))
    part = F.pmod(F.xxhash64("m.id"), F.lit(TYPICAL_CENTRES))
    drawn = [F.min_by("m", F.xxhash64("m.id", F.lit(k))) for k in range(DRAWN_CENTRES)]
    most_typical = [F.max(F.when(part == k, F.col("m"))) for k in range(TYPICAL_CENTRES)]
    centres = members.groupBy("key").agg(
        F.array_distinct(F.array_compact(F.array(*most_typical, *drawn))).alias("centres")
    )
    stars = members.join(centres, "key").select("m", F.explode("centres").alias("c"))
    similar = stars.where((F.col("m.id") != F.col("c.id")) & _alike("m", "c", percent))
    return similar.select(F.least("m.id", "c.id").alias("a"), F.greatest("m.id", "c.id").alias("b")).distinct()


def _ungrouped(filed: DataFrame, groups: DataFrame) -> DataFrame:
    """id, group, size and sketch of the documents that share a bucket with one of another group."""
    grouped = filed.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(mixed.select("key"), "key", "left_semi").select("id", "group", "size", "sketch").distinct()


def _rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """key, id, place: each document under its rarest shingles, as many as a similar one can't all lack.

    ``place`` is a shingle's rank in its document from the rarest on.  Those that no
    other of the documents holds are counted but left out.
    """

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.iloc[low : low + 200]
                for number, own in zip(part["id"], shingle_sets(part["text"], words)):
                    yield pd.DataFrame({"key": own.astype(np.int64), "id": number, "size": len(own)})

    held = texts.select("id", "text").mapInPandas(explode, "key long, id long, size long").checkpoint()
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    document = Window.partitionBy("id")
    alone = F.col("size") - F.count(F.lit(1)).over(document)
    placed = held.join(shared, "key").withColumn("place", F.row_number().over(document.orderBy("n", "key")) + alone)
    return placed.where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("size")).select("key", "id", "place")


def _between_groups(rest: DataFrame, texts: DataFrame, parities: DataFrame, words: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of different groups that share one of their rarest shingles.

    ``texts`` are those of ``rest``.
    The first shingle that a pair shares, from the rarest on, bounds what it has in
    common, as all before it are missing in the other.  Pairs whose bound or whose
    parities rule out a link are left out where they are made.
    """
    keys = _rarest_shingles(texts, words, percent)
    bits = [F.col("parities")[k].alias(f"p{k}") for k in range(4)]
    rows = keys.join(rest.join(parities.select("id", *bits), "id"), "id").checkpoint()
    differ = sum(F.bit_count(F.col(f"x.p{k}").bitwiseXOR(F.col(f"y.p{k}"))) for k in range(4))
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
    common = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1
    enough = (100 + percent) * common >= percent * (F.col("x.size") + F.col("y.size"))
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group"))
    pairs = rows.alias("x").join(rows.alias("y"), meet & enough & _alike("x", "y", percent) & possible)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def judge(a: np.ndarray, b: np.ndarray) -> bool:
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= percent * (len(a) + len(b) - common)

        return pd.Series([judge(a, b) for a, b in zip(shingle_sets(left, words), shingle_sets(right, words))], dtype=bool)

    needed = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    both = pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        needed.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"
    )
    return both.where(similar("left", "right")).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` is
    true for that document alone.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    features = _features(texts, words, percent).checkpoint()
    sets = features.groupBy("id").agg(F.min(F.struct("size", "digest", "parities")).alias("s")).select("id", "s.*")
    classes = sets.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("first"))
    known = sets.join(classes, ["digest", "size"], "left").select(
        "id", "size", "parities", F.coalesce("first", "id").alias("first")
    ).checkpoint()
    single = features.join(known.where("id = first and size > 0").select("id"), "id", "left_semi")
    filed = _shared_buckets(single.select(F.explode("keys").alias("key"), "id", "size", "sketch")).checkpoint()
    pairs = _candidates(filed, percent).checkpoint()
    links = _confirm(pairs, texts, words, percent).checkpoint()
    rest = _ungrouped(filed, connected_components(links)).checkpoint()
    left = _texts_of(rest, texts)
    more = _between_groups(rest, left, known, words, percent).join(pairs, ["a", "b"], "left_anti").checkpoint()
    roots = connected_components(links.union(_confirm(more, left, words, percent)))
    return known.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"),
        (F.col("id") == F.coalesce("component", "first")).alias("kept"),
    )
