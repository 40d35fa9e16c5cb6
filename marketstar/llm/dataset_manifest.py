"""A Merkle tree over a dataset: one root that vouches for every row, and a proof for each row.

Rows of one source form a tree, in the order of their ids; the trees' roots,
in the order of the sources, form one more tree, whose root stands for the
dataset.  In a tree every three consecutive nodes become the SHA-256 of their
concatenated digests (the last run may be shorter) until one node is left.

Consecutive nodes are cut into superblocks of 3**``height``.  On the way up each
superblock is reduced to its own root, and these roots are reduced in the same
way, so a table of any size needs a few passes, each over a small fraction of
the one before.  On the way down each superblock meets the outer nodes that its
rows need, those above its root, in a cogroup: this finishes the reduction
inside the superblock, joins the inner and the outer part of every row's proof,
and folds the row's digest along it.  No task sees more than one superblock,
however large a source is, and texts are hashed where they are read.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marketstar.operators.keys import assign_dense_keys

FAN = 3
HEIGHT = 7  # levels inside a superblock
_NODE = "tree long, idx long, size long, digest string"
_OUTER = f"{_NODE}, root string, subroot string, before array<string>, after array<string>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's fields: ``-`` for NULL, else length in bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, up to its root; ``size`` counts the nodes of the whole tree."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > FAN**height and len(levels) <= height):
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + FAN])) for k in range(0, len(below), FAN)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level, the digests before and after a node's own in its run."""
    before, after = [], []
    for level in levels[:-1]:
        start = at - at % FAN
        before.append("".join(level[start:at]))
        after.append("".join(level[at + 1 : start + FAN]))
        at //= FAN
    return before, after


def _by_block(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.expr(f"idx div {FAN**height}")).groupBy("tree", "block")


def _superblock_roots(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        root = _levels(block.sort_values("idx")["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame([(key[0], key[1], -(-size // FAN**height), root)], columns=["tree", "idx", "size", "digest"])

    return _by_block(nodes.select("tree", "idx", "size", "digest"), height).applyInPandas(reduce, _NODE)


def _stages(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, their superblocks' roots, the roots of those, and so on until each tree has one."""
    stages = [nodes]
    while stages[-1].where("size > 1").limit(1).count():
        stages.append(_superblock_roots(stages[-1], height).checkpoint())
    return stages


def _with_outer_nodes(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Each node with the digests beside its way to the root; ``outer`` holds those of the superblocks."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("idx", ignore_index=True), above.iloc[0]
        levels = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height)
        inner = [_siblings(levels, at) for at in range(len(block))]
        block["root"], block["subroot"] = above["root"], above["subroot"]
        block["before"] = [[*before, *above["before"]] for before, _ in inner]
        block["after"] = [[*after, *above["after"]] for _, after in inner]
        return block.drop(columns="block")

    return _by_block(nodes, height).cogroup(outer.groupBy("tree", "idx")).applyInPandas(join, _OUTER)


def _proofs(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Each leaf's proof, and the root that its presented digest leads to along the proof."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("idx", ignore_index=True), above.iloc[0]
        levels = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height)
        proofs, folded = [], []
        for at, node in enumerate(block["presented"]):
            before, after = _siblings(levels, at)
            runs = [*zip(before, after), *zip(above["before"], above["after"])]
            for left, right in runs:
                node = _hash(left + node + right)
            folded.append(node)
            proofs.append(_hash("".join(left + right for left, right in runs)))
        return pd.DataFrame(
            {
                "id": block["id"],
                "leaf": block["digest"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _by_block(leaves, height).cogroup(outer.groupBy("tree", "idx")).applyInPandas(finish, schema)


def prove_rows(
    rows: DataFrame,
    leaf: Column,
    presented: Column | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    height: int = HEIGHT,
) -> DataFrame:
    """The id of every row with its ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` is the digest under which a row enters the manifest (see
    :func:`record_digest`), ``presented`` that of the copy to be checked, by
    default the same.  ``folded_root`` is what ``presented`` gives with the
    digests beside its way to the root, and ``verified`` whether that is the root.
    ``proof_sha256`` is the digest of those others, lowest level first.

    NULL is a source of its own and comes first; so do rows with a NULL id
    within their source.  Rows that repeat an id are leaves of their own, in the
    order of their digests.  A row alone in the dataset is its own root.  Other
    columns are not read, and an empty table gives an empty result.
    """
    given = rows.select(
        F.col(source).alias("source"),
        F.col(id_column).alias("id"),
        leaf.alias("digest"),
        (leaf if presented is None else presented).alias("presented"),
    )
    placed = assign_dense_keys(given, ["source", "id", "digest"], "place", start=0)
    spans = placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = assign_dense_keys(spans, ["source"], "tree", start=0)
    same = placed["source"].eqNullSafe(trees["source"])
    leaves = placed.join(trees, same).select(
        "tree",
        (F.col("place") - F.col("first")).alias("idx"),
        "size",
        "digest",
        "presented",
        F.col("id").cast("string").alias("id"),
    )
    lower = _stages(leaves, height)
    subroots = lower[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("idx"), F.lit(trees.count()).cast("long").alias("size"), "digest"
    )
    upper = _stages(subroots, height)
    none = F.array().cast("array<string>")
    outer = upper[-1].withColumns({"root": F.col("digest"), "subroot": F.col("digest"), "before": none, "after": none})
    for nodes in reversed(upper[:-1]):
        outer = _with_outer_nodes(nodes, outer, height)
    outer = outer.select(F.col("idx").alias("tree"), F.lit(0).cast("long").alias("idx"), "root", F.col("digest").alias("subroot"), "before", "after")
    for nodes in reversed(lower[1:-1]):
        outer = _with_outer_nodes(nodes, outer, height)
    return _proofs(leaves, outer, height).select(
        F.col("id").cast(rows.schema[id_column].dataType).alias(id_column),
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
