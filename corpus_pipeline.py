"""Prepare a text corpus for training: judge, deduplicate, mask, mix, tokenize.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns what it keeps of ``docs``, with the columns of the documents table; the
last one returns the token ids, with each document's ``place`` in the mixed
order.  Sort by it to read them in that order.  :func:`run` writes every stage as Parquet to
the session's shared folder and reads it again for the next one, so that a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import queries
from marketstar.llm.byte_bpe import encode_documents
from marketstar.llm.near_duplicates import near_duplicate_groups
from marketstar.llm.personal_data import mask_personal_data
from marketstar.llm.source_mixing import in_mixed_order, mix_sources
from marketstar.session import work_root


def _place() -> Column:
    """A row's place in the files of one write: the file's numbers and the row in it."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    return F.struct(
        number(r"^part-(\d+)").alias("part"),
        number(r"-c(\d+)\.").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, judged against the labelled good ones."""
    return queries.quality_of(spark, docs, folder).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by their place in the files that ``docs`` is read from,
    as ids may be NULL or repeat.
    """
    place = F.col("__place")
    key = F.shiftleft(place["part"], 41) + F.shiftleft(place["file"], 32) + place["row"]
    rows = docs.withColumn("__place", _place()).withColumn("__row", key).drop("__place")
    groups = near_duplicate_groups(rows, id_column="__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row")
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first)
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return queries.with_text_length(mask_personal_data(docs)).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that follows the sources' target weights throughout."""
    return in_mixed_order(mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and its place.

    ``docs`` is read from files written in order.  Reading does not keep that
    order, so it is taken from the files.
    """
    placed = docs.select("doc_id", "source", "lang", "text", _place().alias("place"))
    return encode_documents(placed, queries.rank_path()).select("doc_id", "source", "lang", "n_tokens", "ids", "place")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_private_spans),
    ("source mixing", mix_by_weight),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the last one's rows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    written = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
