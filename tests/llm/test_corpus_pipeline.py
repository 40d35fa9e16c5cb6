"""Stages of the corpus pipeline on documents whose ids say little."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.rows import prose


def test_near_duplicates_are_dropped_by_row_whatever_their_ids(spark, scratch):
    texts = [" ".join(f"{word}{seed}" for word in prose(seed, 40).split()) for seed in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2])]
    rows += [(3, texts[3]), (9, texts[3]), (9, texts[4]), (5, None), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[3]), (9, texts[4]), (5, None), (None, None)]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_places_give_back_the_order_in_which_files_were_written(spark, scratch):
    ends = [900, 905, 1500, 1501, 1900, 2000]
    part = " + ".join(f"int(id >= {end})" for end in ends)
    docs = spark.range(2000).selectExpr("id doc_id", "'a' source", "'en' lang", "repeat('word ', int(id % 7)) text", f"{part} part")
    spread = docs.rdd.map(lambda row: (row.part, tuple(row)[:4])).partitionBy(len(ends), int).values()
    written = spark.createDataFrame(spread, "doc_id long, source string, lang string, text string").sortWithinPartitions("doc_id")
    written.write.option("maxRecordsPerFile", 400).parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    tokens.write.parquet(f"{scratch}/tokens")
    again = spark.read.parquet(f"{scratch}/tokens")
    assert [row.doc_id for row in again.select("doc_id").collect()] != list(range(2000))
    assert [row.doc_id for row in again.orderBy("place").select("doc_id").collect()] == list(range(2000))
