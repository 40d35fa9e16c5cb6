"""The operators applied to the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.byte_bpe import decode_documents, encode_documents
from marketstar.llm.license_scan import scan_licenses
from marketstar.llm.near_duplicates import near_duplicate_groups
from marketstar.llm.personal_data import KINDS, find_personal_data
from marketstar.llm.quality_rules import judge_quality
from marketstar.llm.repeated_passages import remove_repeated_passages
from marketstar.llm.secret_scan import PATTERNS as SECRET_PATTERNS
from marketstar.llm.secret_scan import find_secrets
from marketstar.llm.source_mixing import mix_sources
from marketstar.llm.toxicity import fit_on_labels, score_toxicity
from marketstar.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules=URL_RULES).drop("url")


def encode_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, rank_path()).drop("text"), rank_path())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count, group and whether it stays, for every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_of(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their quality verdict; documents labelled good are the trusted text."""
    return judge_quality(docs, read_table(spark, folder, "labels").where("quality = 1"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and length measures, score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_of(spark, docs, folder).drop("text")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in an order that follows the sources' target weights."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def joined_spans(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def _span_summary(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Counts by kind, digest of the pattern spans, and all spans."""
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined_spans("pattern_spans"), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
    )


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _span_summary(find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")), KINDS)


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return _span_summary(find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")), SECRET_PATTERNS)


def with_text_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` made to agree with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs removed from every document, and a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families stated in every document, with the lines that state them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    families = F.array_sort(F.array_distinct(F.transform("licenses", lambda n: n["family"])))
    return scan_licenses(docs).select("doc_id", F.concat_ws(",", families).alias("families"), "licenses")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, and whether it counts as such.

    A quarter of the ids, chosen by their checksum, is held out: their labels are
    never used for training, so that scores can be judged on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
