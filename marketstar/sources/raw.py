"""Reading the raw marketplace extracts with their declared schemas.

Each extract is one Parquet table (a file or a folder of files) named after
the table inside a landing folder.  Columns are selected **by name**, so
extra columns are ignored and column order does not matter.  A missing
column, or a column whose stored type cannot be read as the declared type
without loss, fails the job instead of silently producing NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketstar.schema import RAW_SCHEMAS


class RawSchemaError(ValueError):
    """A raw extract lacks a declared column or stores it in an unreadable type."""


_INTEGRAL_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8}


def _readable_as(stored: DataType, declared: DataType) -> bool:
    """True when ``stored`` converts to ``declared`` without losing values."""
    if stored == declared:
        return True
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if type(declared) in _INTEGRAL_WIDTH and type(stored) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(declared, DecimalType) and type(stored) in _INTEGRAL_WIDTH:
        digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(stored)]]
        return declared.precision - declared.scale >= digits
    if isinstance(declared, TimestampType) and isinstance(stored, TimestampNTZType):
        return True
    return False


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise RawSchemaError(f"{table}: missing column(s) {', '.join(missing)}")
    bad = [
        f"{f.name} stored as {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in schema.fields
        if not _readable_as(stored[f.name], f.dataType)
    ]
    if bad:
        raise RawSchemaError(f"{table}: unreadable type(s): {'; '.join(bad)}")
    return df.select(
        *[
            df[f.name] if stored[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def raw_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{table}.{fmt}"


# What the CSV reader puts for an empty field without quotes; a noncharacter, so never in text.
_UNQUOTED_EMPTY = "\uffff"


def conform_text(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select ``schema``'s columns by name from an all-text table and cast them.

    An empty field is NULL, and "" is empty text.  Casts are strict: text that is not a number,
    decimal or timestamp of the declared type fails the job rather than
    turning into NULL.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise RawSchemaError(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(
        *[
            (df[f.name] if f.dataType.simpleString() == "string" else df[f.name].cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_raw(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract from ``raw_dir`` with its declared schema.

    ``fmt`` is ``parquet`` (typed files, ``<table>.parquet``) or ``csv``
    (``<table>.csv`` with a header row; every field read as text, then cast
    by name).
    """
    if fmt == "parquet":
        df = spark.read.parquet(raw_path(raw_dir, table))
        return conform(df, RAW_SCHEMAS[table], table)
    if fmt == "csv":
        text = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(raw_path(raw_dir, table, "csv"))
        )
        return conform_text(text, RAW_SCHEMAS[table], table)
    raise ValueError(f"unsupported extract format {fmt!r}")


@dataclass(frozen=True)
class RawExtracts:
    """The five raw extracts of one landing folder."""

    buyer_accounts: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    product_catalog: DataFrame
    seller_accounts: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in RAW_SCHEMAS]


def read_raw_extracts(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> RawExtracts:
    """Read all five raw extracts of a landing folder."""
    return RawExtracts(**{name: read_raw(spark, raw_dir, name, fmt) for name in RAW_SCHEMAS})
