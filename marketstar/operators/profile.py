"""Profile of raw extracts, column by column, before anything is loaded.

Each table is read once.  Its columns are laid out as (column, value) rows and
counted by value with map-side combining, so what is shuffled grows with the
distinct values, and a value held by most rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType, TimestampType

_NUMBER = "decimal(38,2)"
_DAY = 86_400_000_000


def _value(name: str, kind: DataType) -> Column:
    """A value as (number, text), which sorts like the value itself; NULL stays NULL."""
    column = F.col(name)
    number = F.unix_micros(column) if isinstance(kind, TimestampType) else column
    is_text = isinstance(kind, StringType)
    pair = F.struct(
        (F.lit(None) if is_text else number).cast(_NUMBER).alias("number"),
        (column if is_text else F.lit(None)).cast("string").alias("text"),
    )
    return F.when(column.isNotNull(), pair)


def _written(value: Column, kind: Column) -> Column:
    """The value as text; times are UTC whatever the session's zone."""
    whole = value["number"].cast("decimal(38,0)")
    micros = whole.cast("long")
    rest = F.pmod(micros, F.lit(_DAY))
    day = F.call_function("div", micros - rest, F.lit(_DAY))
    units = lambda size: F.call_function("div", rest, F.lit(size))
    clock = F.format_string("%02d:%02d:%02d.%06d", units(3_600_000_000), units(60_000_000) % 60, units(1_000_000) % 60, rest % 1_000_000)
    moment = F.concat_ws(" ", F.date_from_unix_date(day.cast("int")).cast("string"), clock)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(kind == "text", value["text"])
        .when(kind == "time", moment)
        .when(kind == "whole", whole.cast("string"))
        .otherwise(value["number"].cast("string"))
    )


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``table``; an empty table gives rows of zeros.

    ``n`` rows, ``missing`` NULLs, ``blank`` texts of spaces only,
    ``distinct_values``, the least, greatest and most frequent value as text
    (``min_value``, ``max_value``, ``top_value``, the least at a tie) and how often
    that one occurs, ``top_count``.  Text sorts by code point.
    """
    kinds = {TimestampType: "time", LongType: "whole", DecimalType: "decimal"}
    columns = [(f.name, kinds.get(type(f.dataType), "text"), f.dataType) for f in table.schema.fields]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"), _value(c, t).alias("value")) for c, k, t in columns])
    counted = table.select(F.inline(cells)).groupBy("column_name", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    blank = F.rtrim(F.col("value")["text"]) == ""
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(~known, F.col("n"))).alias("missing"),
        F.sum(F.when(blank, F.col("n"))).alias("blank"),
        F.count_if(known).alias("distinct_values"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    every = table.sparkSession.createDataFrame([(c, k) for c, k, _ in columns], "column_name string, kind string")
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return every.join(profile, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[count(F.col(c)).alias(c) for c in ("n", "missing", "blank", "distinct_values")],
        _written(F.col("least"), F.col("kind")).alias("min_value"),
        _written(F.col("greatest"), F.col("kind")).alias("max_value"),
        _written(F.col("top")["value"], F.col("kind")).alias("top_value"),
        count(-F.col("top")["n"]).alias("top_count"),
    )
