"""Purchase-time parsing that does not depend on the session time zone.

Order headers carry the purchase time as text.  Accepted text is ISO-8601:
``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an optional fraction, and an
optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset (no offset means UTC).
Anything else - empty text, words, day-first dates, impossible dates such as
month 13 or 30 February, seconds of 60 - is unparsable and yields NULL.

The parser is built from JVM expressions only (a regular expression and
``try_cast``), so it stays inside whole-stage code generation
and never raises on bad input, even in ANSI mode.  The offset is applied arithmetically on epoch
microseconds, and the calendar date is taken from epoch days, so the result
is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 purchase time: date, space or T, time, optional fraction, optional zone.
ISO_PURCHASE_TIME = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_purchase_instant(col: Column | str) -> Column:
    """Parse ISO purchase text into an absolute instant (TIMESTAMP) or NULL.

    One regular expression checks the shape.  The date and time are then cast
    as UTC, and an offset, which sits at a fixed position, is subtracted.
    """
    c = F.col(col) if isinstance(col, str) else col
    # At the end: "Z", "+HH:MM", "-HH:MM" or nothing.
    length = F.length(c)
    has_offset = (length >= 25) & F.substring(c, -6, 1).isin("+", "-")
    has_z = F.substring(c, -1, 1) == F.lit("Z")
    zone_length = F.when(has_offset, F.lit(6)).when(has_z, F.lit(1)).otherwise(F.lit(0))
    wall_clock = F.concat(c.substr(F.lit(1), length - zone_length), F.lit("Z")).try_cast("timestamp")
    offset_hours = F.substring(c, -5, 2).try_cast("int")
    offset_minutes = F.substring(c, -2, 2).try_cast("int")
    offset_sign = F.when(F.substring(c, -6, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_micros = offset_sign * (offset_hours.cast("long") * 3600 + offset_minutes.cast("long") * 60) * F.lit(MICROS_PER_SECOND)
    shifted = F.when(
        (offset_hours <= 23) & (offset_minutes <= 59), F.timestamp_micros(F.unix_micros(wall_clock) - offset_micros)
    )
    return F.when(c.rlike(ISO_PURCHASE_TIME), F.when(has_offset, shifted).otherwise(wall_clock))


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def purchase_date(col: Column | str) -> Column:
    """UTC date of ISO purchase text, NULL when unparsable."""
    return utc_date(parse_purchase_instant(col))


def month_key(date: Column | str) -> Column:
    """``year * 100 + month`` of a date, a compact sortable month key."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 100 + F.month(d)
