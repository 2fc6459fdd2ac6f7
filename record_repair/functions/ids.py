"""Integer-id and timestamp tests used by the event rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_id(c: Column) -> Column:
    """True when ``c`` is an optional sign and ASCII digits worth 0..2147483647.

    The regular expression is anchored with ``\\A`` and ``\\z`` so a trailing
    line feed or padding never passes; the cast then bounds the value.
    """
    shape = c.rlike(r"\A[+-]?[0-9]+\z")
    value = c.try_cast("int")
    return F.coalesce(shape & (value >= 0), F.lit(False))


def readable_timestamp(c: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or with 'T', optional .fraction and 'Z'.

    Returns a TIMESTAMP_NTZ at whole seconds, or null when the text has another
    shape or is not a real calendar date-time.
    """
    shape = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z")
    body = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    # Read without a time zone, so that hours skipped by summer time stay as they are.
    return F.when(shape, body.try_cast("timestamp_ntz"))


def event_time(c: Column) -> Column:
    """The instant that :func:`readable_timestamp` reads as UTC, with its fraction; null if unreadable."""
    whole = readable_timestamp(c)
    digits = F.rpad(F.regexp_extract(c, r"\.([0-9]{1,6})Z?\z", 1), 6, "0").cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Counted from the epoch, so that the session's time zone has no part in it.
    return F.when(whole.isNotNull(), F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, whole) + digits))


def quote_count(c: Column) -> Column:
    """Number of '\"' characters in ``c``."""
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def utf8_bytes(c: Column) -> Column:
    """Length of ``c`` encoded as UTF-8, in bytes."""
    return F.octet_length(c)
