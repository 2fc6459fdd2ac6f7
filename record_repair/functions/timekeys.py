"""Partition keys of a time range, as Spark expressions and for parameters.

A range is half-open ``[start, end)`` and is stepped by an hour when the
grain is exactly ``'hour'`` and by a day otherwise. Steps run from ``start``
itself, aligned or not, and keys are formatted in ``start``'s own offset as
``yyyyMMddHH`` or ``yyyyMMdd``. Bounds are ISO-8601 dates or date-times with a
``T``, optional seconds and fraction, and an optional ``Z`` or offset; without
an offset they are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def parse_bound(c: Column) -> Column:
    """struct(local timestamp_ntz, offset seconds, instant micros); null if invalid."""
    date = F.regexp_extract(c, _ISO, 1)
    hm = F.regexp_extract(c, _ISO, 2)
    sec = F.regexp_extract(c, _ISO, 3)
    frac = F.regexp_extract(c, _ISO, 4)
    off = F.regexp_extract(c, _ISO, 5)
    text = F.concat(
        date, F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm), F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), F.substring(frac, 1, 6))),
    )
    local = F.when(c.rlike(_ISO), text.try_cast("timestamp_ntz"))
    off_digits = F.regexp_replace(off, ":", "")
    off_sec = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(off_digits, 2, 2).cast("int") * 3600 + F.substring(off_digits, 4, 2).cast("int") * 60)
    )
    struct = F.struct(local.alias("local"), off_sec.alias("off"))
    return F.when(local.isNotNull(), struct)


def _micros(local: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), local)


def range_plan(start: Column, end: Column, grain: Column) -> Column:
    """struct(valid, grain, n_keys, first_key, last_key, start_local, step_hours).

    ``valid`` is false when either bound fails to parse; ``n_keys`` counts the
    steps ``start + k * step`` that fall before ``end``.
    """
    s = parse_bound(start)
    e = parse_bound(end)
    is_hour = F.coalesce(grain == "hour", F.lit(False))
    step_h = F.when(is_hour, F.lit(1)).otherwise(F.lit(24))
    s_inst = _micros(s["local"]) - s["off"].cast("long") * 1_000_000
    e_inst = _micros(e["local"]) - e["off"].cast("long") * 1_000_000
    step_us = step_h.cast("long") * 3_600_000_000
    span = e_inst - s_inst
    n = F.when(span > 0, F.ceil(span / step_us)).otherwise(F.lit(0)).cast("int")
    last_local = F.timestamp_add("HOUR", (n - 1) * step_h, s["local"])

    def fmt(ts):
        return F.when(is_hour, F.date_format(ts, "yyyyMMddHH")).otherwise(F.date_format(ts, "yyyyMMdd"))

    valid = s.isNotNull() & e.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(is_hour, F.lit("hour")).otherwise(F.lit("day")).alias("grain"),
        F.when(valid, n).alias("n_keys"),
        F.when(valid & (n > 0), fmt(s["local"])).alias("first_key"),
        F.when(valid & (n > 0), fmt(last_local)).alias("last_key"),
        s["local"].alias("start_local"),
        step_h.alias("step_hours"),
    )


def expand_keys(plan: Column) -> Column:
    """Array of struct(seq, part_time) for a range_plan; empty when invalid."""
    n = F.coalesce(plan["n_keys"], F.lit(0))
    seqs = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    is_hour = plan["grain"] == "hour"

    def key(k):
        ts = F.timestamp_add("HOUR", k * plan["step_hours"], plan["start_local"])
        return F.struct(
            k.alias("seq"),
            F.when(is_hour, F.date_format(ts, "yyyyMMddHH")).otherwise(F.date_format(ts, "yyyyMMdd")).alias("part_time"),
        )

    return F.transform(seqs, key)


def _parse_py(text: str) -> datetime:
    if "T" not in text and len(text) > 10:
        raise ValueError(f"not an ISO date or date-time: {text!r}")
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def key_list(start: str, end: str, grain: str = "day") -> list[str]:
    """Keys of a range given as literal parameters, in visiting order."""
    s, e = _parse_py(start), _parse_py(end)
    step = timedelta(hours=1) if grain == "hour" else timedelta(days=1)
    fmt = "%Y%m%d%H" if grain == "hour" else "%Y%m%d"
    keys = []
    cur = s
    while cur < e:
        keys.append(cur.strftime(fmt))
        cur = cur + step
    return keys


def utc_date(c: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
