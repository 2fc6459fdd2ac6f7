"""Output rewrites of kept records, in two dialects.

``compat`` reproduces the original job's line exactly: the property has its
backslash-n tokens doubled, property and value are quoted when non-empty
without doubling inner quotes, and the source key is blanked. Such a line may
hold line breaks or unbalanced quotes. ``safe`` escapes line breaks in every
field and quotes by RFC 4180, so each record is one valid CSV line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.functions import text
from record_repair.functions.reuse import built_once
from record_repair.schema import EVENT_COLUMNS

QUOTED_COLUMNS = ("event_property", "value")
BLANKED_COLUMNS = ("source_key",)


def escape_newline_tokens(df: DataFrame, col: str = "event_property") -> DataFrame:
    return df.withColumn(col, text.escape_newline_tokens(F.col(col)))


def quote_non_empty(df: DataFrame, cols: tuple[str, ...] = QUOTED_COLUMNS) -> DataFrame:
    return df.withColumns({c: text.quote_if_non_empty(F.col(c)) for c in cols})


def blank_columns(df: DataFrame, cols: tuple[str, ...] = BLANKED_COLUMNS) -> DataFrame:
    return df.withColumns({c: F.lit("") for c in cols})


def escape_line_breaks(df: DataFrame, cols: list[str] = EVENT_COLUMNS) -> DataFrame:
    return df.withColumns({c: text.escape_line_breaks(F.col(c)) for c in cols})


def unescape_line_breaks(df: DataFrame, cols: list[str] = EVENT_COLUMNS) -> DataFrame:
    return df.withColumns({c: text.unescape_line_breaks(F.col(c)) for c in cols})


def compat_line(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    """The original job's output line for one record of event columns."""
    out = []
    for c in columns:
        v = F.col(c)
        if c == "event_property":
            v = text.quote_if_non_empty(text.escape_newline_tokens(v))
        elif c in QUOTED_COLUMNS:
            v = text.quote_if_non_empty(v)
        elif c in BLANKED_COLUMNS:
            v = F.lit("")
        out.append(v)
    return F.concat_ws(",", *out)


def safe_line(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    """One valid CSV line: escaped line breaks, RFC 4180 quotes, blank source key."""
    out = []
    for c in columns:
        if c in BLANKED_COLUMNS:
            out.append(F.lit(""))
            continue
        v = text.escape_line_breaks(F.col(c))
        out.append(text.csv_quote(v, always_if_non_empty=c in QUOTED_COLUMNS))
    return F.concat_ws(",", *out)


@built_once
def _line(dialect: str, *columns: str) -> Column:
    if dialect == "compat":
        return compat_line(columns)
    if dialect == "safe":
        return safe_line(columns)
    raise ValueError(f"unknown dialect {dialect!r}; use 'compat' or 'safe'")


def to_delimited_lines(df: DataFrame, dialect: str = "compat", columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Add ``line``, the serialised record in the chosen dialect."""
    return df.withColumn("line", _line(dialect, *columns))
