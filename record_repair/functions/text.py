"""Text expressions: CSV field splitting and reversible line-break escaping.

Everything here is a Catalyst expression, so it runs inside the JVM and is
evaluated per row without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: after a comma, a run of characters that are neither
# comma nor quote, or a quoted span from one quote to the next (or to the end
# of the record when no quote closes it). Quotes pair up left to right, so a
# comma separates fields exactly when an even number of quotes precede it.
# Possessive quantifiers keep the match linear and free of deep recursion.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'

_UNQUOTE_SQL = """
transform({fields}, f -> CASE
  WHEN char_length(f) >= 2 AND startswith(f, '"') AND endswith(f, '"')
  THEN replace(substring(f, 2, char_length(f) - 2), '""', '"')
  ELSE f END)
"""


def split_csv_fields(raw_col: str) -> Column:
    """Raw field texts of a record, quotes still in place.

    A comma separates fields when an even number of quotes precede it.
    ``''`` gives one empty field. The record gets a leading comma so that
    every field, the first included, is one non-empty match.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), F.col(raw_col)), F.lit(FIELD_PATTERN), 1)


def unquote_fields_of(fields: Column) -> Column:
    """:func:`unquote_fields` for a column expression."""
    return F.transform(
        fields,
        lambda f: F.when(
            (F.char_length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def unquote_fields(fields_col: str) -> Column:
    """Strip one pair of enclosing quotes and undouble inner quotes.

    A field is unquoted only when it starts and ends with a quote and has at
    least two characters; any other text, stray quotes included, stays.
    """
    return F.expr(_UNQUOTE_SQL.format(fields=f"`{fields_col}`"))


def escape_line_breaks(c: Column) -> Column:
    """Backslash to two backslashes, then LF to backslash-n and CR to backslash-r."""
    doubled = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_line_breaks(c: Column) -> Column:
    """Inverse of :func:`escape_line_breaks`, scanning left to right.

    Cutting at each backslash pair first leaves pieces with only single
    backslashes, where backslash-n and backslash-r can be restored safely; the
    pieces are then joined with one backslash each.
    """
    pieces = F.split(c, r"\\\\", -1)
    restored = F.transform(
        pieces,
        lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.array_join(restored, "\\")


def escape_newline_tokens(c: Column) -> Column:
    """Each two-character backslash-n becomes two backslashes and an n."""
    return F.replace(c, F.lit("\\n"), F.lit("\\\\n"))


def quote_if_non_empty(c: Column) -> Column:
    """Wrap non-empty text in quotes without doubling inner quotes."""
    return F.when(c != "", F.concat(F.lit('"'), c, F.lit('"'))).otherwise(F.lit(""))


def csv_quote(c: Column, always_if_non_empty: bool) -> Column:
    """RFC 4180 field: quoted with doubled inner quotes when needed.

    A field is quoted when it holds a comma or a quote, and also whenever it
    is non-empty if ``always_if_non_empty`` is set.
    """
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = c.contains(",") | c.contains('"')
    if always_if_non_empty:
        needs = needs | (c != "")
    return F.when(needs, quoted).otherwise(c)


def strip_final_cr(c: Column) -> Column:
    """Remove one carriage return at the very end of the text."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def session_id(prop: Column) -> Column:
    """Characters after the first '\"sid\":\"' up to the next quote; null if absent or empty."""
    marker = '"sid":"'
    pos = F.instr(prop, marker)
    rest = prop.substr(pos + len(marker), F.length(prop))
    sid = F.substring_index(rest, '"', 1)
    return F.when((pos > 0) & (sid != ""), sid)
