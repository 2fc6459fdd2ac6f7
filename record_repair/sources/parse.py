"""Turn raw records into fields and bind the eleven event columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.functions.reuse import built_once
from record_repair.functions.text import split_csv_fields, unquote_fields_of
from record_repair.schema import EVENT_COLUMNS


@built_once
def _fields() -> tuple[Column, Column]:
    """The fields of ``raw`` from a one-row generator, and their number."""
    fields = unquote_fields_of(split_csv_fields("raw"))
    return F.inline(F.array(F.struct(fields.alias("fields")))), F.size("fields").cast("int")


@built_once
def named_fields(*names: str) -> list[Column]:
    """The first fields under ``names``; missing ones are ''."""
    return [F.coalesce(F.get(F.col("fields"), i), F.lit("")).alias(name) for i, name in enumerate(names)]


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fields`` (array of strings, never null) and ``n_fields`` to records.

    A comma is a separator when an even number of quotes precede it in
    ``raw``; a field enclosed in quotes loses them and its doubled quotes are
    undoubled. ``keep`` names extra input columns to carry along.
    """
    fields, n_fields = _fields()
    # The fields come out of a one-row generator: filters on the width or on
    # a field cannot be pushed below it, which would inline the split into
    # every predicate and run it several times per record.
    return records.select("*", fields).withColumn("n_fields", n_fields)


def bind_event_columns(parsed: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Name fields 1..11 by position; missing positions are ''.

    Fields past the last name are not shown, and no value is trimmed or cast.
    """
    return parsed.select(*[c for c in parsed.columns if c != "fields"], *named_fields(*columns))
