"""Spark's own CSV reader for many moderate files.

``multiLine`` lets quoted fields hold line breaks, at the price of one task
per file (a file is not split). For a few large files use the split-safe
framing in ``sources.framing`` instead; both give the same fields for
well-formed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from record_repair.schema import EVENT_COLUMNS


def read_multiline_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] = EVENT_COLUMNS,
    sep: str = ",",
    quote: str = '"',
) -> DataFrame:
    """The named string columns of every record under ``path``, plus ``width_ok``.

    Quotes are escaped by doubling them, never by backslash, and no space
    is trimmed. Empty fields come back as '' (Spark reads them as null).
    ``width_ok`` is false for a record whose field count differs from
    ``columns``: Spark pads or truncates such a row and keeps its raw text
    in the corrupt-record column, which is used only to tell them apart.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns]
                        + [StructField("_corrupt_record", StringType(), True)])
    df = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    # The corrupt-record column may only be read alongside data columns, so
    # it is taken in the same projection as the named fields.
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
        F.col("_corrupt_record").isNull().alias("width_ok"),
        F.col("_metadata.file_path").alias("path"),
    )
