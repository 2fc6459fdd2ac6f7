"""Physical lines of landed files, with a total order inside each file.

Framing needs every line's position, but never needs a whole file in one
task: lines are grouped into chunks (an input split, or a fixed run of line
numbers) and ordered inside each chunk. The columns are

    file_id  the file's identity (any orderable type)
    chunk    long, increasing through the file
    ord      long, increasing through a chunk
    line     the line's text without its LF; a CR of a CRLF line stays

and, for files read as text, ``file_size``: the file's size in bytes, from which
framing sees that the reader dropped a byte-order mark; -1 for compressed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines per chunk when lines come from a table with line numbers. It bounds
# the rows of one window partition (a few MB of text); the chunk table has
# lines/CHUNK_LINES rows, and a file's chunks are ordered in one task.
CHUNK_LINES = 32768

# Files that Spark decompresses by their name, so that their size tells nothing about their text.
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd|xz)$"


def text_size() -> Column:
    """Bytes of the text file that a row was read from; -1 when it is compressed."""
    compressed = F.col("_metadata.file_name").rlike(_COMPRESSED)
    return F.when(compressed, F.lit(-1).cast("long")).otherwise(F.col("_metadata.file_size"))


def file_name(path: Column, root: str) -> Column:
    """A file's path relative to ``root``, as the file system spells it.

    ``path`` is ``_metadata.file_path``, in which special characters are encoded.
    """
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^([a-zA-Z0-9]+:)?/*" + _regex_quote(_strip_scheme(root).strip("/")) + "/", "")


def lines_from_table(file_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines from a table ``(file_id, line_no, line[, part_time])``.

    ``line_no`` is the 1-based position of the line in its file. Rows that are
    equal in ``(file_id, line_no)`` are copies; framing keeps one of them.
    """
    extra = [c for c in ("part_time",) if c in file_lines.columns]
    return file_lines.select(
        "file_id",
        # Chunk 0 holds the file's first line, which framing relies on.
        F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long").alias("chunk"),
        F.col("line_no").cast("long").alias("ord"),
        "line",
        *extra,
    )


def read_text_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of the plain files under ``root``, split into parallel tasks.

    Files are read with the text source and LF as the only line separator, so
    CRs stay in the text. Each split is a chunk: its block start orders chunks
    within a file and a monotonically increasing id, taken straight after the
    scan, orders lines within a split. ``file_id`` is the file's path relative
    to ``root`` and ``part_time`` comes from its ``part_time=<key>`` directory.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    df = reader.text(paths if paths else root)
    base = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(F.regexp_replace(path, r"^file:(//)?", ""), "^" + _regex_quote(_strip_scheme(base)), "")
    return df.select(
        rel.alias("file_id"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("ord"),
        F.col("value").alias("line"),
        F.regexp_extract(path, r"part_time=([^/]*)/", 1).alias("part_time"),
        text_size().alias("file_size"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, part_time, bytes)`` of every file under ``root``, from the listing only.

    The binary-file source reads a file's bytes only when its ``content``
    column is used, so this is a parallel directory listing.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select(
        "path",
        F.regexp_extract("path", r"part_time=([^/]*)/", 1).alias("part_time"),
        F.col("length").alias("bytes"),
    )


def _strip_scheme(p: str) -> str:
    if p.startswith("file://"):
        return p[len("file://"):]
    if p.startswith("file:"):
        return p[len("file:"):]
    return p


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)
