"""Rejoin physical lines into logical CSV records, in parallel and losslessly.

Quote framing: a record ends at an LF before which the file holds an even
number of quotes; the end of the file ends the last record. Start framing: a
record starts at every line matching a pattern and at the file's first line.

Both need, for every line, a running total over all earlier lines of its
file. A window over the whole file would put a large file on one task, so the
total is taken in two levels: a running sum inside each chunk (a bounded
window) plus the sum of all earlier chunks (a small table with one row per
chunk). Records inside a chunk are then gathered where their lines already are;
only the first and the last record of each chunk, which can go on in others, are
shuffled once more. Their lines are sorted back into file order.

One stray quote can make a single record swallow the rest of a file. Such a
record is returned whole, like any other.

Spark's text reader drops a byte-order mark (U+FEFF) at the start of a file. Lines
that carry their file's size get it back: the file then holds two or three bytes
more than its lines and line ends.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from record_repair.functions.ids import quote_count, utf8_bytes
from record_repair.functions.reuse import built_once
from record_repair.functions.text import strip_final_cr
from record_repair.schema import RECORD_START_PATTERN

RECORD_COLUMNS = ["file_id", "record_no", "n_lines", "raw"]

BYTE_ORDER_MARK = "\ufeff"


def _start_flag(flagged: bool) -> Column:
    """Whether a line starts a record for start framing, unless it is the first of its file."""
    if flagged:
        return F.coalesce(F.col("start_flag"), F.lit(False))
    return F.col("line").rlike(RECORD_START_PATTERN)


def _local_pass(lines: DataFrame, carry: list[str]) -> DataFrame:
    """Drop copied lines and add running sums inside each (file, chunk).

    A line starts a record for start framing when it matches the start
    pattern, or, when ``lines`` has a boolean ``start_flag`` column, when
    that flag is set. The window is partitioned by the carry columns too
    (they are constant per file), so the chunk totals below read the very
    same shuffle instead of sorting the lines a second time.
    """
    start_flag = _start_flag("start_flag" in lines.columns)
    # The joins below drop null keys; dropped here, they leave one shuffle for all to read.
    for key in ("file_id", "chunk", *carry):
        lines = lines.where(F.col(key).isNotNull())
    w = Window.partitionBy("file_id", "chunk", *carry).orderBy("ord")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dedup = lines.withColumn("_prev", F.lag("ord").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("ord"))
    )
    first_of_file = (F.col("chunk") == 0) & (F.col("_rn") == 1)
    return (
        dedup.withColumn("_q", quote_count(F.col("line")))
        .withColumn("_b", utf8_bytes(F.col("line")) + 1)
        .withColumn("_cq", F.sum("_q").over(upto))
        .withColumn("_bb", F.coalesce(F.sum("_b").over(before), F.lit(0)))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_par", (F.col("_cq") % 2).cast("int"))
        # Parity of the quotes before the line, inside the chunk.
        .withColumn("_pb", ((F.col("_cq") - F.col("_q")) % 2).cast("int"))
        .withColumn("_even_before", F.coalesce(F.sum(1 - F.col("_par")).over(before), F.lit(0)))
        .withColumn("_odd_before", F.coalesce(F.sum("_par").over(before), F.lit(0)))
        .withColumn("_start", (start_flag & ~first_of_file).cast("int"))
        .withColumn("_cs", F.sum("_start").over(upto))
        # Offset of the latest record start so far in the chunk, for each
        # parity the chunk may begin with, and for start framing.
        .withColumn("_ls0", F.max(F.when(F.col("_pb") == 0, F.col("_bb"))).over(upto))
        .withColumn("_ls1", F.max(F.when(F.col("_pb") == 1, F.col("_bb"))).over(upto))
        .withColumn("_lss", F.max(F.when((F.col("_start") == 1) | first_of_file, F.col("_bb"))).over(upto))
        .select("file_id", "chunk", "ord", "line", "_q", "_b", "_bb", "_par", "_pb",
                "_even_before", "_odd_before", "_start", "_cs", "_ls0", "_ls1", "_lss", *carry)
    )


def _chunk_offsets(local: DataFrame, carry: list[str]) -> DataFrame:
    """One row per chunk with the totals of all earlier chunks of its file."""
    wc = Window.partitionBy("file_id", *carry).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = local.groupBy("file_id", "chunk", *carry).agg(
        F.sum("_q").alias("_Q"),
        F.sum(1 - F.col("_par")).alias("_E0"),
        F.sum("_par").alias("_E1"),
        F.sum("_b").alias("_B"),
        F.sum("_start").alias("_S"),
        F.max(F.when(F.col("_pb") == 0, F.col("_bb"))).alias("_LS0"),
        F.max(F.when(F.col("_pb") == 1, F.col("_bb"))).alias("_LS1"),
        F.max(F.when(F.col("_start") == 1, F.col("_bb"))).alias("_LSS"),
        F.min("chunk").alias("_c"),
        # Numbers of the chunk's last record, and for start framing of its first one, within the chunk.
        F.max("_even_before").alias("_N0"),
        F.max("_odd_before").alias("_N1"),
        F.min("_cs").alias("_NS"),
    )
    with_p = (
        chunks.withColumn("_P", (F.coalesce(F.sum("_Q").over(wc), F.lit(0)) % 2).cast("int"))
        .withColumn("_E", F.when(F.col("_P") == 0, F.col("_E0")).otherwise(F.col("_E1")))
        .withColumn("_ends_before", F.coalesce(F.sum("_E").over(wc), F.lit(0)))
        .withColumn("_bytes_before", F.coalesce(F.sum("_B").over(wc), F.lit(0)))
        .withColumn("_starts_before", F.coalesce(F.sum("_S").over(wc), F.lit(0)))
        .withColumn("_bytes", F.sum("_B").over(Window.partitionBy("file_id", *carry)))
    )
    # Absolute offset of the last record start in each chunk, then the
    # latest such offset over all earlier chunks.
    last_q = F.col("_bytes_before") + F.when(F.col("_P") == 0, F.col("_LS0")).otherwise(F.col("_LS1"))
    last_s = F.col("_bytes_before") + F.when(F.col("_c") == 0, F.coalesce(F.col("_LSS"), F.lit(0))).otherwise(F.col("_LSS"))
    return (
        with_p.withColumn("_lq", last_q).withColumn("_lsx", last_s)
        .withColumn("_start_q", F.max("_lq").over(wc))
        .withColumn("_start_s", F.max("_lsx").over(wc))
        .select("file_id", "chunk", *carry, "_P", "_ends_before", "_bytes_before", "_starts_before",
                "_start_q", "_start_s", "_bytes", "_N0", "_N1", "_NS", "_S")
    )


def numbered_lines(lines: DataFrame, framing: str = "quotes", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every line with the number of the record it belongs to.

    Adds ``record_no`` (from 1 in file order), ``byte_start`` (the offset of
    the line's first byte in its file, not counting a byte-order mark that the
    reader dropped) and ``record_offset`` (bytes from the start of its record to
    the line).
    """
    return _numbered(lines, framing, carry).drop("_outer", "file_size")


def _numbered(lines: DataFrame, framing: str, carry: tuple[str, ...]) -> DataFrame:
    """Numbered lines with any ``file_size``, and ``_outer``: true in the first and last record of each chunk."""
    carry = [c for c in carry if c in lines.columns]
    sized = [c for c in ("file_size",) if c in lines.columns]
    local = _local_pass(lines, carry + sized)
    offsets = _chunk_offsets(local, carry + sized)
    joined = local.join(offsets, ["file_id", "chunk", *carry, *sized])
    line = F.col("line")
    if sized:
        first = (F.col("chunk") == 0) & (F.col("_bb") == 0)
        lost_mark = first & (F.col("file_size") - F.col("_bytes")).between(2, 3)
        line = F.when(lost_mark, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    before = F.col("_bytes_before")
    if framing == "quotes":
        local_ends = F.when(F.col("_P") == 0, F.col("_even_before")).otherwise(F.col("_odd_before"))
        record_no = F.col("_ends_before") + local_ends + 1
        in_chunk = F.when(F.col("_P") == 0, F.col("_ls0")).otherwise(F.col("_ls1"))
        record_start = F.coalesce(before + in_chunk, F.col("_start_q"))
        outer = (local_ends == 0) | (local_ends == F.when(F.col("_P") == 0, F.col("_N0")).otherwise(F.col("_N1")))
    elif framing == "start":
        record_no = F.col("_starts_before") + F.col("_cs") + 1
        record_start = F.coalesce(before + F.col("_lss"), F.col("_start_s"))
        outer = F.col("_cs").isin(F.col("_NS"), F.col("_S"))
    else:
        raise ValueError(f"unknown framing {framing!r}; use 'quotes' or 'start'")
    byte_start = before + F.col("_bb")
    return joined.select(
        "file_id", "chunk", "ord", line.alias("line"),
        record_no.cast("long").alias("record_no"),
        byte_start.cast("long").alias("byte_start"),
        (F.col("_b") - 1).cast("long").alias("line_bytes"),
        (byte_start - F.coalesce(record_start, F.lit(0))).cast("long").alias("record_offset"),
        *carry, *sized,
        outer.alias("_outer"),
    )


@built_once
def _whole_columns(framing: str, flagged: bool, *constant: str) -> tuple[Column, Column, list[Column], list[Column]]:
    """What :func:`_numbered_whole` selects: complete lines, whether one is a copy, sizes, and numbers.

    ``flagged`` lines say where records start; ``constant`` names the columns that are constant per file.
    """
    in_file = Window.partitionBy("file_id").orderBy("ord")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    complete = reduce(and_, [F.col(c).isNotNull() for c in ("file_id", "chunk", *constant)])
    copy = F.lag("ord").over(in_file).eqNullSafe(F.col("ord"))
    if framing == "quotes":
        seen = F.sum(quote_count(F.col("line"))).over(upto) % 2 == 0
    else:
        seen = _start_flag(flagged)
    size = utf8_bytes(F.col("line")) + 1
    placed = [
        *map(F.col, ("file_id", "chunk", "ord", "line", *constant)), size.alias("_b"), seen.alias("_seen"),
        F.coalesce(F.sum(size).over(before), F.lit(0)).alias("byte_start"),
        F.sum(size).over(Window.partitionBy("file_id")).alias("_bytes"),
    ]
    first = F.col("byte_start") == 0
    # A record ends with a line up to which quotes balance, or starts with one that is marked.
    number = F.count_if("_seen").over(before) if framing == "quotes" else F.count_if(F.col("_seen") & ~first).over(upto)
    line = F.col("line")
    if "file_size" in constant:
        lost_mark = first & (F.col("file_size") - F.col("_bytes")).between(2, 3)
        line = F.when(lost_mark, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    numbered = [
        *map(F.col, ("file_id", "chunk", "ord")), line.alias("line"), (number + 1).alias("record_no"), F.col("byte_start"),
        (F.col("_b") - 1).cast("long").alias("line_bytes"), *map(F.col, constant),
    ]
    return complete, copy.alias("_copy"), placed, numbered


def _numbered_whole(lines: DataFrame, framing: str, carry: tuple[str, ...]) -> DataFrame:
    """Numbered lines of files that are one chunk each, so that no totals of earlier chunks are needed."""
    if framing not in ("quotes", "start"):
        raise ValueError(f"unknown framing {framing!r}; use 'quotes' or 'start'")
    columns = lines.columns
    constant = [c for c in (*carry, "file_size") if c in columns]
    complete, copy, placed, numbered = _whole_columns(framing, "start_flag" in columns, *constant)
    unique = lines.where(complete).select("*", copy).where("NOT _copy")
    return unique.select(*placed).select(*numbered)


def in_one_chunk(lines: DataFrame) -> bool:
    """True when no file of ``lines`` was split, which lets :func:`frame_records` take a shorter way."""
    return lines.where("chunk > 0").isEmpty()


@built_once
def _gathered_lines(*constant: str) -> list[Column]:
    """The lines of a record and their place, with the first value of ``constant`` columns."""
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("chunk", "ord", "line"))).alias("_parts"),
        F.min("byte_start").alias("first_byte"),
        F.max(F.col("byte_start") + F.col("line_bytes")).alias("last_byte"),
        *[F.first(c).alias(c) for c in constant],
    ]


@built_once
def _joined_lines(*carry: str) -> list[Column]:
    """The columns of :func:`frame_records` from gathered lines."""
    raw = strip_final_cr(F.array_join(F.transform("_parts", lambda p: p["line"]), "\n"))
    return [
        *map(F.col, ("file_id", "record_no", "n_lines")),
        raw.alias("raw"),
        F.col("_parts")[0]["ord"].alias("first_ord"),
        *map(F.col, ("first_byte", "last_byte", *carry)),
    ]


def frame_records(
    lines: DataFrame, framing: str = "quotes", carry: tuple[str, ...] = ("part_time",), one_chunk: bool = False
) -> DataFrame:
    """Logical records of the files in ``lines``.

    Columns: file_id, record_no, n_lines, raw, plus first_ord (the position of
    the record's first line), first_byte and last_byte (offset of the LF that
    ends its last line) and any ``carry`` columns, which must be constant per
    file. ``raw`` is all of the record's lines joined by LF without one final
    CR, however long: a record that does not fit one row fails the job.

    ``one_chunk`` says that every file is one chunk (see :func:`in_one_chunk`). The
    records are the same, from a plan a fraction of the size, which matters when
    many small sets of files are framed one after another.
    """
    numbered = _numbered_whole(lines, framing, carry) if one_chunk else _numbered(lines, framing, carry)
    columns = numbered.columns
    carry = [c for c in carry if c in columns]
    sized = [c for c in ("file_size",) if c in columns]

    def gathered(part: DataFrame, *keys: str) -> DataFrame:
        return part.groupBy("file_id", "record_no", *keys).agg(*_gathered_lines(*[c for c in carry if c not in keys]))

    if one_chunk:
        grouped = gathered(numbered)
    else:
        # By all columns that the lines are dealt out by, so that they stay where they are.
        inner = gathered(numbered.where(~F.col("_outer")), "chunk", *carry, *sized).drop("chunk", *sized)
        grouped = inner.unionByName(gathered(numbered.where("_outer")))
    return grouped.select(*_joined_lines(*carry))
