"""File-level reports: inventory, quote balance, redelivery, split exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair.functions.ids import quote_count
from record_repair.plans import landing


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Lines, bytes, records and CRLF lines of every plain file, zeros when empty."""
    n = landing.numbered(spark, root)
    per_file = n.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("line_bytes") + 1).cast("long").alias("bytes"),
        F.max("record_no").alias("records"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
    )
    files = landing.plain_files(spark, root).select("file_id", "part_time", "feed")
    out = files.join(per_file, "file_id", "left")
    return out.select(
        "file_id", "part_time", "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "bytes", "records", "crlf_lines")],
    )


def unbalanced_quote_files(spark: SparkSession, root: str) -> DataFrame:
    """Files with an odd number of quotes and where their open tail starts.

    With an odd total, the last quote-framed record is exactly the tail that
    stays inside an open quote, so one aggregate per file over records finds
    it without ordering the file's lines in one task.
    """
    r = landing.records(spark, root)
    per_file = r.groupBy("file_id").agg(
        F.sum(quote_count(F.col("raw"))).alias("_quotes"),
        F.max_by(F.struct("first_ord", "n_lines"), "record_no").alias("_last"),
        F.first("part_time").alias("part_time"),
    )
    return per_file.where(F.col("_quotes") % 2 == 1).select(
        "file_id", "part_time",
        F.col("_last.first_ord").alias("first_open_line"),
        F.col("_last.n_lines").alias("tail_lines"),
    )


def _fingerprint_aggs() -> list:
    # Two position-dependent 64-bit hashes per line, summed as 32-bit halves
    # so the sums never overflow; equal files give equal sums.
    h1 = F.xxhash64(F.col("ord"), F.col("line"))
    h2 = F.xxhash64(F.lit("redelivery"), F.col("line"), F.col("ord"))
    aggs = []
    for i, h in enumerate((h1, h2)):
        aggs.append(F.sum(F.shiftright(h, 32) + F.lit(2 ** 31)).alias(f"_h{i}hi"))
        aggs.append(F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"_h{i}lo"))
    return aggs


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines equal those of an earlier file, line for line.

    Files are grouped by a content fingerprint (an order-aware hash sum over
    lines, computed by one aggregate per file), and each candidate is then
    checked line by line against the earliest file of its group with a join
    on line number, so a hash collision can never report a false match.
    """
    n = landing.numbered(spark, root).select("file_id", "ord", "line")
    fp = n.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"), *_fingerprint_aggs())
    files = landing.plain_files(spark, root).select("file_id", "part_time", "arrived_at")
    fp = fp.join(files, "file_id")
    key = ["_lines", "_h0hi", "_h0lo", "_h1hi", "_h1lo"]
    # The earliest file of each content is found in every task before the shuffle.
    earliest = fp.groupBy(*key).agg(F.min(F.struct("arrived_at", "file_id")).alias("_earliest")).select(
        *key, F.col("_earliest.file_id").alias("_first"), F.col("_earliest.arrived_at").alias("_first_at")
    )
    cand = fp.join(earliest, key).where(F.col("file_id") != F.col("_first"))
    pairs = cand.select("file_id", F.col("_first").alias("original_id"), "_lines")
    a = n.alias("a")
    b = n.select(F.col("file_id").alias("original_id"), F.col("ord").alias("ord"), F.col("line").alias("oline"))
    matched = (
        a.join(pairs, "file_id")
        .join(b, ["original_id", "ord"])
        .where(F.col("line") == F.col("oline"))
        .groupBy("file_id", "original_id", "_lines")
        .agg(F.count(F.lit(1)).alias("_same"))
        .where(F.col("_same") == F.col("_lines"))
    )
    out = matched.join(cand.select("file_id", "part_time", "arrived_at", "_first_at"), "file_id")
    delay = F.timestamp_diff("SECOND", F.col("_first_at"), F.col("arrived_at"))
    return out.select("file_id", "original_id", "part_time", delay.cast("long").alias("delay_seconds"))


SPLIT_SIZES = (16384, 1048576, 134217728)


def split_boundary_exposure(spark: SparkSession, root: str, sizes: tuple[int, ...] = SPLIT_SIZES) -> DataFrame:
    """Records a naive line reader could break at each split size.

    A multi-line record is exposed at size s when a multiple of s falls in
    (first byte, last LF], i.e. when floor(last / s) > floor(first / s).
    """
    r = landing.records(spark, root)
    multi = F.col("n_lines") > 1
    aggs = [F.count(F.lit(1)).alias("records")]
    for s in sizes:
        crosses = F.floor(F.col("last_byte") / s) > F.floor(F.col("first_byte") / s)
        aggs.append(F.count_if(multi & crosses).alias(f"e{s}"))
    wide = r.agg(*aggs)
    stack = ", ".join(f"CAST({s} AS BIGINT), records, e{s}" for s in sizes)
    return wide.selectExpr(f"stack({len(sizes)}, {stack}) AS (split_bytes, records, exposed)")


def framing_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Files where quote framing and line-start framing cut records differently.

    Both framings cover the same lines in order, so their record sequences
    differ exactly when their sets of record-start lines differ.
    """
    q = landing.records(spark, root, "quotes").select("file_id", F.col("first_ord").alias("line_no"))
    s = landing.records(spark, root, "start").select("file_id", F.col("first_ord").alias("line_no"))
    qc = q.groupBy("file_id").agg(F.count(F.lit(1)).alias("quote_records"))
    sc = s.groupBy("file_id").agg(F.count(F.lit(1)).alias("start_records"))
    diff = (
        q.withColumn("_q", F.lit(1))
        .join(s.withColumn("_s", F.lit(1)), ["file_id", "line_no"], "full_outer")
        .where(F.col("_q").isNull() | F.col("_s").isNull())
        .groupBy("file_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    return diff.join(qc, "file_id").join(sc, "file_id").select(
        "file_id", "quote_records", "start_records", "first_line"
    )


def reconcile_declared_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files whose declared record count differs from the records recovered."""
    from record_repair.plans import zipped

    plain = landing.records(spark, root).groupBy("file_id").agg(F.max("record_no").alias("_rec"))
    zips = zipped.zipped_records(spark, root).groupBy("file_id").agg(F.count(F.lit(1)).alias("_rec"))
    recovered = plain.unionByName(zips)
    files = landing.landing_files(spark, root).where(F.col("declared_records").isNotNull())
    j = files.join(recovered, "file_id", "left").withColumn("recovered", F.coalesce("_rec", F.lit(0)).cast("long"))
    return j.where(F.col("recovered") != F.col("declared_records")).select(
        "file_id", "feed", "declared_records", "recovered",
        (F.col("recovered") - F.col("declared_records")).alias("diff"),
    )


_PLAIN_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT fl.file_id, fl.line_no, fl.line, fl.part_time
  FROM file_lines fl SEMI JOIN landing_files lf ON fl.file_id = lf.file_id AND lf.codec = 'none')
"""

# Check SQL (DuckDB): files with an odd number of quotes and their open tail.
UNBALANCED_QUOTE_FILES_SQL = _PLAIN_LINES_SQL + """,
c AS (SELECT *, sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
      FROM l),
t AS (SELECT file_id, any_value(part_time) AS part_time, max(cq) AS total, max(line_no) AS last_line,
             coalesce(max(line_no) FILTER (WHERE cq % 2 = 0), 0) AS last_even
      FROM c GROUP BY file_id)
SELECT file_id, part_time, CAST(last_even + 1 AS BIGINT) AS first_open_line,
       CAST(last_line - last_even AS BIGINT) AS tail_lines
FROM t WHERE total % 2 = 1
"""

# Check SQL (DuckDB): files identical line for line to an earlier file. The
# whole text of a file (its lines joined by LF, which no line holds) and
# its line count identify its content exactly.
REDELIVERED_FILES_SQL = _PLAIN_LINES_SQL + """,
c AS (SELECT file_id, count(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS body FROM l GROUP BY file_id),
f AS (SELECT c.*, lf.arrived_at, lf.part_time FROM c JOIN landing_files lf ON lf.file_id = c.file_id),
o AS (SELECT *, first_value(file_id) OVER w AS original_id, first_value(arrived_at) OVER w AS original_at
      FROM f WINDOW w AS (PARTITION BY lines, body ORDER BY arrived_at, file_id))
SELECT file_id, original_id, part_time, CAST(date_diff('second', original_at, arrived_at) AS BIGINT) AS delay_seconds
FROM o WHERE file_id <> original_id
"""


FILE_INVENTORY_SQL = landing.RECORDS_SQL + r"""
, per_file AS (
  SELECT file_id, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
         count(*) FILTER (ends_with(line, chr(13))) AS crlf_lines
  FROM l GROUP BY file_id),
found AS (SELECT file_id, count(*) AS records FROM records GROUP BY file_id)
SELECT file_id, part_time, feed, coalesce(lines, 0) AS lines, coalesce(bytes, 0) AS bytes,
       coalesce(records, 0) AS records, coalesce(crlf_lines, 0) AS crlf_lines
FROM landing_files LEFT JOIN per_file USING (file_id) LEFT JOIN found USING (file_id) WHERE codec = 'none'
"""

SPLIT_BOUNDARY_EXPOSURE_SQL = landing.RECORDS_SQL + r"""
, placed AS (
  SELECT *, sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no) AS upto FROM n),
spans AS (
  SELECT count(*) AS n_lines, min(upto - strlen(line) - 1) AS first, max(upto) - 1 AS last
  FROM placed GROUP BY file_id, record_no)
SELECT split_bytes, count(*) AS records,
       count(*) FILTER (n_lines > 1 AND last // split_bytes > first // split_bytes) AS exposed
FROM spans, (VALUES (16384::BIGINT), (1048576), (134217728)) s(split_bytes) GROUP BY split_bytes
"""
