"""Shared stages over the landing tables: lines, records, events, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair.operators.rules import classify_events
from record_repair.sources.framing import frame_records
from record_repair.sources.lines import lines_from_table
from record_repair.sources.parse import bind_event_columns, parse_records
from record_repair.schema import EVENT_COLUMNS


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landing_files")


def plain_files(spark: SparkSession, root: str) -> DataFrame:
    return landing_files(spark, root).where(F.col("codec") == "none")


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of plain files; copies of a (file_id, line_no) row are dropped by framing."""
    plain = plain_files(spark, root).select("file_id")
    return table(spark, root, "file_lines").join(plain, "file_id", "left_semi")


def records(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    """Records of every plain file with its part_time (see frame_records)."""
    return frame_records(lines_from_table(file_lines(spark, root)), framing, carry=("part_time",))


def parsed(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    return parse_records(records(spark, root, framing))


def events(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    """Every record with n_fields, fields, raw and the eleven named columns."""
    p = parsed(spark, root, framing)
    named = [F.coalesce(F.get(F.col("fields"), i), F.lit("")).alias(c) for i, c in enumerate(EVENT_COLUMNS)]
    return p.select("file_id", "record_no", "part_time", "n_fields", "raw", "n_lines", "fields", *named)


def classified(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    return classify_events(events(spark, root, framing))


def kept(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    return classified(spark, root, framing).where(F.col("reject_reason").isNull())


def with_feed(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Attach each file's feed. landing_files has one row per file, so the
    join is many-to-one; Spark broadcasts it when its measured size is small."""
    return df.join(landing_files(spark, root).select("file_id", "feed"), "file_id")


def bound_events(spark: SparkSession, root: str) -> DataFrame:
    """Eleven-field records with their named columns only (bind_event_columns)."""
    p = parsed(spark, root).where(F.col("n_fields") == len(EVENT_COLUMNS))
    return bind_event_columns(p.select("file_id", "record_no", "fields")).drop("n_fields")


# Check SQL (DuckDB) for the shared stages, as common table expressions
# over the landing tables registered as views. Queries' own check SQL
# appends a final SELECT to these.
RECORDS_SQL = r"""
WITH l AS (
  SELECT DISTINCT fl.file_id, fl.line_no, fl.line, fl.part_time
  FROM file_lines fl SEMI JOIN landing_files lf ON fl.file_id = lf.file_id AND lf.codec = 'none'),
q AS (
  SELECT *, sum(length(line) - length(replace(line, '"', ''))) OVER (
    PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
  FROM l),
n AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN cq % 2 = 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS record_no
  FROM q),
records AS (
  SELECT file_id, CAST(record_no AS BIGINT) AS record_no, any_value(part_time) AS part_time,
         CAST(count(*) AS BIGINT) AS n_lines, min(line_no) AS first_line,
         regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS raw
  FROM n GROUP BY file_id, record_no),
parsed AS (
  SELECT *, CAST(len(fields) AS INT) AS n_fields FROM (
    SELECT *, list_transform(
      string_split(array_to_string(list_transform(string_split(raw, '"'),
        lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), '"'), chr(1)),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM records)),
events AS (
  SELECT *, coalesce(fields[1], '') AS customer_id_type_id, coalesce(fields[2], '') AS customer_id,
    coalesce(fields[3], '') AS event_type_id, coalesce(fields[4], '') AS event_ts,
    coalesce(fields[5], '') AS event_version, coalesce(fields[6], '') AS event_property,
    coalesce(fields[7], '') AS source_key, coalesce(fields[8], '') AS job_id,
    coalesce(fields[9], '') AS process_name, coalesce(fields[10], '') AS created_ts,
    coalesce(fields[11], '') AS value
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN n_fields <> 11 THEN 'INVALID_COLUMN_COUNT'
         WHEN NOT coalesce(regexp_full_match(event_type_id, '[+-]?[0-9]+')
              AND try_cast(event_type_id AS INT) >= 0, false) THEN 'INVALID_EVENT_TYPE'
         WHEN event_ts = '' OR starts_with(event_ts, '1970') THEN 'INVALID_TS' END AS reject_reason,
    CAST(CASE WHEN n_fields <> 11 THEN 0
         ELSE CAST(NOT coalesce(regexp_full_match(customer_id_type_id, '[+-]?[0-9]+')
                   AND try_cast(customer_id_type_id AS INT) >= 0, false) AS INT)
            + CAST(customer_id IN ('', 'UNKNOWN') AS INT) END AS INT) AS customer_issues
  FROM events)
"""


def numbered(spark: SparkSession, root: str, framing: str = "quotes") -> DataFrame:
    """Unique lines of plain files with their record number and byte offset."""
    from record_repair.sources.framing import numbered_lines

    return numbered_lines(lines_from_table(file_lines(spark, root)), framing, carry=("part_time",))
