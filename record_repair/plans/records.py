"""Record-level reports: framing, parsing, the rules one by one, rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_repair.operators import rewrite
from record_repair.operators import rules
from record_repair.plans import landing
from record_repair.schema import EVENT_COLUMNS

_KEY = ["file_id", "record_no"]


def read_records_split_safe(spark: SparkSession, root: str) -> DataFrame:
    """Quote-framed records of all plain files."""
    return landing.records(spark, root, "quotes").select("file_id", "record_no", "n_lines", "raw")


def read_records_by_start(spark: SparkSession, root: str) -> DataFrame:
    """Records framed by the line-start pattern, ignoring quotes."""
    return landing.records(spark, root, "start").select("file_id", "record_no", "n_lines", "raw")


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    return landing.parsed(spark, root).select("file_id", "record_no", "n_fields", "fields")


def read_multiline_csv(spark: SparkSession, root: str) -> DataFrame:
    """All plain files as one dataset of eleven string columns plus width and key."""
    return landing.events(spark, root).select("file_id", "record_no", "part_time", "n_fields", *EVENT_COLUMNS)


def bind_event_columns(spark: SparkSession, root: str) -> DataFrame:
    return landing.bound_events(spark, root)


def check_column_count(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_column_count(landing.parsed(spark, root)).select(*_KEY, "n_fields", "passes")


def flag_customer_id_type(spark: SparkSession, root: str) -> DataFrame:
    return rules.flag_customer_id_type(landing.bound_events(spark, root)).select(*_KEY, "customer_id_type_id", "bad")


def flag_customer_id(spark: SparkSession, root: str) -> DataFrame:
    return rules.flag_customer_id(landing.bound_events(spark, root)).select(*_KEY, "customer_id", "bad")


def check_event_type(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_event_type(landing.bound_events(spark, root)).select(*_KEY, "event_type_id", "passes")


def check_ts_present(spark: SparkSession, root: str) -> DataFrame:
    ev = landing.bound_events(spark, root).where(rules.event_type_ok())
    return rules.check_ts_present(ev).select(*_KEY, "passes")


def check_ts_not_epoch(spark: SparkSession, root: str) -> DataFrame:
    ev = landing.bound_events(spark, root).where(rules.event_type_ok() & rules.ts_present())
    return rules.check_ts_not_epoch(ev).select(*_KEY, "event_ts", "passes")


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    return landing.classified(spark, root).select(*_KEY, "part_time", "reject_reason", "customer_issues")


def _kept_events(spark: SparkSession, root: str) -> DataFrame:
    return landing.kept(spark, root)


def escape_newline_tokens(spark: SparkSession, root: str) -> DataFrame:
    return rewrite.escape_newline_tokens(_kept_events(spark, root)).select(*_KEY, "event_property")


def quote_non_empty(spark: SparkSession, root: str) -> DataFrame:
    df = rewrite.quote_non_empty(rewrite.escape_newline_tokens(_kept_events(spark, root)))
    return df.select(*_KEY, "event_property", "value")


def blank_columns(spark: SparkSession, root: str) -> DataFrame:
    return rewrite.blank_columns(_kept_events(spark, root)).select(*_KEY, "source_key")


def to_delimited_lines(spark: SparkSession, root: str) -> DataFrame:
    return rewrite.to_delimited_lines(_kept_events(spark, root), "compat").select(*_KEY, "line")


def escape_line_breaks(spark: SparkSession, root: str) -> DataFrame:
    return rewrite.escape_line_breaks(landing.bound_events(spark, root)).select(*_KEY, *EVENT_COLUMNS)


def unescape_line_breaks(spark: SparkSession, root: str) -> DataFrame:
    escaped = rewrite.escape_line_breaks(landing.bound_events(spark, root))
    return rewrite.unescape_line_breaks(escaped).select(*_KEY, *EVENT_COLUMNS)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped records with raw text, width and reason."""
    return (
        landing.classified(spark, root)
        .where(F.col("reject_reason").isNotNull())
        .select(*_KEY, "part_time", "n_fields", "reject_reason", "raw")
    )


def reject_samples_per_reason(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k rejected records with the smallest key per (reason, feed).

    The window is partitioned by (reason, feed) and keeps only k rows, so a
    hot group still sorts in one task but never leaves it whole; Spark turns
    the row_number filter into a per-partition top-k before the shuffle.
    """
    rej = landing.with_feed(rejects(spark, root), spark, root)
    w = Window.partitionBy("reject_reason", "feed").orderBy("file_id", "record_no")
    return (
        rej.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("reject_reason", "feed", F.col("rank").cast("int"), "file_id", "record_no", "raw")
    )


# Check SQL (DuckDB) for the recovered records, their fields and classes.
READ_RECORDS_SPLIT_SAFE_SQL = landing.RECORDS_SQL + """
SELECT file_id, record_no, n_lines, raw FROM records
"""

PARSE_RECORDS_SQL = landing.RECORDS_SQL + """
SELECT file_id, record_no, n_fields, fields FROM parsed
"""

CLASSIFY_EVENTS_SQL = landing.RECORDS_SQL + """
SELECT file_id, record_no, part_time, reject_reason, customer_issues FROM classified
"""


REJECT_SAMPLES_PER_REASON_SQL = landing.RECORDS_SQL + r"""
, ranked AS (
  SELECT reject_reason, feed, CAST(row_number() OVER (
    PARTITION BY reject_reason, feed ORDER BY file_id, record_no) AS INT) AS rank, file_id, record_no, raw
  FROM classified JOIN landing_files USING (file_id) WHERE reject_reason IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5
"""
