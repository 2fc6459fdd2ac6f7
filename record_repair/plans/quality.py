"""Quality counters and data profiles of a cleaning run over all plain files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_repair.functions.ids import readable_timestamp, utf8_bytes, valid_id
from record_repair.operators import quality, rewrite
from record_repair.operators.runaway import runaway_lines
from record_repair.plans import landing
from record_repair.plans.session import fresh_dir
from record_repair.schema import EVENT_COLUMNS
from record_repair.sources.lines import lines_from_table

OVERFLOW_COLUMNS = "file_id bigint, record_no bigint, n_lines bigint, line_no bigint, line string"


def quality_counters(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_counters(landing.classified(spark, root))


def quality_counters_by_partition(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return quality.quality_counters_by_partition(landing.classified(spark, root), grain)


def quality_counters_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_counters_by_partition(landing.classified(spark, root), "hour")


def quality_counters_by_feed_day(spark: SparkSession, root: str) -> DataFrame:
    c = landing.with_feed(landing.classified(spark, root), spark, root)
    keyed = c.withColumn("_day", quality.day_key()).where(F.col("_day").isNotNull())
    out = quality.quality_counters_by(keyed, "feed", F.col("_day").alias("part_time"))
    return out.withColumn("kept_share", F.col("number_lines") / F.col("records_in"))


def _issue_rows(df: DataFrame, names: list[str], flags: list) -> DataFrame:
    """One row per named flag with its record count and kept count, zeros included.

    The flags are summed in one aggregate and then unpivoted, so every issue
    appears even when no record has it.
    """
    kept = F.col("reject_reason").isNull()
    aggs = []
    for n, f in zip(names, flags):
        aggs.append(F.count_if(f).alias(f"{n}__records"))
        aggs.append(F.count_if(f & kept).alias(f"{n}__kept"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__records`, `{n}__kept`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (issue, records, kept)")


def customer_id_issues_by_type(spark: SparkSession, root: str) -> DataFrame:
    c = landing.classified(spark, root).where(F.col("n_fields") == len(EVENT_COLUMNS))
    t = F.col("customer_id_type_id")
    i = F.col("customer_id")
    names = ["type_empty", "type_invalid", "id_empty", "id_unknown"]
    flags = [t == "", (t != "") & ~valid_id(t), i == "", i == "UNKNOWN"]
    return _issue_rows(c, names, flags)


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    k = landing.with_feed(landing.kept(spark, root), spark, root)
    return k.groupBy("feed").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(readable_timestamp(F.col("event_ts")).isNull()).alias("unreadable"),
    )


def compat_output_hazards(spark: SparkSession, root: str) -> DataFrame:
    k = rewrite.to_delimited_lines(landing.kept(spark, root), "compat")
    line = F.col("line")
    others = [c for c in EVENT_COLUMNS if c not in ("event_property", "value")]
    bare = None
    for c in others:
        hit = F.col(c).contains(",") | F.col(c).contains('"')
        bare = hit if bare is None else bare | hit
    flags = [
        line.contains("\n") | line.contains("\r"),
        F.col("event_property").contains('"') | F.col("value").contains('"'),
        bare,
    ]
    names = ["line_break", "inner_quote", "bare_separator"]
    aggs = [F.count_if(f).alias(n) for n, f in zip(names, flags)]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return k.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) AS (hazard, records)")


def field_width_profile(spark: SparkSession, root: str) -> DataFrame:
    p = landing.with_feed(landing.parsed(spark, root), spark, root)
    return p.groupBy("feed", "n_fields").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("file_id").alias("files"),
    )


def header_and_junk_lines(spark: SparkSession, root: str) -> DataFrame:
    """Header rows, blank records and one-field junk per feed.

    A header is detected on the record with one leading byte-order mark
    removed, and parsed like any record.
    """
    from record_repair.functions.text import split_csv_fields, unquote_fields

    r = landing.records(spark, root).select("file_id", "raw")
    r = r.withColumn("_raw", F.regexp_replace("raw", "\\A\ufeff", ""))
    r = r.withColumn("_f0", split_csv_fields("_raw")).withColumn("_f", unquote_fields("_f0"))
    header = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    kind = (
        F.when(F.col("_f") == header, "header")
        .when(F.col("_raw") == "", "blank")
        .when(F.size("_f") == 1, "junk")
    )
    r = landing.with_feed(r.withColumn("kind", kind).where(F.col("kind").isNotNull()), spark, root)
    return r.groupBy("feed", "kind").agg(F.count(F.lit(1)).alias("records"))


def record_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    r = landing.records(spark, root).withColumn("_bytes", utf8_bytes(F.col("raw")))
    # floor(log2(bytes + 1)) in integer arithmetic: the bit length minus one.
    bucket = (F.length(F.bin(F.col("_bytes") + 1)) - 1).cast("int")
    return r.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_lines") > 1).alias("multi_line"),
        F.max("_bytes").cast("long").alias("max_bytes"),
    )


def oversized(records: DataFrame, max_lines: int = 200, max_bytes: int = 65536) -> DataFrame:
    """Records over a line or byte cap, with the cause."""
    r = records.withColumn("bytes", utf8_bytes(F.col("raw")).cast("long"))
    too_lines = F.col("n_lines") > max_lines
    too_bytes = F.col("bytes") > max_bytes
    cause = F.when(too_lines & too_bytes, "both").when(too_lines, "lines").when(too_bytes, "bytes")
    return r.withColumn("cause", cause).where(F.col("cause").isNotNull())


def oversized_records(spark: SparkSession, root: str, max_lines: int = 200, max_bytes: int = 65536) -> DataFrame:
    """Records over a cap, kept out of the rules: written to a quarantine table with their text and read back."""
    path = fresh_dir(spark, "oversized-records")
    found = oversized(landing.records(spark, root), max_lines, max_bytes)
    found.select("file_id", "record_no", "n_lines", "bytes", "cause", "raw").write.parquet(path)
    schema = "file_id bigint, record_no bigint, n_lines bigint, bytes bigint, cause string"
    return spark.read.schema(schema).parquet(path)


def late_events_by_lag(spark: SparkSession, root: str) -> DataFrame:
    """Kept events of hourly directories by how many hours the event precedes its directory."""
    k = landing.kept(spark, root)
    dir_hour = F.try_to_timestamp(F.col("part_time"), F.lit("yyyyMMddHH")).cast("timestamp_ntz")
    k = k.where(F.col("part_time").rlike(r"\A[0-9]{10}\z")).withColumn("_dir", dir_hour)
    k = k.withColumn("_ts", readable_timestamp(F.col("event_ts")))
    k = k.where(F.col("_dir").isNotNull() & F.col("_ts").isNotNull())
    ev_hour = F.date_trunc("hour", F.col("_ts"))
    # Both sides are wall-clock UTC hours without a zone, so the difference
    # is exact whatever the session time zone.
    lag = F.timestamp_diff("HOUR", ev_hour, F.col("_dir"))
    bucket = (
        F.when(lag < 0, "future").when(lag == 0, "0").when(lag == 1, "1")
        .when(lag <= 5, "2-5").when(lag <= 23, "6-23").otherwise("24+")
    )
    k = landing.with_feed(k.withColumn("bucket", bucket), spark, root)
    return k.groupBy("feed", "bucket").agg(F.count(F.lit(1)).alias("events"))


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    k = landing.kept(spark, root).withColumn("day", quality.day_key()).where(F.col("day").isNotNull())
    return k.groupBy("day", F.col("event_type_id").try_cast("int").alias("event_type")).agg(
        F.count(F.lit(1)).alias("events")
    )


def top_event_types_per_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    counts = event_type_daily_counts(spark, root)
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("event_type").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "event_type", "events")
    )


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate kept events per feed, ignoring the source key.

    Counting distinct tuples is a two-level aggregate: first per (feed, tuple)
    — map-side combined — then per feed.
    """
    k = landing.with_feed(landing.kept(spark, root), spark, root)
    tup = [c for c in EVENT_COLUMNS if c != "source_key"]
    per_tuple = k.groupBy("feed", *tup).agg(F.count(F.lit(1)).alias("_n"))
    out = per_tuple.groupBy("feed").agg(
        F.sum("_n").cast("long").alias("kept"), F.count(F.lit(1)).alias("distinct")
    )
    return out.withColumn("extra", F.col("kept") - F.col("distinct"))


# Check SQL (DuckDB) for the counters of a run.
QUALITY_COUNTERS_SQL = landing.RECORDS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS records_in,
  CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS number_lines,
  CAST(count(*) FILTER (WHERE reject_reason IS NULL AND event_property = '') AS BIGINT) AS records_with_empty_props,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_COLUMN_COUNT') AS BIGINT) AS invalid_column_count,
  CAST(coalesce(sum(customer_issues), 0) AS BIGINT) AS invalid_customer_id,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_EVENT_TYPE') AS BIGINT) AS invalid_event_type,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_TS') AS BIGINT) AS invalid_ts
FROM classified
"""

# The six counters as a DuckDB select list over the classified records.
COUNTERS_SELECT_SQL = """
  CAST(count(*) AS BIGINT) AS records_in,
  CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS number_lines,
  CAST(count(*) FILTER (WHERE reject_reason IS NULL AND event_property = '') AS BIGINT) AS records_with_empty_props,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_COLUMN_COUNT') AS BIGINT) AS invalid_column_count,
  CAST(coalesce(sum(customer_issues), 0) AS BIGINT) AS invalid_customer_id,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_EVENT_TYPE') AS BIGINT) AS invalid_event_type,
  CAST(count(*) FILTER (WHERE reject_reason = 'INVALID_TS') AS BIGINT) AS invalid_ts
"""

# Check SQL (DuckDB): counters per day key of directories starting with 8 digits.
QUALITY_COUNTERS_BY_PARTITION_SQL = landing.RECORDS_SQL + f"""
SELECT substr(part_time, 1, 8) AS part_time, {COUNTERS_SELECT_SQL}
FROM classified WHERE regexp_matches(part_time, '^[0-9]{{8}}') GROUP BY 1
"""

# Check SQL (DuckDB): counters per exact 10-digit hour directory.
QUALITY_COUNTERS_BY_HOUR_SQL = landing.RECORDS_SQL + f"""
SELECT part_time, {COUNTERS_SELECT_SQL}
FROM classified WHERE regexp_full_match(part_time, '[0-9]{{10}}') GROUP BY 1
"""

# Check SQL (DuckDB): record widths per feed.
FIELD_WIDTH_PROFILE_SQL = landing.RECORDS_SQL + """
SELECT lf.feed, p.n_fields, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT p.file_id) AS BIGINT) AS files
FROM parsed p JOIN landing_files lf ON p.file_id = lf.file_id GROUP BY 1, 2
"""

# Check SQL (DuckDB): kept events per day and event type.
EVENT_TYPE_DAILY_COUNTS_SQL = landing.RECORDS_SQL + """
SELECT substr(part_time, 1, 8) AS day, CAST(event_type_id AS INTEGER) AS event_type,
       CAST(count(*) AS BIGINT) AS events
FROM classified WHERE reject_reason IS NULL AND regexp_matches(part_time, '^[0-9]{8}') GROUP BY 1, 2
"""

# Check SQL (DuckDB): record sizes by power-of-two bucket.
RECORD_SIZE_HISTOGRAM_SQL = landing.RECORDS_SQL + """
SELECT CAST(length(bin(strlen(raw) + 1)) - 1 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE n_lines > 1) AS BIGINT) AS multi_line, CAST(max(strlen(raw)) AS BIGINT) AS max_bytes
FROM records GROUP BY 1
"""


def overflow_records(spark: SparkSession, root: str) -> DataFrame:
    """Records in which a misplaced quote swallowed later lines, line by line, from the quarantine table."""
    found = runaway_lines(lines_from_table(landing.file_lines(spark, root)))
    path = fresh_dir(spark, "overflow-records")
    found.select("file_id", "record_no", "n_lines", F.col("ord").alias("line_no"), "line").write.parquet(path)
    return spark.read.schema(OVERFLOW_COLUMNS).parquet(path)


COMPAT_OUTPUT_HAZARDS_SQL = landing.RECORDS_SQL + r"""
, kept AS (
  SELECT event_property || value AS quoted,
         concat(customer_id_type_id, customer_id, event_type_id, event_ts, event_version, source_key, job_id,
                process_name, created_ts) AS bare,
         concat(customer_id_type_id, customer_id, event_type_id, event_ts, event_version, job_id,
                process_name, created_ts) AS written
  FROM classified WHERE reject_reason IS NULL)
SELECT 'line_break' AS hazard, count(*) FILTER (regexp_matches(quoted || written, '[\r\n]')) AS records FROM kept
UNION ALL SELECT 'inner_quote', count(*) FILTER (contains(quoted, '"')) FROM kept
UNION ALL SELECT 'bare_separator', count(*) FILTER (regexp_matches(bare, '[,"]')) FROM kept
"""

CUSTOMER_ID_ISSUES_BY_TYPE_SQL = landing.RECORDS_SQL + r"""
, issues AS (
  SELECT unnest([
    CASE WHEN customer_id_type_id = '' THEN 'type_empty'
         WHEN NOT coalesce(regexp_full_match(customer_id_type_id, '[+-]?[0-9]+')
              AND try_cast(customer_id_type_id AS INT) >= 0, false) THEN 'type_invalid' END,
    CASE customer_id WHEN '' THEN 'id_empty' WHEN 'UNKNOWN' THEN 'id_unknown' END]) AS issue, reject_reason
  FROM classified WHERE n_fields = 11)
SELECT i.issue, count(s.issue) AS records, count(s.issue) FILTER (s.reject_reason IS NULL) AS kept
FROM (VALUES ('type_empty'), ('type_invalid'), ('id_empty'), ('id_unknown')) i(issue) LEFT JOIN issues s USING (issue)
GROUP BY i.issue
"""

DUPLICATE_RECORDS_SQL = landing.RECORDS_SQL + r"""
, kept AS (
  SELECT feed, row(customer_id_type_id, customer_id, event_type_id, event_ts, event_version, event_property, job_id,
                   process_name, created_ts, value) AS event
  FROM classified JOIN landing_files USING (file_id) WHERE reject_reason IS NULL)
SELECT feed, count(*) AS kept, count(DISTINCT event) AS "distinct", count(*) - count(DISTINCT event) AS extra
FROM kept GROUP BY feed
"""

HEADER_AND_JUNK_LINES_SQL = landing.RECORDS_SQL + r"""
, kinds AS (
  SELECT feed, CASE
    WHEN regexp_replace(raw, '^\x{FEFF}', '') = '' THEN 'blank'
    WHEN regexp_replace(array_to_string(fields, ','), '^\x{FEFF}', '') = 'customer_id_type_id,customer_id,event_type_id,'
         || 'event_ts,event_version,event_property,source_key,job_id,process_name,created_ts,value' THEN 'header'
    WHEN n_fields = 1 THEN 'junk' END AS kind
  FROM events JOIN landing_files USING (file_id))
SELECT feed, kind, count(*) AS records FROM kinds WHERE kind IS NOT NULL GROUP BY feed, kind
"""

READABLE_SQL = r"""regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
  AND try_cast(event_ts[1:10] || ' ' || event_ts[12:19] AS TIMESTAMP) IS NOT NULL"""

UNPARSEABLE_TIMESTAMPS_SQL = landing.RECORDS_SQL + rf"""
SELECT feed, count(*) AS kept, count(*) FILTER (NOT ({READABLE_SQL})) AS unreadable
FROM classified JOIN landing_files USING (file_id) WHERE reject_reason IS NULL GROUP BY feed
"""

LATE_EVENTS_BY_LAG_SQL = landing.RECORDS_SQL + rf"""
, lags AS (
  SELECT f.feed, date_diff('hour', date_trunc('hour', CAST(event_ts[1:10] || ' ' || event_ts[12:19] AS TIMESTAMP)),
                           try_strptime(c.part_time, '%Y%m%d%H')) AS lag
  FROM classified c JOIN landing_files f USING (file_id)
  WHERE reject_reason IS NULL AND regexp_full_match(c.part_time, '[0-9]{{10}}')
    AND try_strptime(c.part_time, '%Y%m%d%H') IS NOT NULL AND {READABLE_SQL})
SELECT feed, CASE WHEN lag < 0 THEN 'future' WHEN lag < 2 THEN CAST(lag AS VARCHAR) WHEN lag < 6 THEN '2-5'
                  WHEN lag < 24 THEN '6-23' ELSE '24+' END AS bucket, count(*) AS events
FROM lags GROUP BY ALL
"""

TOP_EVENT_TYPES_PER_DAY_SQL = rf"""
WITH counts AS ({EVENT_TYPE_DAILY_COUNTS_SQL.strip()}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, event_type) AS INT) AS rank FROM counts)
SELECT day, rank, event_type, events FROM ranked WHERE rank <= 3
"""

OVERSIZED_RECORDS_SQL = landing.RECORDS_SQL + r"""
SELECT file_id, record_no, n_lines, strlen(raw) AS bytes,
       CASE WHEN n_lines <= 200 THEN 'bytes' WHEN strlen(raw) <= 65536 THEN 'lines' ELSE 'both' END AS cause
FROM records WHERE n_lines > 200 OR strlen(raw) > 65536
"""

QUALITY_COUNTERS_BY_FEED_DAY_SQL = landing.RECORDS_SQL + r"""
SELECT feed, c.part_time[1:8] AS part_time, count(*) AS records_in, count(*) FILTER (reject_reason IS NULL) AS number_lines,
  count(*) FILTER (reject_reason IS NULL AND event_property = '') AS records_with_empty_props,
  count(*) FILTER (reject_reason = 'INVALID_COLUMN_COUNT') AS invalid_column_count,
  CAST(sum(customer_issues) AS BIGINT) AS invalid_customer_id,
  count(*) FILTER (reject_reason = 'INVALID_EVENT_TYPE') AS invalid_event_type,
  count(*) FILTER (reject_reason = 'INVALID_TS') AS invalid_ts,
  count(*) FILTER (reject_reason IS NULL) / count(*) AS kept_share
FROM classified c JOIN landing_files USING (file_id)
WHERE regexp_matches(c.part_time, '^[0-9]{8}') GROUP BY ALL
"""
