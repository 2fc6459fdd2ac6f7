"""Partition planning: run requests, key ranges, scans, gaps and staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_repair.functions.timekeys import expand_keys, key_list, range_plan
from record_repair.operators.quality import day_key
from record_repair.plans import landing
from record_repair.schema import EVENT_COLUMNS

HOURLY_ROOT = "/clean/events_hourly"
DAILY_ROOT = "/clean/events_daily"


def dispatch(requests: DataFrame) -> DataFrame:
    """Decode raw run arguments into mode, codec, zip flag and key range."""
    plan = range_plan(F.col("start_arg"), F.col("end_arg"), F.col("grain_arg"))
    s_null = F.col("start_arg").isNull()
    e_null = F.col("end_arg").isNull()
    mode = (
        F.when(s_null & e_null, "simple")
        .when(s_null | e_null | ~F.col("_plan.valid"), "invalid")
        .otherwise(F.col("_plan.grain"))
    )
    ranged = F.col("mode").isin("hour", "day")
    return (
        requests.withColumn("_plan", plan)
        .withColumn("mode", mode)
        .withColumn("codec", F.when(F.lower("codec_arg") == "snappy", "snappy").otherwise("gzip"))
        .withColumn("zipped", F.coalesce(F.col("zipped_arg") == "1", F.lit(False)))
        .withColumn("n_keys", F.when(ranged, F.col("_plan.n_keys")))
        .withColumn("first_key", F.when(ranged, F.col("_plan.first_key")))
        .withColumn("last_key", F.when(ranged, F.col("_plan.last_key")))
    )


def run_requests_dispatch(spark: SparkSession, root: str) -> DataFrame:
    d = dispatch(landing.table(spark, root, "run_requests"))
    return d.select("request_id", "mode", "codec", "zipped", "n_keys", "first_key", "last_key")


def request_keys(requests: DataFrame) -> DataFrame:
    """One row per visited key of every hour or day request, with its seq."""
    d = dispatch(requests).where(F.col("mode").isin("hour", "day"))
    keys = d.select("request_id", F.explode(expand_keys(F.col("_plan"))).alias("k"), *[c for c in d.columns if c not in ("_plan",)])
    return keys.withColumn("seq", F.col("k.seq")).withColumn("part_time", F.col("k.part_time")).drop("k")


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = request_keys(landing.table(spark, root, "run_requests"))
    return keys.select("request_id", F.col("seq").cast("int"), "part_time")


def keys_frame(spark: SparkSession, start: str, end: str, grain: str) -> DataFrame:
    """The keys of one literal range as a DataFrame (seq, part_time)."""
    keys = key_list(start, end, grain)
    return spark.createDataFrame(list(enumerate(keys)), "seq int, part_time string")


def input_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directory keys of plain files, files without lines included."""
    return landing.plain_files(spark, root).select("part_time").distinct()


def missing_partitions(spark: SparkSession, root: str, start: str = "2024-03-01T00:00",
                       end: str = "2024-03-31T00:00", grain: str = "hour") -> DataFrame:
    keys = keys_frame(spark, start, end, grain)
    return keys.join(input_keys(spark, root), "part_time", "left_anti").select("part_time")


def _output_partitions(spark: SparkSession, root: str) -> DataFrame:
    # Rows equal in (output_root, part_time) are copies; keep one.
    return landing.table(spark, root, "output_partitions").dropDuplicates(["output_root", "part_time"])


def stale_output_partitions(spark: SparkSession, root: str) -> DataFrame:
    out = _output_partitions(spark, root)
    present = input_keys(spark, root)
    hourly = out.where(F.col("output_root") == HOURLY_ROOT).join(present, "part_time", "left_anti")
    days = present.select(day_key().alias("part_time")).where(F.col("part_time").isNotNull()).distinct()
    daily = out.where(F.col("output_root") == DAILY_ROOT)
    daily_stale = daily.where(F.length("part_time") != 8).unionByName(
        daily.where(F.length("part_time") == 8).join(days, "part_time", "left_anti")
    )
    return hourly.unionByName(daily_stale).select("output_root", "part_time", "written_at")


def partition_completeness_by_day(spark: SparkSession, root: str, start: str = "2024-03-01",
                                  end: str = "2024-03-31") -> DataFrame:
    days = keys_frame(spark, start, end, "day").select(F.col("part_time").alias("day"))
    keys = input_keys(spark, root)
    hours = (
        keys.where(F.col("part_time").rlike(r"\A[0-9]{10}\z"))
        .groupBy(F.substring("part_time", 1, 8).alias("day"))
        .agg(F.count(F.lit(1)).alias("hours_present"))
    )
    daily = keys.where(F.length("part_time") == 8).select(F.col("part_time").alias("day"), F.lit(True).alias("daily_dir"))
    out = days.join(hours, "day", "left").join(daily, "day", "left")
    present = F.coalesce(F.col("hours_present"), F.lit(0)).cast("int")
    return out.select(
        "day",
        present.alias("hours_present"),
        (F.lit(24) - present).cast("int").alias("hours_missing"),
        F.coalesce(F.col("daily_dir"), F.lit(False)).alias("daily_dir"),
    )


def late_partitions_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    files = landing.plain_files(spark, root).where(F.col("part_time").rlike(r"\A[0-9]{10}\z"))
    last = files.groupBy("part_time").agg(F.max("arrived_at").alias("last_arrival"))
    out = _output_partitions(spark, root).where(F.col("output_root") == HOURLY_ROOT).select("part_time", "written_at")
    j = last.join(out, "part_time", "left")
    reason = F.when(F.col("written_at").isNull(), "never_written").when(
        F.col("written_at") < F.col("last_arrival"), "late_input"
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "part_time", "reason", "last_arrival", "written_at"
    )


def valid_hour(c: Column) -> Column:
    return c.rlike(r"\A[0-9]{10}\z") & F.try_to_timestamp(c, F.lit("yyyyMMddHH")).isNotNull()


def valid_day(c: Column) -> Column:
    return c.rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp(c, F.lit("yyyyMMdd")).isNotNull()


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    f = landing.landing_files(spark, root)
    pt = F.col("part_time")
    grain = F.when(valid_hour(pt), "hour").when(valid_day(pt), "day")
    f = f.withColumn("grain", grain).where(F.col("grain").isNotNull())
    # Directory keys are UTC; compare as epoch seconds so the session zone does not matter.
    key_ntz = F.when(F.col("grain") == "hour", F.try_to_timestamp(pt, F.lit("yyyyMMddHH"))).otherwise(
        F.try_to_timestamp(pt, F.lit("yyyyMMdd"))).cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    close = F.timestamp_diff("SECOND", epoch, key_ntz) + F.when(F.col("grain") == "hour", 3600).otherwise(86400)
    lateness = F.unix_timestamp(F.col("arrived_at")) - close
    f = f.withColumn("lateness", lateness.cast("long"))
    return f.groupBy("feed", "grain").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lateness") > 3600).alias("late_files"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def invalid_partition_dirs(spark: SparkSession, root: str) -> DataFrame:
    f = landing.landing_files(spark, root)
    pt = F.col("part_time")
    return f.where(~(valid_hour(pt) | valid_day(pt))).select("file_id", "part_time", "feed", "codec")


def _succ(key: str) -> str:
    """The smallest string greater than every string that starts with ``key``."""
    return key[:-1] + chr(ord(key[-1]) + 1)


def select_hours(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose part_time equals one of the hour keys.

    The range test is pushed to the scan; the exact set test follows.
    """
    if not keys:
        return df.where(F.lit(False))
    return df.where(F.col("part_time").between(keys[0], keys[-1]) & F.col("part_time").isin(keys))


def select_days(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose part_time begins with one of the day keys (glob ``key*``)."""
    if not keys:
        return df.where(F.lit(False))
    pt = F.col("part_time")
    return df.where((pt >= keys[0]) & (pt < _succ(keys[-1])) & F.substring(pt, 1, 8).isin(keys))


def _scan(spark: SparkSession, root: str, selector, keys: list[str]) -> DataFrame:
    from record_repair.sources.framing import frame_records
    from record_repair.sources.lines import lines_from_table
    from record_repair.sources.parse import parse_records

    lines = selector(landing.file_lines(spark, root), keys)
    recs = frame_records(lines_from_table(lines), "quotes", carry=("part_time",))
    p = parse_records(recs)
    named = [F.coalesce(F.get(F.col("fields"), i), F.lit("")).alias(c) for i, c in enumerate(EVENT_COLUMNS)]
    return p.select("file_id", "record_no", "part_time", "n_fields", *named)


def scan_hour_partitions(spark: SparkSession, root: str, start: str = "2024-03-09T20:00",
                         end: str = "2024-03-10T16:00") -> DataFrame:
    return _scan(spark, root, select_hours, key_list(start, end, "hour"))


def scan_day_partitions(spark: SparkSession, root: str, start: str = "2024-03-09",
                        end: str = "2024-03-12") -> DataFrame:
    return _scan(spark, root, select_days, key_list(start, end, "day"))


LANDING_CODECS = {"/landing/events": "none", "/landing/events_zip": "zip"}


def replay_requests(requests: DataFrame, files: DataFrame, existing: DataFrame) -> DataFrame:
    """Partitions present after running range requests one after another.

    Each visited key is deleted and then written again iff some selected
    input file matches it, so the final state of a key depends only on the
    last request that visited it. That turns the sequential replay into one
    window per (output_root, key) instead of a loop of jobs: the last visit
    decides, and keys never visited keep their starting state.
    """
    codec_of = F.create_map(*[x for k, v in LANDING_CODECS.items() for x in (F.lit(k), F.lit(v))])
    visits = request_keys(requests).select(
        "request_id", "requested_at", "output_root", "part_time", "mode",
        codec_of[F.col("input_root")].alias("codec"),
    )
    # Input keys per codec: exact directory keys for hours, day prefixes for days.
    hour_in = files.select("codec", "part_time").distinct().withColumn("mode", F.lit("hour"))
    day_in = (
        files.where(F.col("part_time").rlike(r"\A[0-9]{8}"))
        .select("codec", F.substring("part_time", 1, 8).alias("part_time")).distinct()
        .withColumn("mode", F.lit("day"))
    )
    inputs = hour_in.unionByName(day_in).withColumn("_hit", F.lit(True))
    visits = visits.join(inputs, ["codec", "part_time", "mode"], "left")
    w = Window.partitionBy("output_root", "part_time").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    last = (
        visits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("output_root", "part_time", F.coalesce("_hit", F.lit(False)).alias("_hit"), "request_id")
    )
    start = existing.select("output_root", "part_time").distinct()
    untouched = start.join(last, ["output_root", "part_time"], "left_anti").withColumn(
        "written_by", F.lit(None).cast("bigint")
    )
    rewritten = last.where(F.col("_hit")).select("output_root", "part_time", F.col("request_id").alias("written_by"))
    return untouched.unionByName(rewritten)


def apply_run_requests(spark: SparkSession, root: str) -> DataFrame:
    requests = landing.table(spark, root, "run_requests")
    return replay_requests(requests, landing.landing_files(spark, root), _output_partitions(spark, root))


# Check SQL (DuckDB): hours of March 2024 without a plain input directory.
MISSING_PARTITIONS_SQL = """
SELECT strftime(h, '%Y%m%d%H') AS part_time
FROM generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-30 23:00:00', INTERVAL 1 HOUR) t(h)
WHERE strftime(h, '%Y%m%d%H') NOT IN (SELECT part_time FROM landing_files WHERE codec = 'none')
"""

# Check SQL (DuckDB): files whose directory key is neither a real hour nor a real day.
INVALID_PARTITION_DIRS_SQL = """
SELECT file_id, part_time, feed, codec FROM landing_files
WHERE NOT coalesce(regexp_full_match(part_time, '[0-9]{10}') AND try_strptime(part_time, '%Y%m%d%H') IS NOT NULL, false)
  AND NOT coalesce(regexp_full_match(part_time, '[0-9]{8}') AND try_strptime(part_time, '%Y%m%d') IS NOT NULL, false)
"""


LATE_FILE_ARRIVALS_SQL = r"""
WITH ends AS (
  SELECT feed, epoch(arrived_at) AS arrived, CASE length(part_time) WHEN 10 THEN 'hour' ELSE 'day' END AS grain,
         epoch(CASE length(part_time) WHEN 10 THEN try_strptime(part_time, '%Y%m%d%H') + INTERVAL 1 HOUR
                                      ELSE try_strptime(part_time, '%Y%m%d') + INTERVAL 1 DAY END) AS due
  FROM landing_files WHERE regexp_full_match(part_time, '[0-9]{8}([0-9]{2})?'))
SELECT feed, grain, count(*) AS files, count(*) FILTER (arrived - due > 3600) AS late_files,
       CAST(max(floor(arrived - due)) AS BIGINT) AS max_lateness_seconds
FROM ends WHERE due IS NOT NULL GROUP BY feed, grain
"""

LATE_PARTITIONS_TO_RERUN_SQL = r"""
WITH input AS (
  SELECT part_time, max(arrived_at) AS last_arrival FROM landing_files
  WHERE codec = 'none' AND regexp_full_match(part_time, '[0-9]{10}') GROUP BY part_time),
output AS (SELECT part_time, max(written_at) AS written_at FROM output_partitions
  WHERE output_root = '/clean/events_hourly' GROUP BY part_time)
SELECT part_time, CASE WHEN written_at IS NULL THEN 'never_written' ELSE 'late_input' END AS reason,
       make_timestamp(epoch_us(last_arrival)) AS last_arrival, make_timestamp(epoch_us(written_at)) AS written_at
FROM input LEFT JOIN output USING (part_time) WHERE written_at IS NULL OR written_at < last_arrival
"""

PARTITION_COMPLETENESS_BY_DAY_SQL = r"""
WITH days AS (SELECT strftime(DATE '2024-03-01' + CAST(i AS INT), '%Y%m%d') AS day FROM range(30) r(i))
SELECT day, CAST(count(DISTINCT part_time) FILTER (regexp_full_match(part_time, '[0-9]{10}')) AS INT) AS hours_present,
       CAST(24 - count(DISTINCT part_time) FILTER (regexp_full_match(part_time, '[0-9]{10}')) AS INT) AS hours_missing,
       coalesce(bool_or(part_time = day), false) AS daily_dir
FROM days LEFT JOIN landing_files ON codec = 'none' AND starts_with(part_time, day) GROUP BY day
"""

STALE_OUTPUT_PARTITIONS_SQL = r"""
SELECT output_root, part_time, make_timestamp(epoch_us(written_at)) AS written_at FROM output_partitions o
WHERE (output_root = '/clean/events_hourly'
       AND NOT EXISTS (FROM landing_files f WHERE codec = 'none' AND f.part_time = o.part_time))
   OR (output_root = '/clean/events_daily' AND (length(part_time) <> 8
       OR NOT EXISTS (FROM landing_files f WHERE codec = 'none' AND f.part_time[1:8] = o.part_time)))
"""
