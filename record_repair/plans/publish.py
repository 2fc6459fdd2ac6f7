"""Day ranges that are published in one switch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair import jobs
from record_repair.plans import landing
from record_repair.plans.session import fresh_dir
from record_repair.sinks import published
from record_repair.sources.lines import lines_from_table


def stage_days(lines: DataFrame, files: DataFrame, root: str, start: str, end: str, codec: str) -> tuple:
    """Clean the days of a range into a new version; returns what :func:`published.publish` needs."""
    days = jobs.key_list(start, end, "day")
    select = jobs.range_selector("day", days)
    key = jobs.output_key("day").alias("part_time")
    with_input = {r["part_time"] for r in select(files).select(key).distinct().collect()}
    kept = jobs.kept_lines(jobs.classify_lines(select(lines)), "safe").select(key, "line")
    return published.stage_version(kept, root, codec), days, with_input


def publish_day_range(spark: SparkSession, root: str, arrived_before: str = "2024-03-10 12:00:00") -> DataFrame:
    """What readers find after a first run, after a second was stopped before publishing, and at its end.

    The first run covers one day more and only the files that had arrived by then (UTC).
    """
    out = fresh_dir(spark, "published-days")
    files, lines = landing.plain_files(spark, root), landing.file_lines(spark, root)
    then = F.unix_micros("arrived_at") < F.unix_micros(F.lit(f"{arrived_before}+00:00").cast("timestamp"))
    early = files.where(then)

    def found(moment: str) -> DataFrame:
        keys = spark.createDataFrame([(k,) for k in published.published_keys(spark, out)], "part_time string")
        counts = published.read_published(spark, out).groupBy("part_time").agg(F.count(F.lit(1)).alias("n"))
        n = F.coalesce("n", F.lit(0)).cast("long").alias("lines")
        return keys.join(counts, "part_time", "left").select(F.lit(moment).alias("moment"), "part_time", n)

    early_lines = lines_from_table(lines.join(early.select("file_id"), "file_id", "left_semi"))
    published.publish(spark, out, *stage_days(early_lines, early, out, "2024-03-07", "2024-03-12", "snappy"))
    moments = [found("first")]
    stage_days(lines_from_table(lines), files, out, "2024-03-08", "2024-03-12", "snappy")
    moments.append(found("stopped"))
    published.publish(spark, out, *stage_days(lines_from_table(lines), files, out, "2024-03-08", "2024-03-12", "snappy"))
    return reduce(DataFrame.unionByName, [*moments, found("second")])
