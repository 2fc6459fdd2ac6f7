"""Keep an hourly output up to date: rerun late and missing hours, drop unsupported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair import jobs
from record_repair.plans.session import fresh_dir
from record_repair.sinks import text as sink

REPORT = "part_time string, action string, written_at timestamp"


def hours_to_refresh(files: DataFrame, existing: DataFrame) -> DataFrame:
    """What each hour needs: ``part_time``, ``action`` and ``written_at`` as it will be afterwards.

    ``files`` holds ``part_time`` and ``arrived_at`` of the input, ``existing`` holds
    ``part_time`` and ``written_at`` of the output. Hours never written are 'written',
    those with input that arrived later 'rewritten', those without any input directory
    'removed', and all others 'unchanged'.
    """
    last = files.groupBy("part_time").agg(F.max("arrived_at").alias("last_arrival"))
    known = existing.groupBy("part_time").agg(F.max("written_at").alias("written_at"))
    hour = F.col("part_time").rlike(r"\A[0-9]{10}\z")
    action = (
        F.when(F.col("written_at").isNull(), "written")
        .when(F.col("last_arrival").isNull(), "removed")
        .when(hour & (F.col("written_at") < F.col("last_arrival")), "rewritten")
        .otherwise("unchanged")
    )
    both = last.join(known, "part_time", "full_outer").where(hour | F.col("written_at").isNotNull())
    return both.select("part_time", action.alias("action"), F.greatest("written_at", "last_arrival").alias("written_at"))


def refresh_output(
    spark: SparkSession, lines: DataFrame, files: DataFrame, existing: DataFrame, dst: str, codec: str | None = "gzip"
) -> DataFrame:
    """Bring the hourly output ``dst`` up to date and report on every hour.

    ``lines`` are those of all input files (see ``sources.lines``); only the hours to
    rerun are read. Each of them is replaced whole, also by an empty directory if all
    its records are rejected. Other hours are not touched, and if there is nothing to
    do, nothing is written.

    Returns ``part_time``, ``action``, ``lines`` and ``rejected`` (null unless the hour was
    rerun) and ``written_at``. The rows that weren't removed are ``existing`` for the next
    run.
    """
    # One row per hour of the calendar, so small whatever the data.
    plan = hours_to_refresh(files, existing).collect()
    rerun = sorted(r["part_time"] for r in plan if r["action"] in ("written", "rewritten"))
    removed = sorted(r["part_time"] for r in plan if r["action"] == "removed")
    report = spark.createDataFrame(plan, REPORT)
    if not rerun and not removed:
        none = F.lit(None).cast("long")
        return report.select("part_time", "action", none.alias("lines"), none.alias("rejected"), "written_at")
    due = lines.where(F.col("part_time").isin(rerun)) if rerun else lines.where(F.lit(False))
    classified = jobs.stage_records(jobs.classify_lines(due), fresh_dir(spark, "refreshed"))
    out = jobs.kept_lines(classified).select("part_time", "line")
    sink.replace_partition_range(spark, out, dst, [(k, True) for k in rerun] + [(k, False) for k in removed], codec)
    kept = F.col("reject_reason").isNull()
    counts = classified.groupBy("part_time").agg(F.count_if(kept).alias("_kept"), F.count_if(~kept).alias("_rejected"))
    done = F.col("action").isin("written", "rewritten")
    return report.join(counts, "part_time", "left").select(
        "part_time",
        "action",
        F.when(done, F.coalesce("_kept", F.lit(0))).cast("long").alias("lines"),
        F.when(done, F.coalesce("_rejected", F.lit(0))).cast("long").alias("rejected"),
        "written_at",
    )
