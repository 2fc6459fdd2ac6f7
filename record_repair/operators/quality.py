"""The six quality counters, for a run or per group.

Counting is one aggregate over classified records, so Spark combines partial
sums on the map side and shuffles only one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.functions.reuse import built_once
from record_repair.schema import INVALID_COLUMN_COUNT, INVALID_EVENT_TYPE, INVALID_TS


@built_once
def counter_exprs() -> list[Column]:
    kept = F.col("reject_reason").isNull()
    reason = F.col("reject_reason")
    return [
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(kept).alias("number_lines"),
        F.count_if(kept & (F.col("event_property") == "")).alias("records_with_empty_props"),
        F.count_if(reason == INVALID_COLUMN_COUNT).alias("invalid_column_count"),
        F.coalesce(F.sum("customer_issues"), F.lit(0)).cast("long").alias("invalid_customer_id"),
        F.count_if(reason == INVALID_EVENT_TYPE).alias("invalid_event_type"),
        F.count_if(reason == INVALID_TS).alias("invalid_ts"),
    ]


def quality_counters(classified: DataFrame) -> DataFrame:
    """One row with records_in and the six counters of a run."""
    return classified.agg(*counter_exprs())


def quality_counters_by(classified: DataFrame, *keys: str | Column) -> DataFrame:
    """The counters per group, one row per group that has records."""
    return classified.groupBy(*keys).agg(*counter_exprs())


def day_key(col: str = "part_time") -> Column:
    """The day key of a directory: its first 8 characters, when they are digits."""
    return F.when(F.col(col).rlike(r"\A[0-9]{8}"), F.substring(col, 1, 8))


def hour_key(col: str = "part_time") -> Column:
    """The directory key itself when it is exactly 10 digits."""
    return F.when(F.col(col).rlike(r"\A[0-9]{10}\z"), F.col(col))


def quality_counters_by_partition(classified: DataFrame, grain: str = "day") -> DataFrame:
    """Counters per day key or hour key; records of other directories are left out."""
    key = hour_key() if grain == "hour" else day_key()
    keyed = classified.withColumn("_key", key).where(F.col("_key").isNotNull())
    return quality_counters_by(keyed, F.col("_key").alias("part_time"))
