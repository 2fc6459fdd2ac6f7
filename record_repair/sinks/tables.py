"""Table outputs: the quarantine of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUARANTINE_SCHEMA = (
    "file_id bigint, record_no bigint, part_time string, n_fields int, raw string, reject_reason string"
)
QUARANTINE_COLUMNS = ["file_id", "record_no", "part_time", "n_fields", "reject_reason", "raw"]


def write_quarantine(rejects: DataFrame, path: str, mode: str = "overwrite", rebalance: bool = True) -> None:
    """Rejected records as parquet under ``reject_reason=<reason>`` directories.

    There are only three reasons, so rows are rebalanced by reason before
    the write: each task writes one reason, and adaptive execution splits a
    reason holding most rejects over several tasks. Without ``rebalance`` each task
    writes its own rows, up to one file per reason: quicker where there are few tasks.
    """
    rows = rejects.select(*QUARANTINE_COLUMNS)
    if rebalance:
        rows = rows.hint("rebalance", "reject_reason")
    rows.write.mode(mode).partitionBy("reject_reason").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)
