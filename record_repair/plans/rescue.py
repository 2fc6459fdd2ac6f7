"""Save the events of files that stray quotes have damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair import jobs
from record_repair.operators.rescue import cut_blocks
from record_repair.operators.rules import classify_events
from record_repair.plans import landing
from record_repair.plans.session import fresh_dir
from record_repair.sources.lines import lines_from_table


def rescue_files(lines: DataFrame, path: str, codec: str | None = "gzip") -> DataFrame:
    """Cut the files of ``lines`` into whole records and leftover lines, under the new folder ``path``.

    ``blocks/`` holds all of them, ``lines/`` the kept events of whole blocks as one-line CSV, and
    ``quarantine/`` the lines left over. Returns the blocks.
    """
    spark = lines.sparkSession
    cut = cut_blocks(lines).select("file_id", F.col("ord").alias("line_no"), "n_lines", "whole", "raw")
    cut.write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(cut.schema).parquet(f"{path}/blocks")
    jobs.write_clean(classify_events(jobs.events_from_records(blocks.where("whole"))), f"{path}/lines", codec, "safe")
    blocks.where("NOT whole").drop("whole", "n_lines").write.parquet(f"{path}/quarantine")
    return blocks


def rescue_damaged_files(spark: SparkSession, root: str) -> DataFrame:
    """All plain files, cut so that a stray quote costs only the record it stands in."""
    return rescue_files(lines_from_table(landing.file_lines(spark, root)), fresh_dir(spark, "rescued"))
