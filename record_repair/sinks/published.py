"""Publish a range of partitions in one switch, so that readers never find part of a run.

A run writes its lines beside the published ones, under a version of its own. Which
version of each key readers find is told by the latest complete manifest, a small
table with one row per key. Writing a new manifest is the switch: it counts from the
moment Spark marks it as complete. Older versions stay until their owner removes them.

    lines/version=<id>/part_time=<key>/   compressed text
    manifests/number=<n>/                 part_time, version
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair.sinks.text import list_partition_keys, path_exists, write_partitioned_lines

MANIFEST = "part_time string, version string"


def stage_version(lines: DataFrame, root: str, codec: str | None) -> str:
    """Write ``lines`` (``part_time``, ``line``) under a new version, which readers don't see yet."""
    version = uuid.uuid4().hex
    write_partitioned_lines(lines, f"{root}/lines/version={version}", codec)
    return version


def _latest(spark: SparkSession, root: str) -> int:
    """The number of the latest complete manifest; 0 if there is none."""
    if not path_exists(spark, f"{root}/manifests"):
        return 0
    numbers = sorted((int(n) for n in list_partition_keys(spark, f"{root}/manifests", "number")), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{root}/manifests/number={n}/_SUCCESS")), 0)


def published_keys(spark: SparkSession, root: str) -> dict[str, str]:
    """The version of each key that readers find, one entry per partition."""
    number = _latest(spark, root)
    if not number:
        return {}
    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifests/number={number}")
    return {r["part_time"]: r["version"] for r in manifest.collect()}


def publish(spark: SparkSession, root: str, version: str, visited: list[str], with_input: set[str]) -> None:
    """Let readers find ``version`` for all ``visited`` keys at once.

    Those of them without input disappear; keys that weren't visited stay as they are.
    An unfinished manifest of a stopped run is replaced.
    """
    keys = {k: v for k, v in published_keys(spark, root).items() if k not in visited}
    keys |= {k: version for k in visited if k in with_input}
    rows = spark.createDataFrame(sorted(keys.items()), MANIFEST)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifests/number={_latest(spark, root) + 1}")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """``part_time`` and ``line`` of everything that is published; only those versions are read."""
    folders = [f"{root}/lines/version={v}/part_time={k}" for k, v in published_keys(spark, root).items()]
    folders = [f for f in folders if path_exists(spark, f)]  # a key whose records were all rejected has none
    if not folders:
        return spark.createDataFrame([], "part_time string, line string")
    rows = spark.read.schema("value string, version string, part_time string").option("lineSep", "\n")
    return rows.option("basePath", f"{root}/lines").text(folders).select("part_time", F.col("value").alias("line"))
