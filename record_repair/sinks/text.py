"""Compressed, headerless text outputs.

Every output is always compressed: Snappy when the codec argument says
``snappy`` in any letter case, gzip for anything else. Whole-directory writes
replace the directory; partitioned writes replace only the keys they are
told to, through Spark's own partition overwrite, so a rerun converges and
keys outside the range are never touched.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from record_repair.plans.session import fresh_dir


def resolve_codec(arg: str | None) -> str:
    """'snappy' when ``arg`` is snappy in any case, else 'gzip'."""
    return "snappy" if (arg or "").lower() == "snappy" else "gzip"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (or, for a glob, any match) exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    return matches is not None and len(matches) > 0


def make_dirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def write_lines(lines: DataFrame, path: str, codec: str | None) -> None:
    """Replace ``path`` with the ``line`` column as compressed text."""
    lines.select("line").write.mode("overwrite").option("compression", resolve_codec(codec)).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_lines`, with the codec of each data file."""
    df = spark.read.option("lineSep", "\n").text(path)
    name = F.col("_metadata.file_name")
    codec = F.when(name.endswith(".snappy"), "snappy").when(name.endswith(".gz"), "gzip").otherwise("none")
    return df.select(codec.alias("codec_written"), F.col("value").alias("line"))


def write_partitioned_lines(lines: DataFrame, root: str, codec: str | None) -> None:
    """Replace the ``part_time`` keys present in ``lines`` under ``root``.

    Rows are rebalanced by key before the write: each key goes to few
    tasks, so it gets few files, while adaptive execution splits a key that
    is much larger than the others (one hour can hold a tenth of all lines)
    over several tasks instead of one. Other keys under ``root`` stay as
    they are (dynamic partition overwrite).
    """
    (
        lines.select("line", "part_time")
        .hint("rebalance", "part_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", resolve_codec(codec))
        .partitionBy("part_time")
        .text(root)
    )


def read_partitioned_lines(spark: SparkSession, root: str) -> DataFrame:
    """(part_time, line) of a partitioned text output; keys stay strings."""
    return (
        spark.read.schema("value string, part_time string")
        .option("lineSep", "\n")
        .option("basePath", root)
        .text(root)
        .select("part_time", F.col("value").alias("line"))
    )


def replace_partition_range(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    keys: list[tuple[str, bool]],
    codec: str | None,
) -> set[str]:
    """Make the keys of a range under ``root`` hold exactly this run's output.

    ``lines`` has ``(part_time, line)`` for the range; ``keys`` lists every
    visited key with whether it had at least one input file. Keys that
    receive lines are replaced by one dynamic-overwrite write, which also
    observes the set of keys written. Keys with input but no lines become
    empty directories and keys without input are removed, all through one
    overwrite with an empty result. Keys outside
    ``keys`` are never touched. Returns the keys that received lines.

    ``keys`` holds one entry per hour or day of the range, so it is small
    whatever the data size.
    """
    obs = Observation("written_keys")
    write_partitioned_lines(lines.observe(obs, F.collect_set("part_time").alias("keys")), root, codec)
    written = set(obs.get.get("keys") or [])
    empty = {k: f"{root.rstrip('/')}/part_time={_directory_name(k)}" for k, _ in keys if k not in written}
    if empty:
        _clear_directories(spark, empty)
        for key, has_input in keys:
            if has_input and key in empty:
                make_dirs(spark, empty[key])
    return written


def _directory_name(key: str) -> str:
    """``key`` as Spark spells it in a directory name."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\{[]^\x7f" else c for c in key)


def _clear_directories(spark: SparkSession, paths: dict[str, str]) -> None:
    """Clear the directories of some partitions, all in one statement.

    They become the partitions of a table of their own, which is overwritten with
    nothing, so Spark removes exactly these directories.
    """
    # A session of its own, so that its overwrite mode reaches no other write.
    spark = spark.newSession()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")

    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    table, location = f"rr_range_{uuid.uuid4().hex[:12]}", fresh_dir(spark, "cleared")
    make_dirs(spark, location)  # an overwrite clears nothing while the table's own folder is missing
    spark.sql(
        f"CREATE TABLE {table} (line STRING, part_time STRING) USING text PARTITIONED BY (part_time) "
        f"LOCATION {text(location)}"
    )
    try:
        parts = " ".join(f"PARTITION (part_time = {text(k)}) LOCATION {text(p)}" for k, p in paths.items())
        spark.sql(f"ALTER TABLE {table} ADD {parts}")
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT '' AS line, '' AS part_time WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def list_partition_keys(spark: SparkSession, root: str, column: str = "part_time") -> list[str]:
    """Keys of the ``<column>=<key>`` directories directly under ``root``, empty ones included.

    A directory listing: one entry per partition, never the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    keys = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            keys.append(unquote(name[len(prefix):]))
    return sorted(keys)
