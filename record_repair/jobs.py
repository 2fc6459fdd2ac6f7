"""End-to-end cleaning jobs over landed files.

``clean_event_files`` is the simple mode: read every file under one path,
validate, rewrite and replace one output directory. ``backfill_event_files``
is the range mode: read every hour or day key of a range in one pruned scan
and replace exactly those keys of a partitioned output. Both return the six
quality counters; the range job returns them per key together with the keys
that had no input.

The work is one Spark plan per job: lines are framed into records with two
shuffles (see ``sources.framing``), and everything after is narrow and runs
in whole-stage generated code. Counters are taken with ``observe`` during
the write, so they cost no extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from record_repair.functions.timekeys import key_list
from record_repair.operators import quality, rewrite
from record_repair.operators.rules import classify_events
from record_repair.plans.session import fresh_dir
from record_repair.schema import COUNTER_COLUMNS, EVENT_COLUMNS
from record_repair.sinks import text as sink
from record_repair.sinks.tables import write_quarantine
from record_repair.sources.framing import frame_records
from record_repair.sources.lines import list_files, read_text_lines
from record_repair.sources.parse import bind_event_columns, parse_records
from record_repair.sources.zipped import read_zip_lines


def events_from_records(records: DataFrame) -> DataFrame:
    """Parsed records with n_fields, raw and the eleven named columns."""
    return bind_event_columns(parse_records(records))


def classify_lines(lines: DataFrame, framing: str = "quotes", one_chunk: bool = False) -> DataFrame:
    """Lines of files -> classified events (see ``sources.lines`` for the shape, ``frame_records`` for ``one_chunk``)."""
    return classify_events(events_from_records(frame_records(lines, framing, one_chunk=one_chunk)))


def kept_lines(classified: DataFrame, dialect: str = "compat") -> DataFrame:
    """Kept records with their output ``line`` in the chosen dialect."""
    kept = classified.where(F.col("reject_reason").isNull())
    return rewrite.to_delimited_lines(kept, dialect)


#: What is kept of a classified record once its text has been parsed.
RECORD = ["file_id", "record_no", "part_time", "n_fields", *EVENT_COLUMNS, "reject_reason", "customer_issues"]


def stage_records(classified: DataFrame, path: str) -> DataFrame:
    """Write classified records to the new folder ``path`` and read them back.

    Outputs, counters and reports of a run then share one framing and parsing of its
    input. The raw text is kept for rejected records only.
    """
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("raw")).alias("raw")
    rows = classified.select(*[c for c in RECORD if c in classified.columns], raw)
    rows.write.parquet(path)
    return classified.sparkSession.read.schema(rows.schema).parquet(path)


def counters_dict(obs: Observation) -> dict[str, int]:
    got = obs.get
    return {c: int(got.get(c) or 0) for c in COUNTER_COLUMNS}


def write_clean(classified: DataFrame, dst: str, codec: str | None, dialect: str = "compat") -> dict[str, int]:
    """Write kept lines to ``dst`` (replaced) and return the counters of the run."""
    obs = Observation("quality_counters")
    observed = classified.observe(obs, *quality.counter_exprs())
    sink.write_lines(kept_lines(observed, dialect), dst, codec)
    return counters_dict(obs)


def _check_paths(spark: SparkSession, src: str, dst: str) -> None:
    if not sink.path_exists(spark, src):
        raise FileNotFoundError(f"input path does not exist: {src}")
    a, b = src.rstrip("/") + "/", dst.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"input {src} and output {dst} overlap")


def _reader(zipped: bool):
    return read_zip_lines if zipped else read_text_lines


def clean_event_files(
    spark: SparkSession,
    src: str,
    dst: str,
    codec: str | None = "gzip",
    framing: str = "quotes",
    dialect: str = "compat",
    zipped: bool = False,
    quarantine: str | None = None,
) -> dict[str, int]:
    """Simple mode: clean every file under ``src`` into ``dst``.

    With ``zipped`` the files are ZIP archives, and each member is a file. Rejected
    records are written to the table ``quarantine``, if named, with width and reason.

    Raises ``FileNotFoundError`` before touching ``dst`` when ``src`` does
    not exist.
    """
    _check_paths(spark, src, dst)
    classified = classify_lines(_reader(zipped)(spark, src), framing)
    if quarantine:
        classified = stage_records(classified, fresh_dir(spark, "cleaned-records"))
        write_quarantine(classified.where(F.col("reject_reason").isNotNull()), quarantine)
    return write_clean(classified, dst, codec, dialect)


@dataclass
class RangeResult:
    """What a range run did: keys written, keys without input, counters per key, and its records."""

    keys: list[str]
    written: set[str]
    missing: list[str]
    counters: DataFrame
    records: DataFrame


def range_selector(grain: str, keys: list[str]):
    """The part_time predicate of a range: exact keys for hours, key prefixes for days."""
    from record_repair.plans.partitions import select_days, select_hours

    return (lambda df: select_hours(df, keys)) if grain == "hour" else (lambda df: select_days(df, keys))


def output_key(grain: str):
    """The output directory key of a record: its directory, or that directory's day."""
    return F.col("part_time") if grain == "hour" else F.substring("part_time", 1, 8)


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    input_keys: DataFrame,
    dst: str,
    start: str,
    end: str,
    grain: str = "day",
    codec: str | None = "gzip",
    framing: str = "quotes",
    dialect: str = "compat",
    quarantine: str | None = None,
) -> RangeResult:
    """Range mode over ``lines`` (with part_time) and the directory keys of the input.

    Rejected records are written to the table ``quarantine``, if named. Every visited key of ``dst`` is replaced: keys with kept records get
    them, keys whose input was all rejected become empty directories, and
    keys without input are removed. Keys outside the range are untouched.
    """
    grain = "hour" if grain == "hour" else "day"
    keys = key_list(start, end, grain)
    select = range_selector(grain, keys)
    present = (
        select(input_keys.select("part_time"))
        .select(output_key(grain).alias("part_time"))
        .distinct()
    )
    # One row per visited key at most, so the set is as small as the range.
    has_input = {r["part_time"] for r in present.collect()}
    classified = classify_lines(select(lines), framing).withColumn("part_time", output_key(grain))
    classified = stage_records(classified, fresh_dir(spark, "range-records"))
    if quarantine:
        write_quarantine(classified.where(F.col("reject_reason").isNotNull()), quarantine)
    out = kept_lines(classified, dialect).select("part_time", "line")
    written = sink.replace_partition_range(
        spark, out, dst, [(k, k in has_input) for k in keys], codec
    )
    counters = quality.quality_counters_by(classified, "part_time")
    missing = [k for k in keys if k not in has_input]
    return RangeResult(keys, written, missing, counters, classified)


def backfill_event_files(
    spark: SparkSession,
    src: str,
    dst: str,
    start: str,
    end: str,
    grain: str = "day",
    codec: str | None = "gzip",
    framing: str = "quotes",
    dialect: str = "compat",
    zipped: bool = False,
    quarantine: str | None = None,
) -> RangeResult:
    """Range mode over a landing root with ``part_time=<key>`` directories.

    With ``zipped`` the files are ZIP archives, and each member is a file. Rejected
    records are written to the table ``quarantine``, if named.
    """
    _check_paths(spark, src, dst)
    files = list_files(spark, src)
    lines = range_lines(spark, src, files, start, end, grain, zipped)
    return backfill(spark, lines, files, dst, start, end, grain, codec, framing, dialect, quarantine)


def range_lines(
    spark: SparkSession, src: str, files: DataFrame, start: str, end: str, grain: str, zipped: bool = False
) -> DataFrame:
    """Lines of the input directories a range visits, and of no other.

    ``files`` is the listing of ``src`` (:func:`list_files`); only the
    directory names of the range reach the driver, a few per visited key.
    """
    grain = "hour" if grain == "hour" else "day"
    select = range_selector(grain, key_list(start, end, grain))
    dirs = sorted({r["part_time"] for r in select(files.select("part_time")).distinct().collect()})
    base = src.rstrip("/")
    paths = [f"{base}/part_time={d}" for d in dirs]
    read = _reader(zipped)
    return read(spark, src, paths) if paths else read(spark, src).where(F.lit(False))


def scan_event_partitions(spark: SparkSession, src: str, start: str, end: str, grain: str = "day",
                          framing: str = "quotes") -> DataFrame:
    """Records of the hour keys (exact) or day keys (prefix) of a range, with
    their width, directory key and eleven event columns."""
    if not sink.path_exists(spark, src):
        raise FileNotFoundError(f"input path does not exist: {src}")
    lines = range_lines(spark, src, list_files(spark, src), start, end, grain)
    return events_from_records(frame_records(lines, framing))
