"""Clean landed files date by date of arrival, and count the quality of each date.

An arrival log tells the stream what to read: one entry per date, with the files that
arrived on it. Each micro-batch takes one entry and reads its files whole, so late and
re-sent files count on the date they came in. Outputs under ``dst``, one directory per
micro-batch, which a replay after a failure writes anew:

    lines/     kept records as compressed text
    counters/  the date and its six counters, if its files hold any record
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from record_repair import jobs
from record_repair.schema import COUNTER_COLUMNS
from record_repair.sources.framing import in_one_chunk
from record_repair.streaming.landing import text_lines

ARRIVALS = "arrival_date date, path string"
COUNTERS = "arrival_date date, " + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)


def log_arrivals(files: DataFrame, log: str) -> None:
    """Add the dates of ``files(arrival_date, path)`` to the arrival log, in their order.

    An entry is final: a date that the log already has raises an error. Log a date once it is over.
    """
    dates = [r.arrival_date for r in files.select("arrival_date").distinct().orderBy("arrival_date").collect()]
    for date in dates:
        # One file per entry, as the stream takes one file at a time.
        entry = files.where(F.col("arrival_date") == F.lit(date)).select("arrival_date", "path")
        entry.coalesce(1).write.parquet(f"{log}/{date}")


def _clean_date(src: str, dst: str, codec: str | None, dialect: str, framing: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Names of the files of one date.
        arrived = batch.collect()
        if not arrived:
            return
        lines = text_lines(spark, src, [r.path for r in arrived])
        classified = jobs.classify_lines(lines, framing, in_one_chunk(lines))
        counters = jobs.write_clean(classified, f"{dst}/lines/batch_id={batch_id}", codec, dialect)
        row = (arrived[0].arrival_date, *[counters[c] for c in COUNTER_COLUMNS])
        rows = spark.createDataFrame([row] if counters["records_in"] else [], COUNTERS)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{dst}/counters/batch_id={batch_id}")

    return run


def clean_arrivals_stream(
    spark: SparkSession,
    src: str,
    log: str,
    dst: str,
    checkpoint: str,
    codec: str | None = "gzip",
    dialect: str = "compat",
    framing: str = "quotes",
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning the text files under ``src`` that ``log`` lists, one date per micro-batch.

    ``checkpoint`` remembers the dates that were read; a restart goes on with the next one.
    """
    entries = (
        spark.readStream.schema(ARRIVALS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(log)
    )
    writer = entries.writeStream.foreachBatch(_clean_date(src, dst, codec, dialect, framing))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arrival_counters(spark: SparkSession, dst: str) -> DataFrame:
    """The six counters of each date whose files held records."""
    columns = [c.split()[0] for c in COUNTERS.split(", ")]
    return spark.read.schema(COUNTERS).parquet(f"{dst}/counters").select(*columns)
