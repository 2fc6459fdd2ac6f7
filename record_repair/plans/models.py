"""Learned checks: reject-rate anomalies and a record-start model.

Both models are fitted with grouped aggregates and applied with joins, so
fitting and scoring scale with the data and nothing but the model's own
small tables is ever shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_repair.functions.ids import quote_count
from record_repair.plans import landing
from record_repair.schema import EXPECTED_FIELDS, RECORD_START_PATTERN
from record_repair.sources.framing import frame_records, numbered_lines
from record_repair.sources.lines import lines_from_table


def reject_rate_anomalies(classified: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Hourly directories whose reject rate breaks from their feed's norm.

    The norm of a (feed, hour of day) is the pooled reject rate of all its
    other directories, so a bad hour cannot hide itself, with half a reject
    in one record added. An hour is flagged when its reject count lies more
    than ``z_limit`` standard deviations from what that rate predicts. The
    deviation covers both the hour's own chance and that of the norm, so few
    records, or few other hours, need a larger break and no minimum.
    """
    hourly = classified.where(F.col("part_time").rlike(r"\A[0-9]{10}\z"))
    per_hour = hourly.groupBy("feed", "part_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejects"),
    ).withColumn("hour_of_day", F.substring("part_time", 9, 2).cast("int"))
    same_hour = Window.partitionBy("feed", "hour_of_day")
    n = F.col("records")
    n_other = F.sum("records").over(same_hour) - n
    rate = (F.sum("rejects").over(same_hour) - F.col("rejects") + 0.5) / (n_other + 1)
    j = per_hour.withColumns({"_other": n_other, "baseline_rate": rate})
    p = F.col("baseline_rate")
    z = (F.col("rejects") - n * p) / F.sqrt(n * p * (1 - p) * (1 + n / (F.col("_other") + 1)))
    return j.select(
        "feed", "part_time", "hour_of_day", "records", "rejects",
        (F.col("rejects") / n).alias("reject_rate"),
        "baseline_rate",
        z.alias("z"),
        (F.abs(z) > z_limit).alias("anomalous"),
    )


def hourly_reject_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly directory with its reject rate, its norm and a flag."""
    return reject_rate_anomalies(landing.with_feed(landing.classified(spark, root), spark, root))


def line_features(lines: DataFrame) -> DataFrame:
    """Local features of each line that hint at a record start.

    Only the line itself and the line before it are looked at, so a stray
    quote earlier in the file cannot change them.
    """
    w = Window.partitionBy("file_id", "chunk").orderBy("ord")
    prev = F.lag("line").over(w)
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    key = F.concat_ws(
        "|",
        F.col("line").rlike(RECORD_START_PATTERN).cast("int").cast("string"),
        F.col("line").startswith('"').cast("int").cast("string"),
        (quote_count(F.col("line")) % 2).cast("string"),
        # Separators up to those of a whole record; more of them say no more than that.
        F.when(commas < EXPECTED_FIELDS, commas.cast("string")).otherwise("more"),
        F.coalesce((quote_count(prev) % 2).cast("string"), F.lit("n")),
        F.coalesce(F.regexp_replace(prev, "\r$", "").endswith('"').cast("int").cast("string"), F.lit("n")),
        (F.col("line") == "").cast("int").cast("string"),
    )
    return lines.withColumn("feature", key)


def fit_start_model(labelled: DataFrame) -> DataFrame:
    """P(start | feature) from lines with a boolean ``is_start``: one row per feature value."""
    return labelled.groupBy("feature").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("is_start").cast("double")).alias("p_start"),
    )


def apply_start_model(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Lines with ``start_flag``; feature values never seen fall back to the pattern.

    The model has one row per distinct feature value (a few hundred at
    most whatever the data size), so it is broadcast.
    """
    feats = line_features(lines)
    j = feats.join(F.broadcast(model.select("feature", "p_start")), "feature", "left")
    flag = F.coalesce(F.col("p_start") >= 0.5, F.col("line").rlike(RECORD_START_PATTERN))
    return j.withColumn("start_flag", flag).drop("feature", "p_start")


def record_start_model(spark: SparkSession, root: str, holdout: float = 0.3, seed: int = 11) -> DataFrame:
    """Fit on balanced files, score on held-out balanced files.

    In a file whose quotes balance, quote framing gives the true record
    starts, which label every line. Files are split by a seeded hash of
    their id; the model is fitted on one part, and on the held-out part the
    record boundaries of line-start framing and of the learned framing are
    compared with the true ones. Returns one row per method with boundary
    precision and recall, and the share of files framed exactly.
    """
    lines = lines_from_table(landing.file_lines(spark, root))
    truth = numbered_lines(lines, "quotes")
    per_file = truth.groupBy("file_id").agg(F.sum(quote_count(F.col("line"))).alias("_q"))
    balanced = per_file.where(F.col("_q") % 2 == 0).select("file_id")
    # A line starts a record when it is the first line of its record.
    first = truth.groupBy("file_id", "record_no").agg(F.min("ord").alias("ord")).withColumn("is_start", F.lit(True))
    labelled = (
        truth.join(balanced, "file_id", "left_semi")
        .join(first.drop("record_no"), ["file_id", "ord"], "left")
        .withColumn("is_start", F.coalesce("is_start", F.lit(False)))
        .select("file_id", "chunk", "ord", "line", "is_start")
    )
    u = F.xxhash64(F.lit(seed), F.col("file_id")).bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    labelled = labelled.withColumn("_test", u < holdout)
    train = labelled.where(~F.col("_test"))
    test = labelled.where(F.col("_test"))
    model = fit_start_model(line_features(train))
    scored = apply_start_model(test.drop("_test"), model)
    pattern = F.col("line").rlike(RECORD_START_PATTERN)
    first_line = F.row_number().over(Window.partitionBy("file_id", "chunk").orderBy("ord"))
    # Chunks are numbered from 0 within a file, so the file's first line is
    # found without a window over the whole file.
    is_first = (F.col("chunk") == 0) & (first_line == 1)
    scored = scored.withColumn("_first", is_first)

    def metrics(method: str, pred: Column) -> DataFrame:
        s = scored.withColumn("_pred", pred | F.col("_first")).withColumn("_true", F.col("is_start") | F.col("_first"))
        per_file = s.groupBy("file_id").agg(
            F.count_if(F.col("_pred") & F.col("_true")).alias("tp"),
            F.count_if(F.col("_pred") & ~F.col("_true")).alias("fp"),
            F.count_if(~F.col("_pred") & F.col("_true")).alias("fn"),
        )
        return per_file.agg(
            F.lit(method).alias("method"),
            F.count(F.lit(1)).alias("files"),
            (F.sum("tp") / (F.sum("tp") + F.sum("fp"))).alias("precision"),
            (F.sum("tp") / (F.sum("tp") + F.sum("fn"))).alias("recall"),
            (F.count_if((F.col("fp") == 0) & (F.col("fn") == 0)) / F.count(F.lit(1))).alias("files_exact"),
        )

    return metrics("start_pattern", pattern).unionByName(metrics("learned", F.col("start_flag")))


def frame_with_start_model(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Records of ``lines`` framed at the starts the model predicts."""
    return frame_records(apply_start_model(lines, model), "start", carry=("part_time",))


def learned_framing_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the files whose quotes do not balance, framed by a start
    model fitted on all balanced files.

    Quote framing would merge everything after a stray quote into one
    record; the learned starts cut such a file where its lines look like
    record starts in well-formed files.
    """
    lines = lines_from_table(landing.file_lines(spark, root))
    truth = numbered_lines(lines, "quotes")
    per_file = truth.groupBy("file_id").agg(F.sum(quote_count(F.col("line"))).alias("_q"))
    balanced = per_file.where(F.col("_q") % 2 == 0).select("file_id")
    unbalanced = per_file.where(F.col("_q") % 2 == 1).select("file_id")
    first = truth.groupBy("file_id", "record_no").agg(F.min("ord").alias("ord")).withColumn("is_start", F.lit(True))
    labelled = (
        truth.join(balanced, "file_id", "left_semi")
        .join(first.drop("record_no"), ["file_id", "ord"], "left")
        .withColumn("is_start", F.coalesce("is_start", F.lit(False)))
    )
    model = fit_start_model(line_features(labelled))
    odd_lines = lines.join(unbalanced, "file_id", "left_semi")
    framed = frame_with_start_model(odd_lines, model)
    return framed.select("file_id", "record_no", "n_lines", "raw")
