"""Customer reports: session-based repair, identity graph, sketches, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair.functions.ids import utf8_bytes
from record_repair.functions.text import session_id
from record_repair.operators import components
from record_repair.operators.quality import day_key
from record_repair.operators.rewrite import safe_line
from record_repair.plans import landing
from record_repair.plans.session import fresh_dir


def _kept_with_sid(spark: SparkSession, root: str) -> DataFrame:
    return landing.kept(spark, root).withColumn("sid", session_id(F.col("event_property")))


def resolve_customer_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Repair bad customer ids from good events of the same session."""
    k = _kept_with_sid(spark, root)
    good = k.where((F.col("customer_issues") == 0) & F.col("sid").isNotNull())
    per_sid = good.groupBy("sid").agg(
        F.count_distinct("customer_id").alias("_n"), F.min("customer_id").alias("_cid")
    )
    bad = k.where(F.col("customer_issues") > 0).select("sid", "file_id", "record_no")
    # Events without a session match nothing; kept out of the join, they don't share one key.
    alone = bad.where(F.col("sid").isNull()).withColumns(
        {"_n": F.lit(None).cast("long"), "_cid": F.lit(None).cast("string")}
    )
    j = bad.where(F.col("sid").isNotNull()).join(per_sid, "sid", "left").unionByName(alone)
    status = (
        F.when(F.col("sid").isNull(), "no_session")
        .when(F.col("_n").isNull(), "no_match")
        .when(F.col("_n") == 1, "resolved")
        .otherwise("ambiguous")
    )
    return j.select(
        "file_id", "record_no", "sid", status.alias("status"),
        F.when(F.col("_n") == 1, F.col("_cid")).alias("resolved_customer_id"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each left node of a bipartite edge list ``(node, via)`` with the
    smallest node reachable through shared ``via`` values, as ``(node, component)``.

    Every node of a ``via`` value is linked to its smallest one, which connects
    them without all pairs.
    """
    first = edges.groupBy("via").agg(F.min("node").alias("b"))
    return components.connected_components(edges.join(first, "via").select(F.col("node").alias("a"), "b"))


def customer_identity_components(spark: SparkSession, root: str) -> DataFrame:
    k = _kept_with_sid(spark, root)
    good = k.where((F.col("customer_issues") == 0) & F.col("sid").isNotNull())
    edges = good.select(F.col("customer_id").alias("node"), F.col("sid").alias("via"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("customer_id"), "component", "size")


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid customers per day, by theta sketches: exact up to 16,384
    customers, and with a standard error under 1% beyond."""
    k = landing.kept(spark, root).where(F.col("customer_issues") == 0)
    k = k.withColumn("day", day_key()).where(F.col("day").isNotNull())
    sketch = F.theta_sketch_agg("customer_id", 14)
    return k.groupBy("day").agg(F.theta_sketch_estimate(sketch).cast("long").alias("customers"))


def approx_record_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p99 and p99.9 of record bytes per feed, by Greenwald-Khanna
    summaries with 0.01% rank error, merged across tasks."""
    r = landing.with_feed(landing.records(spark, root), spark, root)
    r = r.withColumn("bytes", utf8_bytes(F.col("raw")))
    q = r.groupBy("feed").agg(F.percentile_approx("bytes", [0.5, 0.99, 0.999], 10000).alias("_q"))
    return q.select("feed", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p99", "p999"))])


def approx_heavy_customers(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Customers with at least ``share`` of valid kept events.

    Counts are exact (a map-side combined aggregate, so each task ships one
    partial count per customer), which keeps every customer above 1% and none
    under 0.5% with the default threshold. They are stored once and read for the
    total, which is one row joined on a constant key, and for the customers.
    """
    k = landing.kept(spark, root).where(F.col("customer_issues") == 0)
    path = fresh_dir(spark, "customer-events")
    k.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events")).write.parquet(path)
    counts = spark.read.schema("customer_id string, events bigint").parquet(path)
    total = counts.agg(F.sum("events").alias("_n")).withColumn("_k", F.lit(1))
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("events") >= F.col("_n") * share).select("customer_id", "events")


def sample_kept_events(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample: a record is chosen when a seeded hash
    of its identity falls under the fraction, so reruns pick the same rows."""
    k = landing.kept(spark, root)
    h = F.xxhash64(F.lit(seed), F.col("file_id"), F.col("record_no"))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return k.where(u < fraction).select("file_id", "record_no", safe_line().alias("line"))


RESOLVE_CUSTOMER_BY_SESSION_SQL = landing.RECORDS_SQL + r"""
, kept AS (
  SELECT *, nullif(regexp_extract(event_property, '"sid":"([^"]*)', 1), '') AS sid FROM classified WHERE reject_reason IS NULL),
good AS (
  SELECT sid, count(DISTINCT customer_id) AS customers, min(customer_id) AS customer_id
  FROM kept WHERE customer_issues = 0 AND sid IS NOT NULL GROUP BY sid)
SELECT k.file_id, k.record_no, k.sid,
       CASE WHEN k.sid IS NULL THEN 'no_session' WHEN customers IS NULL THEN 'no_match'
            WHEN customers = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE WHEN customers = 1 THEN good.customer_id END AS resolved_customer_id
FROM kept k LEFT JOIN good USING (sid) WHERE k.customer_issues > 0
"""

CUSTOMERS_DAILY_SQL = landing.RECORDS_SQL + r"""
SELECT part_time[1:8] AS day, count(DISTINCT customer_id) AS customers FROM classified
WHERE reject_reason IS NULL AND customer_issues = 0 AND regexp_matches(part_time, '^[0-9]{8}') GROUP BY ALL
"""

CUSTOMER_EVENTS_SQL = landing.RECORDS_SQL + r"""
SELECT customer_id, count(*) AS events FROM classified
WHERE reject_reason IS NULL AND customer_issues = 0 GROUP BY customer_id
"""

RECORD_SIZES_SQL = landing.RECORDS_SQL + r"""
SELECT feed, list(strlen(raw) ORDER BY strlen(raw)) AS sizes FROM records JOIN landing_files USING (file_id) GROUP BY feed
"""
