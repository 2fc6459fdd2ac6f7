"""Account for every record of a run: each must leave exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_records(source: DataFrame, kept: DataFrame, rejected: DataFrame, key: list[str]) -> DataFrame:
    """Identities whose output count is not 1, or that are absent from the source.

    Each side is counted by ``key`` first (a map-side combined aggregate),
    so the full outer join sees one row per identity and side.
    """
    src = source.groupBy(*key).agg(F.count(F.lit(1)).alias("source_count"))
    out = kept.select(*key).unionByName(rejected.select(*key))
    out = out.groupBy(*key).agg(F.count(F.lit(1)).alias("output_count"))
    j = src.join(out, key, "full_outer")
    sc = F.coalesce(F.col("source_count"), F.lit(0)).cast("long")
    oc = F.coalesce(F.col("output_count"), F.lit(0)).cast("long")
    return j.select(*key, sc.alias("source_count"), oc.alias("output_count")).where(
        (F.col("output_count") != 1) | (F.col("source_count") == 0)
    )
