"""Gapless numbering of the rows of a group, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    rows: DataFrame, group: str, order: Sequence[str], name: str, slices: int = 1024
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows are dealt into ``slices`` slices of a group by a hash of ``order``. Each
    slice is numbered by itself and starts where the slices before it end, so a
    group that holds most rows is still spread over many tasks. The table of
    slice sizes has at most ``slices`` rows for each group.

    ``order`` should identify a row; rows that agree on it are interchangeable.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = dealt.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_start_slice"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(within))
    same: Column = F.col(group).eqNullSafe(F.col("_group")) & (
        F.col("_slice") == F.col("_start_slice")
    )
    return (
        numbered.join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_slice", "_group", "_start_slice", "_start", "_row")
    )
