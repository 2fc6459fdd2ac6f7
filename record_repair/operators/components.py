"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from record_repair.plans.session import checkpoint_root

#: About so many links are worked on in one task.
TOGETHER = 100_000


def _stars_from_smallest(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
    linked = both.filter(F.col("b") > F.col("a")).join(smallest, F.col("a") == F.col("_a"))
    return linked.select(F.col("b").alias("a"), F.least("_least", "a").alias("b")).coalesce(tasks).distinct().coalesce(tasks)


def _smaller_to_smallest(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
    others = edges.join(smallest, F.col("a") == F.col("_a")).filter(F.col("b") > F.col("_least"))
    linked = smallest.toDF("a", "b").unionByName(others.select(F.col("b").alias("a"), F.col("_least").alias("b")))
    return linked.coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b`` of one ordered type; direction, repeats
    and loops don't matter, and edges with a null end are left out. Edges are turned
    into stars around the smallest node, in about as many rounds as the logarithm of
    the longest path. Each round is written to the shared checkpoint folder.

    Every task of a round leaves files until the driver frees them, so there are only as
    many tasks as the links need, however many partitions the session's shuffles have.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    tasks = ends.count() // TOGETHER + 1
    ends = ends.coalesce(tasks)
    loops = ends.filter(F.col("a") == F.col("b")).select("a").distinct()
    links = (
        ends.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .coalesce(tasks)
        .checkpoint()
    )
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        links = _smaller_to_smallest(_stars_from_smallest(links, tasks), tasks).checkpoint()
    labelled = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labelled.select(F.col("component").alias("node"), "component").distinct()
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    known = labelled.unionByName(roots)
    return known.unionByName(alone.join(known.select("node"), "node", "left_anti")).coalesce(tasks)
