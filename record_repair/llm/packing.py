"""Packing documents into batches of similar length with little padding.

The lengths of all documents are counted in a histogram. Dynamic programming over
it finds the bucket boundaries with the least padding, and each bucket is cut into
batches that hold no more than a budget of tokens after padding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.llm.numbering import number_rows
from record_repair.plans.session import checkpoint_root

#: A token: a run of letters, digits and joined marks, or any other visible character.
TOKEN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]"

#: Lengths up to this are counted one by one; above it, in this many cells per doubling.
FINE = 128


def count_tokens(text: Column) -> Column:
    """Tokens of a text: words and marks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def length_histogram(lengths: DataFrame, length: str) -> DataFrame:
    """``longest`` and ``rows`` of each cell of lengths; each doubling has at most ``FINE`` cells.

    So the histogram has a few thousand rows at most, whatever the number of documents.
    """
    n = F.col(length)
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(n, F.lit(FINE)) / F.lit(FINE))))
    cell = F.floor(n / step)
    return (
        lengths.groupBy(step.alias("step"), cell.alias("cell"))
        .agg(F.max(n).alias("longest"), F.count(F.lit(1)).alias("rows"))
        .select("longest", "rows")
    )


def best_boundaries(longest: list[int], rows: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that pad the counted rows least.

    A bucket pads its rows to its upper bound, so its cost is the bound times its
    rows. ``longest`` must ascend. No rows give no boundaries.
    """
    if not longest:
        return []
    top = np.array(longest, dtype=np.float64)
    before = np.concatenate([[0.0], np.cumsum(np.array(rows, dtype=np.float64))])
    n = len(top)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = []
    for _ in range(min(buckets, n)):
        new, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        new[0] = 0.0
        for end in range(1, n + 1):
            total = cost[:end] + top[end - 1] * (before[end] - before[:end])
            start[end] = int(np.argmin(total))
            new[end] = total[start[end]]
        cost = new
        starts.append(start)
    bounds, end = [], n
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(top[end - 1]))
        end = int(start[end])
    return sorted(bounds)


def pack_documents(
    documents: DataFrame,
    buckets: int = 16,
    budget: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bucket, batch and place of every document.

    Returns ``doc_id``, ``n_tokens``, ``bucket``, ``padded_length`` (the bucket's
    upper bound), ``batch`` (numbered from 0 within the bucket) and ``place`` (from 0
    within the batch). A batch holds as many rows as fit the ``budget`` at the padded
    length; a document longer than the budget is a batch by itself. Every input row
    gives one row; null and empty texts have length 0 and are packed like others.
    An empty table gives an empty result.
    """
    lengths = documents.select(
        F.col(id_col).alias("doc_id"), count_tokens(F.col(text_col)).alias("n_tokens")
    )
    # The texts are read once; everything else works on this table of ids and lengths.
    checkpoint_root(documents.sparkSession)
    lengths = lengths.checkpoint()
    cells = sorted((r["longest"], r["rows"]) for r in length_histogram(lengths, "n_tokens").collect())
    bounds = best_boundaries([c[0] for c in cells], [c[1] for c in cells], buckets) or [0]
    upper = F.array(*(F.lit(b).cast("long") for b in bounds))
    bucket = F.size(F.filter(upper, lambda b: b < F.col("n_tokens")))
    placed = lengths.withColumn("bucket", bucket).withColumn(
        "padded_length", F.element_at(upper, F.col("bucket") + 1)
    )
    numbered = number_rows(placed, "bucket", ["doc_id", "n_tokens"], "_number")
    fit = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.col("padded_length"), F.lit(1))))
    return numbered.select(
        "doc_id",
        "n_tokens",
        "bucket",
        "padded_length",
        F.floor(F.col("_number") / fit).alias("batch"),
        (F.col("_number") % fit).alias("place"),
    )
