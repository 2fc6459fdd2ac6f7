"""Hard negatives: rows of other labels that are almost as near to an anchor as its positives.

All rows are scored against the anchors, in two passes that keep only what can count:
first each anchor's nearest rows of its own label, then, for each of these positives,
the nearest rows of other labels inside its window of scores. A secondary sort brings
each anchor's pairs together by descending score. One pass over the sorted stream
opens a window at each positive and emits the negatives that fall into it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from record_repair.llm.best import BoundedHeaps
from record_repair.plans.session import fresh_dir

#: Bytes of anchor vectors that are held by a task. More anchors need further passes over the rows.
ANCHOR_BYTES = 16_000_000

#: Pairs of anchors and rows that a task scores at once.
SCORED = 1_000_000

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(
    rows: DataFrame, is_anchor: Column, scale: int, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """``id``, ``label``, ``is_anchor`` and ``vector`` of all rows that take part.

    A component x becomes floor(``scale`` * x), held where scores could pass 64 bits.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    most = F.floor(F.sqrt(F.lit(9.2e18) / F.greatest(F.size(x), F.lit(1))))
    vector = F.transform(
        x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * F.lit(float(scale))), most), -most).cast("double")
    )
    taking_part = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & finite
    return rows.filter(taking_part).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        vector.alias("vector"),
    )


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """One row for each vector; shorter vectors end in zeros."""
    length = max(map(len, vectors), default=0)
    found = np.zeros((len(vectors), length))
    for at, vector in enumerate(vectors):
        found[at, : len(vector)] = vector
    return found


class Anchors:
    """The anchors of one pass, as arrays."""

    def __init__(self, rows: list):
        self.ids = np.array([r["id"] for r in rows], dtype=np.int64)
        self.labels = np.array([r["label"] for r in rows], dtype=np.int64)
        self.vectors = _matrix([r["vector"] for r in rows])

    def scores(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of all anchors against runs of rows, with the rows' ids and labels."""
        together = max(1, SCORED // max(1, len(self.ids)))
        for batch in batches:
            for start in range(0, len(batch), together):
                rows = batch.iloc[start : start + together]
                vectors = _matrix(rows["vector"].tolist())
                length = min(self.vectors.shape[1], vectors.shape[1])
                a, b = self.vectors[:, :length], vectors[:, :length]
                # Sums of products of doubles are exact as long as none can pass 2**53.
                if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * length >= 2**53:
                    a, b = a.astype(np.int64), b.astype(np.int64)
                yield (a @ b.T).astype(np.int64), rows["id"].to_numpy(), rows["label"].to_numpy()


def _nearest_of_label(anchors: Anchors, positives: int) -> Callable:
    """The nearest rows of one task that share an anchor's label."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = BoundedHeaps(len(anchors.ids), positives)
        for scores, ids, labels in anchors.scores(batches):
            anchor, row = np.nonzero((anchors.labels[:, None] == labels) & (anchors.ids[:, None] != ids))
            heaps.offer(anchor, scores[anchor, row], ids[row])
        anchor, score, row_id = heaps.rows()
        yield pd.DataFrame({"anchor": anchor, "id": row_id, "score": score})

    return run


def _nearest_in_windows(anchors: Anchors, windows: np.ndarray, negatives: int) -> Callable:
    """The nearest rows of one task with another label, for each window ``(anchor, lowest, highest score)``."""
    anchor, lowest, highest = windows.T

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = BoundedHeaps(len(windows), negatives)
        together = max(1, len(anchors.ids))
        for scores, ids, labels in anchors.scores(batches):
            for start in range(0, len(windows), together):
                of = slice(start, start + together)
                near = scores[anchor[of]]
                fits = (near >= lowest[of, None]) & (near <= highest[of, None])
                window, row = np.nonzero(fits & (anchors.labels[anchor[of], None] != labels))
                heaps.offer(window + start, near[window, row], ids[row])
        window, score, row_id = heaps.rows()
        found = pd.DataFrame({"anchor": anchor[window], "id": row_id, "score": score, "window": window})
        # Windows of one anchor overlap; the rows of one window are kept as often as they are there.
        found["copy"] = found.groupby(["window", "id", "score"]).cumcount()
        found = found.drop_duplicates(["anchor", "id", "score", "copy"])
        yield found.assign(anchor_id=anchors.ids[found["anchor"]])[["anchor_id", "id", "score"]]

    return run


def _emit(negatives: int, lowest_percent: int, highest_percent: int) -> Callable:
    """Negatives in the windows of a sorted stream of pairs; holds the windows of one anchor only."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor_id, falling, after, row_id in batch.itertuples(index=False):
                score = ~falling
                if anchor_id != current:
                    current, windows = anchor_id, []
                if not after:
                    windows.append([row_id, score, 0])
                    continue
                for window in windows:
                    positive_id, positive, n = window
                    inside = lowest_percent * positive <= 100 * score <= highest_percent * positive
                    if inside and n < negatives:
                        window[2] = n + 1
                        found.append((anchor_id, positive_id, n + 1, row_id, positive, score))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in MINED.split(", ")])

    return run


def _mine_block(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = rows.mapInPandas(_nearest_of_label(anchors, positives), "anchor int, id long, score long")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).collect()
    # The lowest and highest whole scores of each window, in Python's integers.
    bounds = {(r["anchor"], -(-lowest * r["score"] // 100), highest * r["score"] // 100) for r in near}
    windows = np.array(sorted(b for b in bounds if b[1] <= b[2]), dtype=np.int64).reshape(-1, 3)
    pair = "anchor_id long, id long, score long"
    opened = [(int(anchors.ids[r["anchor"]]), r["id"], r["score"]) for r in near]
    opened = rows.sparkSession.createDataFrame(opened, pair).withColumn("after", F.lit(False))
    found = rows.mapInPandas(_nearest_in_windows(anchors, windows, negatives), pair).withColumn("after", F.lit(True))
    # A secondary sort by anchor, descending score, positives before negatives, and id.
    keyed = opened.unionByName(found).select("anchor_id", F.bitwise_not("score").alias("falling"), "after", "id")
    ordered = keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", "falling", "after", "id")
    return ordered.mapInPandas(_emit(negatives, lowest, highest), MINED)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest_percent: int = 30,
    highest_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The nearest rows of other labels inside the window of each positive of each anchor.

    ``is_anchor`` tells which rows are anchors. A row's score is the inner product of
    its vector with the anchor's, in whole numbers (components are floor(``scale`` *
    x)). An anchor's positives are its ``positives`` best other rows of the same label.
    For each of them the ``negatives`` best rows of other labels are returned whose
    score lies between ``lowest_percent`` and ``highest_percent`` of the positive's, with
    ``rank`` from 1. Equal scores go by ascending id.

    Rows with a null id or label, or a null vector or component, or one that isn't
    finite, take no part. Shorter vectors are read as ending in zeros. Rows that repeat
    an id count one by one, but never as their own anchor's positive, and are one
    anchor. Anchors without positives, and positives without negatives, give no rows.

    Anchors are taken in blocks of about ``ANCHOR_BYTES``, each with two passes over the
    rows, so what is sent to the tasks doesn't grow with them. Only the best rows of
    each task are shuffled.
    """
    spark = rows.sparkSession
    whole = whole_vectors(rows, is_anchor, scale, id_col, vector_col, label_col)
    sought = whole.filter("is_anchor")
    size = sought.agg(F.sum(8 * F.size("vector") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / ANCHOR_BYTES))
    path = fresh_dir(spark, "hard-negatives")
    for block in range(blocks):
        part = sought.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"])
        anchors = Anchors(part.collect())
        found = _mine_block(whole.drop("is_anchor"), anchors, positives, negatives, lowest_percent, highest_percent)
        found.write.mode("append").parquet(path)
    return spark.read.schema(MINED).parquet(path)
