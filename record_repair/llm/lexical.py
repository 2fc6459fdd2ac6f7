"""The documents that match each item of a query set best, by weighted terms.

The search runs in reverse: the items are indexed, not the documents. Each task gets
the inverted index over the items' terms, streams its documents' term counts through
it and keeps a bounded heap of the best documents for each item. The heaps of all
tasks are then merged. So documents are never shuffled, and only the best ones leave
a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_repair.llm.best import BoundedHeaps
from record_repair.plans.session import fresh_dir

#: Bytes of item texts that are indexed together. More items need further passes over the documents.
INDEXED = 16_000_000

#: Additions to scores, and scores, that a task works on at once.
SCORED = 1_000_000

#: Letters in lower case and digits stay; other ASCII characters separate terms.
_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

RANKED = "item_id {0}, rank int, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_TERMS).split() if text else []


class ItemIndex:
    """The inverted index of some items: for each term, the items that hold it and how often."""

    def __init__(self, texts: list[bytes | None]):
        self.n_items = len(texts)
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(terms_of(text)).items():
                postings.setdefault(term, []).append((item, times))
        self.place = {term: at for at, term in enumerate(postings)}
        lengths = np.array([len(p) for p in postings.values()], dtype=np.int64)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        pairs = np.array([pair for p in postings.values() for pair in p], dtype=np.int64).reshape(-1, 2)
        self.items, self.times = pairs[:, 0], pairs[:, 1]

    def counts(self, text: bytes | None) -> tuple[int, dict[int, int]]:
        """The number of a document's terms, and how often it holds each term of the items."""
        terms, place = terms_of(text), self.place
        return len(terms), {place[t]: n for t, n in Counter(terms).items() if t in place}


def _count_terms(index: ItemIndex) -> Callable:
    """For each term of the items, the documents with it; as -1 all with terms, as -2 all their terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(len(index.place), dtype=np.int64)
        documents = terms = 0
        for batch in batches:
            for text in batch["text"]:
                n, counts = index.counts(text)
                documents += n > 0
                terms += n
                holding[list(counts)] += 1
        found = np.flatnonzero(holding)
        yield pd.DataFrame(
            {"term": np.concatenate([found, [-1, -2]]), "n": np.concatenate([holding[found], [documents, terms]])}
        )

    return run


def _runs(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of documents that cost about ``SCORED`` together."""
    run = np.cumsum(costs) // SCORED
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    return zip(starts, [*starts[1:], len(costs)])


def _rank(index: ItemIndex, weights: np.ndarray, documents: int, terms: int, best: int) -> Callable:
    """The best documents of one task for each item."""

    def damping(n: int) -> int:
        return 25 + 75 * n * documents // terms if n else 0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = BoundedHeaps(index.n_items, best)
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            counted = [index.counts(text) for text in batch["text"]]
            held = np.array([len(c) for _, c in counted], dtype=np.int64)
            firsts = np.concatenate([[0], np.cumsum(held)])
            term = np.fromiter((t for _, c in counted for t in c), dtype=np.int64, count=firsts[-1])
            tf = np.fromiter((n for _, c in counted for n in c.values()), dtype=np.int64, count=firsts[-1])
            damped = np.repeat(np.array([damping(n) for n, _ in counted], dtype=np.int64), held)
            gain = weights[term] * ((1_000_000_000 * tf) // (1_000 * tf + 8 * damped))
            spread = index.lengths[term]
            work = np.diff(np.concatenate([[0], np.cumsum(spread)])[firsts])
            for start, stop in _runs(work + index.n_items):
                # Each term that a document holds adds to all items in the term's posting list.
                of = slice(firsts[start], firsts[stop])
                lists, rows = spread[of], stop - start
                posting = np.repeat(index.starts[term[of]] - np.cumsum(lists) + lists, lists) + np.arange(lists.sum())
                row = np.repeat(np.repeat(np.arange(rows), held[start:stop]), lists)
                scores = np.zeros(index.n_items * rows, dtype=np.int64)
                np.add.at(scores, index.items[posting] * rows + row, np.repeat(gain[of], lists) * index.times[posting])
                scored = np.flatnonzero(scores > 0)
                heaps.offer(scored // rows, scores[scored], doc_ids[start + scored % rows])
        item, score, doc_id = heaps.rows()
        yield pd.DataFrame({"item": item, "doc_id": doc_id, "score": score})

    return run


def _rank_block(documents: DataFrame, items: list, id_type: str, best: int) -> DataFrame:
    spark = documents.sparkSession
    index = ItemIndex([text for _, text in items])
    counted = documents.mapInPandas(_count_terms(index), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in counted.collect()}
    n_documents, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.place))],
        dtype=np.int64,
    )
    found = documents.filter("doc_id IS NOT NULL").mapInPandas(
        _rank(index, weights, n_documents, n_terms, best), "item int, doc_id long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    names = spark.createDataFrame([(at, item_id) for at, (item_id, _) in enumerate(items)], f"item int, item_id {id_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    best: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document scores for each of the item's terms that it holds, repeated ones
    included: the term's weight, which falls with the number of documents that hold
    it, times a share of a million that grows with its occurrences and shrinks with
    the document's length against the average. Equal scores are ranked by ascending
    document id. Only documents with a score above 0 are returned.

    Null and empty texts have no terms. Documents without an id count towards the
    statistics but are not returned. Repeated documents are ranked one by one. Equal
    rows of ``items`` are one item; rows that share only the id are ranked separately.
    Without documents or items the result is empty.

    Items are indexed in blocks of about ``INDEXED`` bytes of text, each with two
    passes over the documents, so what is sent to the tasks doesn't grow with them.
    """
    spark = documents.sparkSession
    sought = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = sought.schema["item_id"].dataType.simpleString()
    size = sought.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / INDEXED))
    path = fresh_dir(spark, "ranked-documents")
    for block in range(blocks):
        part = sought.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"]) for r in part.collect()]
        _rank_block(texts, rows, id_type, best).write.mode("append").parquet(path)
    return spark.read.schema(RANKED.format(id_type)).parquet(path)
