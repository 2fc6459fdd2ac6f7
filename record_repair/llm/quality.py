"""Telling prose from junk without labels.

Six labellers look at one property of a text each and call it prose or junk, or
abstain. Expectation-maximisation over how often each combination of calls occurs in
the whole corpus estimates how accurate each labeller is. The labels that follow
train a linear scorer on hashed byte pairs and measured properties, which also
judges texts that most labellers abstain on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Buckets that pairs of neighbouring bytes are hashed into.
BUCKETS = 1024

#: About so many documents train the scorer, however large the corpus is.
TRAINED_ON = 4000

ABSTAIN, PROSE, JUNK = 0, 1, 2

#: For each measured property, the value at which a labeller calls prose and that at which it
#: calls junk; between them it abstains.
LIMITS = {
    "repeated_pairs": (0.25, 0.5),
    "repeated_next": (0.05, 0.2),
    "capitals": (0.2, 0.6),
    "symbols": (0.02, 0.06),
    "loud_marks": (0.1, 0.4),
    "unspaced": (0.93, 0.98),
}
LABELLERS = list(LIMITS)

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_LOUD = np.isin(_BYTE, np.frombuffer(b"!#$%&*|=~^<>{}[]\\", dtype=np.uint8))
_PLAIN = np.isin(_BYTE, np.frombuffer(b" \n\r\t.,;:'\"()-?", dtype=np.uint8))
_SYMBOL = (_BYTE < 128) & ~_UPPER & ~_LOWER & ~_PLAIN & ~((_BYTE >= 48) & (_BYTE <= 57))
_SPACE = np.isin(_BYTE, np.frombuffer(b" \n\r\t", dtype=np.uint8))


def measure(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The properties named in ``LIMITS`` and the bytes of the text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    words = (text or "").split()
    n = max(len(words), 1)
    counts = np.bincount(data, minlength=256)
    size = max(len(data), 1)
    pairs = len(set(zip(words, words[1:])))
    cased = counts[_UPPER].sum() + counts[_LOWER].sum()
    properties = (
        1 - pairs / (n - 1) if n > 1 else 0.0,
        sum(map(eq, words, words[1:])) / n,
        counts[_UPPER].sum() / max(cased, 1),
        counts[_SYMBOL].sum() / size,
        counts[_LOUD].sum() / n,
        1 - counts[_SPACE].sum() / size,
    )
    return np.array(properties), data


def calls(properties: np.ndarray, n_bytes: int) -> list[int]:
    """What each labeller says; all abstain on texts under 20 bytes."""
    if n_bytes < 20:
        return [ABSTAIN] * len(LIMITS)
    return [
        PROSE if p <= low else JUNK if p >= high else ABSTAIN
        for p, (low, high) in zip(properties, LIMITS.values(), strict=True)
    ]


def features(properties: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Shares of the hashed byte pairs, the properties against their limits, and a constant."""
    pairs = data[:-1].astype(np.uint32) * 256 + data[1:]
    hashed = (pairs * np.uint32(2654435761)) >> np.uint32(22)
    shares = np.sqrt(np.bincount(hashed, minlength=BUCKETS) / max(len(pairs), 1))
    low, high = np.array(list(LIMITS.values())).T
    placed = np.clip((properties - low) / (high - low), -1, 2)
    return np.concatenate([shares, placed, [1.0]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """How often each labeller is right about prose and about junk, and the scorer's weights."""

    accuracies: dict[str, tuple[float, float]]
    weights: np.ndarray


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each combination of ``votes`` is prose, and the labellers' accuracies.

    Each labeller has its own chances to abstain, to call prose and to call junk, for
    prose and for junk: one that looks at capitals is often wrong about junk without
    any, but seldom when it calls junk. At first any call of junk is believed. The
    accuracies (labellers by two) are the chances to call prose prose and junk junk.
    """
    calls_made = np.stack([votes == call for call in (ABSTAIN, PROSE, JUNK)]).astype(float)
    label = np.where((votes == JUNK).any(axis=1), 0.1, 0.9)
    chances = np.zeros((2, 3, votes.shape[1]))
    for _ in range(rounds):
        for kind, belief in enumerate((label, 1 - label)):
            made = np.einsum("n,cnl->cl", counts * belief, calls_made) + 1.0
            chances[kind] = made / made.sum(axis=0)
        share = (counts @ label + 1) / (counts.sum() + 2)
        prose, junk = np.einsum("cnl,kcl->kn", calls_made, np.log(chances))
        label = 1 / (1 + np.exp(np.clip(junk - prose + np.log((1 - share) / share), -30, 30)))
    return label, np.stack([chances[0, PROSE], chances[1, JUNK]], axis=1)


def train_scorer(x: np.ndarray, label: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, by gradient steps with momentum."""
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    # Junk is rare: both kinds weigh the same in total.
    importance = label / max(label.sum(), 1e-9) + (1 - label) / max((1 - label).sum(), 1e-9)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed - 0.5 * (x.T @ (importance * (p - label)) + 1e-3 * w)
        w = w + speed
    return w


#: What an empty table gives.
KEEP_ALL = QualityModel({}, np.array([0.0] * (BUCKETS + len(LIMITS)) + [1.0]))


def drawn(share: float, *columns: str | Column) -> Column:
    """Whether a hash of ``columns`` lies in the first ``share`` (0 to 1) of all hashes."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5 <= share


def fit_quality_model(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Estimate the labellers over all documents and train the scorer on about ``TRAINED_ON``.

    The driver gets how often each combination of calls occurs, 729 numbers at most,
    and the features of the documents trained on. An empty table gives a scorer that
    keeps everything.
    """
    texts = documents.select(F.col(text_col).alias("text"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            said = [calls(p, len(data)) for p, data in map(measure, batch["text"])]
            votes = pd.DataFrame(said, columns=LABELLERS, dtype="int32")
            yield votes.groupby(LABELLERS, as_index=False).size().rename(columns={"size": "rows"})

    schema = ", ".join(f"{name} int" for name in LABELLERS)
    said = texts.mapInPandas(call, f"{schema}, rows long").groupBy(*LABELLERS).agg(F.sum("rows")).collect()
    if not said:
        return KEEP_ALL
    votes = np.array([r[:-1] for r in said])
    counts = np.array([r[-1] for r in said], dtype=float)
    label, accuracy = estimate_labels(votes, counts)

    share = min(1.0, TRAINED_ON / counts.sum())

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measured = list(map(measure, batch["text"]))
            yield pd.DataFrame(
                {
                    "votes": [calls(p, len(data)) for p, data in measured],
                    "x": [features(p, data).astype(np.float16).tobytes() for p, data in measured],
                }
            )

    def described(some: DataFrame) -> list[Row]:
        texts = some.select(F.col(text_col).alias("text"))
        return texts.mapInPandas(describe, "votes array<int>, x binary").collect()

    # Rows that agree on id and length are drawn together; if all do, that can be none.
    rows = described(documents.filter(drawn(share, id_col, F.length(text_col))))
    rows = rows or described(documents.limit(TRAINED_ON))
    known = {tuple(v): chance for v, chance in zip(votes.tolist(), label, strict=True)}
    x = np.stack([np.frombuffer(r["x"], dtype=np.float16) for r in rows]).astype(np.float64)
    weights = train_scorer(x, np.array([known[tuple(r["votes"])] for r in rows]))
    return QualityModel(dict(zip(LABELLERS, map(tuple, accuracy.tolist()), strict=True)), weights)


def _score(text: str | None, weights: np.ndarray) -> float:
    """The chance that a text is prose; 1 for texts under 20 bytes, which say too little."""
    properties, data = measure(text)
    total = features(properties, data) @ weights if len(data) >= 20 else 30.0
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def score_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``keep`` (0.5 or more) of every row.

    Null and empty texts, and others under 20 bytes, say too little to be called junk
    and are kept. Texts are read whole and never shuffled.
    """
    weights = fit_quality_model(documents, id_col, text_col).weights

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [_score(text, weights) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": scores})

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInPandas(score, f"doc_id {id_type}, quality double")
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def keep_prose(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text :func:`score_quality` would keep, unchanged."""
    weights = fit_quality_model(documents, id_col, text_col).weights

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            yield batch.filter(pa.array([_score(text, weights) >= 0.5 for text in texts], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
