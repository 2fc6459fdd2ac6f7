"""Tagging toxic spans with a linear-chain conditional random field.

Labels exist for whole documents only. Words that occur far more often in toxic
documents than in others label the tokens to train on: inside toxic documents they
count as toxic, all else does not. The random field learns how strongly each such
word, and a toxic word beside it, speaks for a tag. Forward-backward over a sentence
gives each word's chance to be toxic; those chances add up to the document's score
and mark the offending places.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many documents of each label train the model.
TRAINED_ON = 2000

WORD = re.compile(r"\w+")

#: A sentence ends at these marks; the chain starts anew after them.
SENTENCE_END = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` have weights for the toxic tag; ``plain`` is the weight of any other word.

    ``steps`` holds the weight of each pair of neighbouring tags. ``from_chances`` turns
    the sum and the largest of a document's chances into its score (constant first).
    """

    words: dict[str, float]
    plain: float
    steps: np.ndarray
    from_chances: np.ndarray


def chances(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's chance of the toxic tag.

    ``weights`` has one row for each sentence, padded at the end; ``lengths`` its words.
    """
    n, width = weights.shape
    inside = np.arange(width) < lengths[:, None]
    forward = np.zeros((n, width, 2))
    backward = np.zeros((n, width, 2))
    local = np.stack([np.zeros_like(weights), weights], axis=2)
    forward[:, 0] = local[:, 0]
    for i in range(1, width):
        forward[:, i] = np.logaddexp(forward[:, i - 1, :1] + steps[0], forward[:, i - 1, 1:] + steps[1]) + local[:, i]
    for i in range(width - 2, -1, -1):
        after = local[:, i + 1] + backward[:, i + 1]
        reached = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        backward[:, i] = np.where(inside[:, i + 1, None], reached, 0.0)
    both = forward + backward
    return np.where(inside, 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -50, 50))), 0.0)


def _pair_chances(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`chances` and the expected number of each pair of neighbouring tags."""
    marginal = chances(weights, lengths, steps)
    bumped = np.zeros((2, 2))
    # The expected counts are the slopes of the log-partition function in the steps.
    for a in range(2):
        for b in range(2):
            more = steps.copy()
            more[a, b] += 1e-4
            bumped[a, b] = (_log_partition(weights, lengths, more) - _log_partition(weights, lengths, steps)) / 1e-4
    return marginal, bumped


def _log_partition(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> float:
    value = np.stack([np.zeros(len(weights)), weights[:, 0]], axis=1)
    for i in range(1, weights.shape[1]):
        new = np.logaddexp(value[:, :1] + steps[0], value[:, 1:] + steps[1])
        new[:, 1] += weights[:, i]
        value = np.where((i < lengths)[:, None], new, value)
    return float(np.logaddexp(value[:, 0], value[:, 1]).sum())


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, as many as ``WORD`` finds in the text as it is."""
    return [word.lower() for word in WORD.findall(text)]


def sentences(text: str) -> list[tuple[int, list[str]]]:
    """The words in lower case of each sentence, with the place where it begins."""
    found, at = [], 0
    for end in [*SENTENCE_END.finditer(text), None]:
        upto = end.start() if end else len(text)
        words = words_of(text[at:upto])
        if words:
            found.append((at, words))
        at = end.end() if end else upto
    return found


def _padded(rows: list[list[int]], fill: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    padded = np.full((len(rows), int(lengths.max())), fill)
    for i, row in enumerate(rows):
        padded[i, : len(row)] = row
    return padded, lengths


def telling_words(texts: list[str], toxic: list[int]) -> list[str]:
    """Words that are at least e**2 times as likely in toxic documents as in others.

    A word counts once for each document with it, but not more often than there are
    different words before it, so that copies of one document don't make its words
    telling. It must count three times at least, and once for every 100 toxic documents.
    """
    before: list[dict[str, set[str]]] = [defaultdict(set), defaultdict(set)]
    holding: list[Counter[str]] = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        words = words_of(text)
        holding[label].update(set(words))
        for last, word in zip(["", *words], words, strict=False):
            before[label][word].add(last)
    totals = [toxic.count(0) + 1, toxic.count(1) + 1]
    count = {word: min(n, len(before[1][word])) for word, n in holding[1].items()}
    least = max(3, totals[1] / 100)
    found = [
        word
        for word, n in count.items()
        if n >= least and n / totals[1] >= np.exp(2) * (holding[0][word] + 0.1) / totals[0]
    ]
    return sorted(found, key=lambda word: (-count[word], word))


def train_toxicity(texts: list[str], toxic: list[int], rounds: int = 60) -> ToxicityModel:
    """Train the random field and the document score on whole labelled texts.

    Without both labels nothing can be learned, and every text scores 0.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), np.array([-10.0, 0.0, 0.0]))
    places = {word: i + 1 for i, word in enumerate(telling_words(texts, toxic))}
    rows, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        for _, words in sentences(text):
            known = [places.get(w, 0) for w in words]
            # Long sentences are trained on in pieces of 60 words; those without known words say little.
            for i in range(0, len(words), 60):
                if any(known[i : i + 60]):
                    rows.append(known[i : i + 60])
                    tags.append([int(label and w in places) for w in words[i : i + 60]])
    if not rows:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), np.array([-10.0, 0.0, 0.0]))
    known, lengths = _padded(rows, 0)
    tagged, _ = _padded(tags, 0)
    inside = np.arange(known.shape[1]) < lengths[:, None]
    weights, steps = np.zeros(len(places) + 1), np.zeros((2, 2))
    weights[0] = -4.0
    pairs = np.array(
        [[(inside[:, 1:] & (tagged[:, :-1] == a) & (tagged[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)]
    )
    seen = np.bincount(known[inside], minlength=len(weights)) + 1.0
    wanted = np.bincount(known[inside], weights=tagged[inside], minlength=len(weights))
    for _ in range(rounds):
        marginal, expected = _pair_chances(weights[known], lengths, steps)
        got = np.bincount(known[inside], weights=marginal[inside], minlength=len(weights))
        weights = weights + np.clip(4 * (wanted - got) / seen - 0.01 * weights, -1, 1)
        steps = steps + np.clip((pairs - expected) / (pairs + 10.0), -0.2, 0.2) - 0.01 * steps
    words = dict(zip(places, weights[1:].tolist(), strict=True))
    model = ToxicityModel(words, float(weights[0]), steps, np.zeros(3))
    x = np.array([[1.0, *_summary(text, model)[:2]] for text in texts])
    label = np.array(toxic, dtype=float)
    w = np.zeros(3)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w = w - np.linalg.solve(curvature, x.T @ (p - label) + 0.01 * w)
    return ToxicityModel(words, model.plain, steps, w)


def _summary(text: str, model: ToxicityModel) -> tuple[float, float, list[tuple[int, int]]]:
    """Logarithm of 1 plus the sum of the chances, the largest chance, and the toxic places.

    Only sentences with a word that speaks for the toxic tag are worked through; in
    others every chance is next to nothing.
    """
    telling = [(at, words) for at, words in sentences(text) if any(model.words.get(w, -1.0) > 0 for w in words)]
    if not telling:
        return 0.0, 0.0, []
    total, largest, places = 0.0, 0.0, []
    for at, words in telling:
        weights = np.array([[model.words.get(w, model.plain) for w in words]])
        chance = chances(weights, np.array([len(words)]), model.steps)[0]
        total += float(chance.sum())
        largest = max(largest, float(chance.max()))
        if chance.max() >= 0.5:
            found = WORD.finditer(text, at)
            places += [m.span() for m, c in zip(found, chance, strict=False) if c >= 0.5]
    return float(np.log1p(total)), largest, places


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Train on labelled documents for which ``known`` holds, about ``TRAINED_ON`` of each label.

    ``labels`` has the id and ``toxic``, 0 or 1; null labels are left out. Only the
    documents drawn reach the driver.
    """
    labelled = labels.filter(known & F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("_id"), "toxic")
    rows = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in rows.items():
        share = F.when(F.col("toxic") == label, min(1.0, TRAINED_ON / n)).otherwise(share)
    drawn = labelled.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = texts.filter(F.col("_text").isNotNull()).join(F.broadcast(drawn), "_id").select("_text", "toxic").collect()
    found = sorted((r[0], r[1]) for r in found)
    return train_toxicity([t for t, _ in found], [x for _, x in found])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (toxic words, by code point) of every row.

    Null and empty texts get the score of a text without any toxic word.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                total, largest, places = _summary(text or "", model)
                value = float(model.from_chances @ np.array([1.0, total, largest]))
                scores.append(float(1 / (1 + np.exp(-np.clip(value, -30, 30)))))
                spans.append([{"start": a, "end": b} for a, b in places])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "spans": spans})

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")
