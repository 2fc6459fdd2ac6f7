"""Naming the language of texts, and of the parts of mixed texts.

The script of a word narrows down the languages it can be in. Its character triples
score each of those. Over the words of a text, Viterbi's algorithm finds the best
sequence of languages when each switch costs a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many documents of each language train the model.
TRAINED_ON = 1500

#: Buckets that character triples are hashed into.
BUCKETS = 1 << 15

#: What a switch of language costs, in units of log-likelihood.
SWITCH = 12.0

#: First code points of the ranges told apart by script: Latin, Greek, Cyrillic, Armenian, Hebrew,
#: Arabic, other scripts of South and East Asia, kana, Han, Hangul, and the rest.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x3040, 0x3400, 0xAC00, 0xD7B0])


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def word_triples(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character triples of the words of a text, one for each letter.

    Returns the triples, where each word's begin, and the place and script of each
    word. Words are runs of letters; a triple is a letter with both neighbours.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)
    padded = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    triples = padded[:-2] * np.uint64(961748927) + padded[1:-1] * np.uint64(982451653) + padded[2:] * np.uint64(472882027)
    hashed = ((triples >> np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64)
    begins = letter & ~np.concatenate([[False], letter[:-1]])
    places = np.flatnonzero(begins)
    starts = (np.cumsum(letter) - 1)[places]
    scripts = np.searchsorted(SCRIPTS, codes[places], side="right") - 1
    return hashed[letter], starts, places, scripts


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of triples (``BUCKETS`` by language), and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def train_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count triples and scripts for each language. Without texts there is no language."""
    names = sorted(set(languages))
    counts = np.full((BUCKETS, len(names)), 0.5)
    scripts = np.zeros((len(SCRIPTS), len(names)))
    for text, language in zip(texts, languages, strict=True):
        place = names.index(language)
        triples, _, _, script = word_triples(text)
        counts[:, place] += np.bincount(triples, minlength=BUCKETS)
        scripts[:, place] += np.bincount(script, minlength=len(SCRIPTS))
    likely = np.log(counts / counts.sum(axis=0))
    # A language uses a script if at least one in fifty of its words is written in it.
    used = scripts >= np.maximum(0.02 * scripts.sum(axis=0), 1)
    return LanguageModel(names, likely.astype(np.float32), used)


def best_sequence(scores: np.ndarray, switch: float) -> np.ndarray:
    """The sequence of columns with the greatest sum of ``scores``, less ``switch`` for each change."""
    n, k = scores.shape
    total = scores.sum(axis=0)
    best = int(np.argmax(total))
    # If no stretch of any other column gains half a switch, changing never pays.
    gains = np.vstack([np.zeros(k), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= switch / 2:
        return np.full(n, best)
    came_from = np.empty((n, k), dtype=np.int32)
    stay = np.arange(k)
    value = np.zeros(k)
    for i in range(n):
        top = int(value.argmax())
        changed = value[top] - switch > value
        came_from[i] = np.where(changed, top, stay)
        value = np.where(changed, value[top] - switch, value) + scores[i]
    path = np.empty(n, dtype=np.int64)
    at = int(value.argmax())
    for i in range(n - 1, -1, -1):
        path[i] = at
        at = int(came_from[i, at])
    return path


def label_words(text: str | None, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its place, its letters and its language as a place in ``model.languages``."""
    triples, starts, places, scripts = word_triples(text or "")
    if not len(starts) or not model.languages:
        return places[:0], places[:0], places[:0]
    scores = np.add.reduceat(model.triples[triples], starts, axis=0).astype(np.float64)
    # A script that no language uses leaves them all as candidates.
    allowed = model.scripts | ~model.scripts.any(axis=1, keepdims=True)
    scores = np.where(allowed[scripts], scores, scores - 100.0)
    letters = np.diff(np.append(starts, len(triples)))
    return places, letters, best_sequence(scores, SWITCH)


def language_spans(text: str | None, model: LanguageModel) -> list[tuple[int, int, str]]:
    """Stretches of one language each: first word's place, end of the text or next stretch, language."""
    places, _, path = label_words(text, model)
    first = np.flatnonzero(np.append(True, path[1:] != path[:-1])) if len(path) else path
    ends = [*places[first[1:]].tolist(), len(text or "")] if len(path) else []
    return [(int(places[i]), end, model.languages[path[i]]) for i, end in zip(first, ends, strict=True)]


def fit_languages(documents: DataFrame, known: Column, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on documents for which ``known`` holds, about ``TRAINED_ON`` of each language.

    Documents are drawn by a hash of their text. Only those drawn reach the driver, and
    of equal texts only one, so that a text with very many copies does not outweigh the rest.
    """
    labelled = documents.filter(known & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = {r[0]: r[1] for r in labelled.groupBy(lang_col).agg(F.approx_count_distinct(text_col)).collect()}
    if not rows:
        return train_languages([], [])
    share = F.create_map(*(F.lit(x) for k, n in rows.items() for x in (k, min(1.0, TRAINED_ON / n))))
    drawn = F.xxhash64(text_col) / 2.0**64 + 0.5 <= share[F.col(lang_col)]
    found = labelled.filter(drawn).select(text_col, lang_col).distinct().collect()
    return train_languages([r[0] for r in found], [r[1] for r in found])


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row.

    ``lang_pred`` is the language of most letters and ``score`` their share.
    ``spans`` (``start``, ``end``, ``lang``) cover the text by code point of its lower
    case. Null texts and texts without a letter get ``und``, score 0 and no spans.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                places, letters, path = label_words(text, model)
                if not len(path):
                    found.append(("und", 0.0, []))
                    continue
                totals = np.bincount(path, weights=letters, minlength=len(model.languages))
                top = int(totals.argmax())
                first = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
                ends = [*places[first[1:]].tolist(), len(text)]
                spans = [
                    {"start": int(places[i]), "end": end, "lang": model.languages[path[i]]}
                    for i, end in zip(first, ends, strict=True)
                ]
                found.append((model.languages[top], float(totals[top] / totals.sum()), spans))
            result = pd.DataFrame(found, columns=["lang_pred", "score", "spans"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        identify,
        f"doc_id {id_type}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>",
    )
