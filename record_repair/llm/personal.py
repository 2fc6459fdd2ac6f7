"""Finding and masking personal data in texts.

E-mail addresses, IP addresses, payment cards and phone numbers have a strict form
and are found by it. Passwords, tokens and keys have none: any word of letters and
digits may be one. Such candidates are judged by weak supervision. Four labellers
vote on each (the shape of the value, a list of telling words before it, an
assignment or quote around it, and a mix of many digits). Expectation-maximisation over
the votes of all candidates estimates how reliable each labeller is, and the labels
that follow train the classifier that decides which candidates are personal.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.llm.decontamination import let

#: Each kind's form, written so that it takes linear time on any text.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMS, "secret"]

#: A number from 0 to 255, with any leading zeros.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A word of 12 or more letters and digits, both present, with what is assigned to it.
CANDIDATE = (
    r"(?<![A-Za-z0-9])(?:[A-Za-z_]++\x20?[=:]\x20?[\x22\x27]?)?+"
    r"(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+"
)

#: Words that announce a secret.
SECRET_WORDS = ["password", "passwd", "pwd", "passphrase", "token", "secret", "key", "apikey", "bearer"]

LABELLERS = ["shape", "word", "assigned", "digits"]

#: Code points in each block of a text that is masked.
BLOCK = 1_000


def _votes(value: Column) -> list[Column]:
    """One vote, 0 or 1, of each labeller on a candidate."""
    secret = F.regexp_extract(value, r"[A-Za-z0-9]++$", 0)
    word = F.lower(F.regexp_extract(value, r"^([A-Za-z_]++)\x20?[=:]", 1))
    digits = F.length(secret) - F.length(F.translate(secret, "0123456789", ""))
    votes = [
        secret.rlike(r"^(?:[0-9a-f]++|[0-9A-F]++)$"),
        word.isin(SECRET_WORDS),
        value.rlike(r"[=:\x22\x27]"),
        (digits >= 4),
    ]
    return [F.coalesce(v, F.lit(False)).cast("int") for v in votes]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, as for running totals.

    Every pass joins values that lie twice as far apart as before. So an array takes
    about log2(length) passes, and none of them copies it for each of its elements.
    """
    distances = F.filter(F.array(*(F.lit(1 << n) for n in range(31))), lambda d: d < F.size(values))
    return F.aggregate(
        distances,
        values,
        lambda done, d: F.transform(done, lambda v, i: F.when(i >= d, join(F.get(done, i - d), v)).otherwise(v)),
    )


def _found(text: Column, form: str) -> Column:
    """``start``, ``end`` (exclusive) and ``value`` of each match, by code point, in order."""
    match = "struct<start:int,end:int,value:string>"

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, form, -1), F.lit(1), F.size(values))
        steps = F.zip_with(gaps, values, lambda gap, v: F.length(gap) + F.length(v))
        return F.zip_with(
            let(steps, lambda found: running(found, lambda a, b: a + b)),
            values,
            lambda end, v: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")),
        )

    return let(
        F.regexp_extract_all(text, F.lit(form), F.lit(0)),
        lambda values: F.when(F.size(values) > 0, place(values)).otherwise(F.array().cast(f"array<{match}>")),
    )


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)

    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


@dataclass(frozen=True)
class SecretModel:
    """Reliability of the labellers and the classifier trained on their joint labels.

    ``right_if_secret`` and ``vote_if_not`` hold, for each labeller, how often it votes
    for a secret and for anything else. ``weights`` are the classifier's, intercept first.
    """

    right_if_secret: tuple[float, ...]
    vote_if_not: tuple[float, ...]
    weights: tuple[float, ...]


def estimate_secret_model(votes: list[tuple[int, ...]], counts: list[int], rounds: int = 200) -> SecretModel:
    """Fit a :class:`SecretModel` to how often each combination of votes occurs.

    Expectation-maximisation begins with labellers that are right four times in five.
    A few imagined votes of that kind keep labellers apart that always agree, so the
    model is defined without any candidates too.
    """
    every = np.array(list(itertools.product([0, 1], repeat=len(LABELLERS))), dtype=float)
    weight = np.zeros(len(every))
    place = {tuple(int(x) for x in row): i for i, row in enumerate(every)}
    for vote, count in zip(votes, counts, strict=True):
        weight[place[tuple(vote)]] += count
    prior, hit, miss, kept = 0.5, np.full(4, 0.8), np.full(4, 0.2), 10.0
    for _ in range(rounds):
        yes = prior * np.prod(np.where(every == 1, hit, 1 - hit), axis=1)
        no = (1 - prior) * np.prod(np.where(every == 1, miss, 1 - miss), axis=1)
        label = yes / (yes + no)
        secret, other = weight * label, weight * (1 - label)
        prior = (secret.sum() + kept) / (weight.sum() + 2 * kept)
        hit = (secret @ every + 0.8 * kept) / (secret.sum() + kept)
        miss = (other @ every + 0.2 * kept) / (other.sum() + kept)
    # Logistic regression by Newton's method; every combination counts a little.
    x = np.hstack([np.ones((len(every), 1)), every])
    importance = weight / max(weight.sum(), 1.0) + 0.01
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (importance * (p - label)) + 0.001 * w
        curvature = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.001 * np.eye(len(w))
        w = w - np.linalg.solve(curvature, gradient)
    return SecretModel(tuple(hit.tolist()), tuple(miss.tolist()), tuple(w.tolist()))


def fit_secret_model(documents: DataFrame, text_col: str = "text") -> SecretModel:
    """Fit the model to the candidates in all documents.

    Only the number of candidates with each combination of votes, 16 numbers at
    most, reaches the driver.
    """
    values = documents.select(
        F.explode(F.regexp_extract_all(F.col(text_col), F.lit(CANDIDATE), F.lit(0))).alias("_value")
    )
    votes = values.select(*(v.alias(n) for v, n in zip(_votes(F.col("_value")), LABELLERS, strict=True)))
    rows = votes.groupBy(*LABELLERS).count().collect()
    return estimate_secret_model([tuple(r[:-1]) for r in rows], [r[-1] for r in rows])


def personal_spans(text: Column, model: SecretModel) -> Column:
    """All personal data in a text: an array of ``kind``, ``start`` and ``end``.

    Spans are sorted by kind in the order of ``KINDS``, then by start; they count code
    points and exclude the end. Those of different kinds may overlap. Null texts
    have none. ``text`` should be a column of the table, as it is read several times.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def spans(kind: str, matches: Column, start=lambda m: m["start"]) -> Column:
        return F.transform(
            matches, lambda m: F.struct(F.lit(kind).alias("kind"), start(m).alias("start"), m["end"].alias("end"))
        )

    def score(match: Column) -> Column:
        total = F.lit(model.weights[0])
        for weight, vote in zip(model.weights[1:], _votes(match["value"]), strict=True):
            total = total + F.lit(weight) * vote
        return total

    by_kind = {}
    for kind, form in FORMS.items():
        by_kind[kind] = spans(kind, F.filter(_found(text, form), _validator(kind)))
    secrets = F.filter(_found(text, CANDIDATE), lambda m: score(m) > 0)
    by_kind["secret"] = spans(
        "secret", secrets, lambda m: m["end"] - F.length(F.regexp_extract(m["value"], r"[A-Za-z0-9]++$", 0))
    )
    with_digits = F.concat(*(by_kind[k] for k in KINDS if k != "email"))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), by_kind["email"]).otherwise(none),
        F.when(text.rlike("[0-9]"), with_digits).otherwise(none),
    )


def _validator(kind: str):
    return lambda match: _valid(kind, match["value"])


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in capitals, as ``<EMAIL>``.

    Spans that overlap are replaced together, by the kind that begins first. The text
    is cut into blocks first, as finding a place in a long text takes as long as
    reading up to it.
    """

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        n = F.floor((end - 1) / BLOCK).cast("int") - first + 1
        found = F.array_join(F.slice(blocks, first + 1, F.greatest(n, F.lit(0))), "")
        return F.when(end > start, F.substring(found, start - first * BLOCK + 1, end - start)).otherwise("")

    def masked(blocks: Column, ordered: Column, upto: Column) -> Column:
        # ``upto`` is where each span and all before it end.
        def part(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(upto, i - 1)).otherwise(0)
            mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["start"] >= done, F.concat(piece(blocks, done, span["start"]), mark)).otherwise("")

        rest = piece(blocks, F.element_at(upto, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, part), ""), rest)

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    ends = let(F.transform(ordered, lambda s: s["end"]), lambda found: running(found, F.greatest))
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    all_masked = let(
        F.struct(blocks.alias("blocks"), ordered.alias("ordered"), ends.alias("ends")),
        lambda found: masked(found["blocks"], found["ordered"], found["ends"]),
    )
    return F.when(F.size(spans) > 0, all_masked).otherwise(text)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (:func:`personal_spans`) of every row of ``documents``.

    The texts are read twice, once to fit the model, and never shuffled.
    """
    model = fit_secret_model(documents, text_col)
    return documents.select(
        F.col(id_col).alias("doc_id"), personal_spans(F.col(text_col), model).alias("spans")
    )


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with personal data in the texts masked; null texts stay null."""
    model = fit_secret_model(documents, text_col)
    text = F.col(text_col)
    return documents.withColumn(text_col, mask_spans(text, personal_spans(text, model)))


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """Counts of each strict kind, their digest and all spans as text, for every document."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["kind"] != "secret")
    return find_personal_data(documents).select(
        "doc_id",
        *(count(kind) for kind in FORMS),
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
