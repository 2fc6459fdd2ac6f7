"""Document fingerprints by consistent weighted sampling.

A text is a set of terms, its words, weighted by how often each occurs. For a
sample each term draws a step ``r`` and a cost ``c`` from the gamma distribution of
shape 2 and a shift ``b`` between 0 and 1, which depend on the term and the sample
only. The logarithm of its weight is rounded down on the grid of steps ``r`` shifted
by ``b``; the term whose cost is smallest against the rounded weight is the sample.
Two texts agree on a sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Drawing every sample for every word would be slow. So the occurrences of a word are
dealt in turn to ``DECKS`` decks, beginning with a deck that depends on the word,
and each deck's samples are drawn from the weights that it was dealt. The smaller
weights of two texts add up over the decks as they do over the texts, so agreement
still estimates the same similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.llm.decontamination import let

#: Decks of a fingerprint and samples from each.
DECKS = 16
PER_DECK = 4
SAMPLES = DECKS * PER_DECK

#: Hexadecimal digits that a sample takes in a fingerprint, and what stands for a deck without words.
DIGITS = 8
NOTHING = "-" * DIGITS


def term_weights(text: Column) -> Column:
    """``term`` (a hash of the word) and ``weight`` (its count) for each distinct word."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))

    def counted(h: Column) -> Column:
        # A run of equal hashes ends before each place where the next hash differs.
        ends = F.filter(
            F.sequence(F.lit(1), F.size(h)), lambda i: ~F.get(h, i).eqNullSafe(F.get(h, i - 1))
        )
        return let(
            ends,
            lambda e: F.transform(
                e,
                lambda i, k: F.struct(
                    F.get(h, i - 1).alias("term"),
                    (i - F.coalesce(F.get(e, k - 1), F.lit(0))).alias("weight"),
                ),
            ),
        )

    return let(hashes, lambda h: F.when(F.size(h) > 0, counted(h)))


def _uniforms(term: Column, number: int) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 that depend on the term and ``number`` only."""
    bits = F.xxhash64(term, F.lit(number))
    low, high = bits.bitwiseAND(F.lit((1 << 31) - 1)), F.shiftrightunsigned(bits, 33)
    return (low + 0.5) / F.lit(float(1 << 31)), (high + 0.5) / F.lit(float(1 << 31))


def _gamma(term: Column, number: int) -> Column:
    """A draw from the gamma distribution of shape 2 and scale 1."""
    a, b = _uniforms(term, number)
    return -F.log(a * b)


def _sample(number: int) -> Column:
    """The cost of ``_term`` against its rounded weight."""
    step, cost = _gamma(F.col("_term"), 3 * number), _gamma(F.col("_term"), 3 * number + 1)
    shift, _ = _uniforms(F.col("_term"), 3 * number + 2)
    rounded = step * (F.floor(F.log("_dealt") / step + shift) - shift)
    return cost * F.exp(-rounded - step)


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each text, named by ``keys``.

    Returns the keys and ``fingerprint``, a string of ``SAMPLES`` samples of
    ``DIGITS`` hexadecimal digits. Equal texts have equal fingerprints. Null texts and
    texts without words have the empty string. Rows with equal keys (nulls are equal)
    are sampled together, as one text.

    Only samples are shuffled, and not even those if ``texts`` is already distributed
    by some of the keys.
    """
    terms = texts.select(*keys, F.explode_outer(term_weights(F.col(text_col))).alias("_t"))
    weight = F.col("_t.weight")
    turns = F.when(weight.isNotNull(), F.sequence(F.lit(0), F.least(weight, F.lit(DECKS)) - 1))
    dealt = terms.select(
        *keys, F.col("_t.term").alias("_term"), weight.alias("_weight"), F.explode_outer(turns).alias("_turn")
    ).select(
        *keys,
        "_term",
        F.pmod(F.xxhash64("_term", F.lit(-1)) + F.col("_turn"), F.lit(DECKS)).alias("_deck"),
        F.floor((F.col("_weight") + (DECKS - 1) - F.col("_turn")) / DECKS).cast("double").alias("_dealt"),
    )
    decks = dealt.groupBy(*keys, "_deck").agg(
        *(F.min(_sample(i)).alias(f"_s{i}") for i in range(PER_DECK))
    )
    digits = (
        F.lpad(F.lower(F.hex(F.shiftrightunsigned(F.xxhash64(f"_s{i}"), 32))), DIGITS, "0")
        for i in range(PER_DECK)
    )
    by_deck = F.map_from_entries(
        F.collect_list(F.when(F.col("_deck").isNotNull(), F.struct("_deck", F.concat(*digits))))
    )
    written = decks.groupBy(*keys).agg(by_deck.alias("_decks"))
    every = F.transform(
        F.sequence(F.lit(0), F.lit(DECKS - 1)),
        lambda deck: F.coalesce(F.col("_decks")[deck.cast("long")], F.lit(NOTHING * PER_DECK)),
    )
    return written.select(
        *keys, F.when(F.size("_decks") == 0, "").otherwise(F.array_join(every, "")).alias("fingerprint")
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of samples on which two fingerprints agree, from 0 to 1.

    Samples that neither text has are left out. Two empty fingerprints are alike, an
    empty one and another are not.
    """

    def sample(fingerprint: Column, i: Column) -> Column:
        return F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS))

    either = F.filter(
        F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
        lambda i: (sample(a, i) != NOTHING) | (sample(b, i) != NOTHING),
    )
    both = F.filter(either, lambda i: sample(a, i) == sample(b, i))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.size(both) / F.size(either))
