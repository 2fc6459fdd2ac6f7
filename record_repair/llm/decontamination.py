"""Finding benchmark passages in training documents by winnowing.

A text is the sequence of its words. Each run of ``GRAM`` words is hashed, and of
every ``SPAN`` neighbouring runs the smallest hash is kept as a fingerprint. Two
texts that share ``GRAM + SPAN - 1`` words in a row therefore share a fingerprint
at the same place of the passage. Fingerprints of documents and benchmark items are
joined, and each hit is extended to the windows of that many words around it; those
that an item holds too are shared. So every passage of that length or longer is
found whole, and nothing shorter is reported.

Both joins look up distinct hashes, each with all of its items in one row. So a phrase
that begins thousands of items costs a document no more than one that begins a few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anything between words, for texts in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words in a hashed run, and neighbouring runs of which one is kept: passages of 10 words.
GRAM = 4
SPAN = 7
PASSAGE = GRAM + SPAN - 1

#: Up to so many fingerprints the benchmark's are sent to every executor (some 100 MB at most).
SENT_WHOLE = 500_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bits of a fingerprint that hold its place, so that the smallest of equal hashes is the first.
PLACE_BITS = 31


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in lower case (only A to Z are lowered); none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    words = F.filter(F.split(lowered, BETWEEN_WORDS), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_later(values: Column, distance: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``distance`` places later; shorter by ``distance``."""

    def joined(v: Column) -> Column:
        left = F.greatest(F.size(v) - distance, F.lit(0))
        return F.zip_with(F.slice(v, F.lit(1), left), F.slice(v, F.lit(1 + distance), left), join)

    return let(values, joined)


def run_hashes(words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, by hashing ever longer runs together."""
    have, runs = 1, words
    while have < length:
        step = min(have, length - have)
        runs = _with_later(runs, step, lambda a, b: F.xxhash64(a, b))
        have += step
    return runs


def _placed(runs: Column) -> Column:
    """Hash and place of each run in one number, in the order of the hashes."""
    return F.transform(
        runs,
        lambda run, place: F.shiftleft(F.shiftrightunsigned(run, 1 + PLACE_BITS), PLACE_BITS)
        .bitwiseOR(place.cast("long")),
    )


def winnow(words: Column) -> Column:
    """The placed fingerprints of a text: the smallest of every ``SPAN`` neighbouring runs."""
    have, smallest = 1, _placed(run_hashes(words, GRAM))
    while have < SPAN:
        step = min(have, SPAN - have)
        smallest = _with_later(smallest, step, lambda a, b: F.least(a, b))
        have += step
    return F.array_distinct(smallest)


def _windows_around(words: Column, runs: Column, place: Column) -> Column:
    """``start``, ``end`` and hash of each window of ``PASSAGE`` words that holds the run at ``place``."""
    first = F.greatest(place - (PASSAGE - GRAM), F.lit(0))
    last = F.least(place, F.size(words) - PASSAGE)
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda at: F.struct(at.alias("start"), (at + PASSAGE).alias("end"), F.get(runs, at).alias("_window"))
    )


def _sent_if_small(known: DataFrame) -> DataFrame:
    return F.broadcast(known) if known.count() <= SENT_WHOLE else known


def _by_hash(hashes: DataFrame, name: str) -> DataFrame:
    """One row for each distinct hash, with the ids of the items that hold it."""
    return hashes.groupBy(name).agg(F.collect_set("item").alias("_items"))


def _long_item_hits(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Shared windows with their items, and one row without items and with the length of each document."""
    long = items.filter(F.size("words") >= PASSAGE)
    marks = long.select(F.explode(_marks(F.col("words"))).alias("_mark")).distinct()
    windows = _by_hash(
        long.select("item", F.explode(run_hashes(F.col("words"), PASSAGE)).alias("_window")), "_window"
    )
    marks, windows = _sent_if_small(marks), _sent_if_small(windows)

    def placed(words: Column) -> Column:
        whole = F.struct(F.lit(None).cast("long").alias("mark"), F.size(words).alias("place"), words.alias("near"))
        # Only the words that a shared passage can hold go along with a fingerprint.
        reach = PASSAGE - GRAM
        found = F.transform(
            winnow(words),
            lambda p: let(
                p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"),
                lambda place: F.struct(
                    F.shiftright(p, PLACE_BITS).alias("mark"),
                    place.alias("place"),
                    F.slice(words, F.greatest(place - reach, F.lit(0)) + 1, F.least(place, F.lit(reach)) + GRAM + reach).alias("near"),
                ),
            ),
        )
        return F.concat(F.array(whole.withField("near", F.array().cast("array<bigint>"))), found)

    found = documents.select("doc_id", "copy", F.inline(let(word_hashes(F.col("text")), placed)))
    known = found.join(marks, F.col("mark") == F.col("_mark"), "left").filter(
        F.col("mark").isNull() | F.col("_mark").isNotNull()
    )
    is_length = F.col("mark").isNull()
    # Places count from the first of the words that came along.
    offset = F.greatest(F.col("place") - (PASSAGE - GRAM), F.lit(0))
    around = let(
        run_hashes(F.col("near"), PASSAGE),
        lambda runs: _windows_around(F.col("near"), runs, F.col("place") - offset),
    )
    nothing = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(None).cast("long").alias("_window")))
    extended = known.select(
        "doc_id",
        "copy",
        F.when(is_length, F.col("place")).alias("length"),
        offset.alias("_offset"),
        F.inline(F.when(is_length, nothing).otherwise(around)),
    )
    return (
        extended.withColumnRenamed("_window", "_ours")
        .join(windows, F.col("_ours") == F.col("_window"), "left")
        .filter(F.col("length").isNotNull() | F.col("_items").isNotNull())
        .select(
            "doc_id",
            "copy",
            F.col("_items").alias("found"),
            "length",
            (F.col("_offset") + F.col("start")).alias("start"),
            (F.col("_offset") + F.col("end")).alias("end"),
        )
    )


def _marks(words: Column) -> Column:
    """The fingerprints of a text without their places."""
    return F.transform(winnow(words), lambda placed: F.shiftright(placed, PLACE_BITS))


def _short_item_hits(documents: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Places where all words of an item stand in a document, for items of these lengths.

    The documents are read once for all lengths.
    """

    def of_length(words: Column, n: int) -> Column:
        return F.transform(
            run_hashes(words, n),
            lambda run, at: F.struct(F.xxhash64(run, F.lit(n)).alias("run"), at.alias("start"), (at + n).alias("end")),
        )

    def runs(words: Column) -> Column:
        return F.concat(*(of_length(words, n) for n in lengths))

    # An item is known by the run that is all of it, not by shorter ones inside it.
    short = items.filter(F.size("words").isin(lengths)).select("item", "words", F.inline(runs(F.col("words"))))
    whole = short.filter(F.col("end") - F.col("start") == F.size("words"))
    known = _sent_if_small(_by_hash(whole.select("item", F.col("run").alias("_run")), "_run"))
    found = documents.select("doc_id", "copy", F.inline(let(word_hashes(F.col("text")), runs)))
    return found.join(known, F.col("run") == F.col("_run")).select(
        "doc_id", "copy", F.col("_items").alias("found"), F.lit(None).cast("int").alias("length"), "start", "end"
    )


def _covered(passages: Column) -> Column:
    """Words inside at least one of the sorted passages."""
    so_far = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(
        passages,
        so_far,
        lambda sum_, p: F.struct(
            (sum_["words"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], sum_["upto"]))).alias("words"),
            F.greatest(sum_["upto"], p["end"]).alias("upto"),
        ),
        lambda sum_: sum_["words"],
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages of ten words or more in each document.

    Returns ``doc_id``, ``copy`` (a hash of the text), ``n_words``, ``n_hit`` (words inside shared passages),
    ``passages`` (``start`` and ``end`` by word, end exclusive, sorted; they may
    overlap), ``items`` (the ids of the items, as sorted strings) and
    ``contaminated``. An item of fewer than ten words counts where all its words
    stand together; items without words or with a null id count for nothing.

    Null texts have no words. Rows that repeat an id and a text give one row.
    Document texts are read once, and once more if there are items of fewer than ten
    words. They are never shuffled; only hits are, and one short row for each document.
    """
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("copy"),
    )
    items = benchmark.filter(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), word_hashes(F.col(item_text_col)).alias("words")
    )
    lengths = items.select(F.size("words").alias("n")).filter(F.col("n").between(1, PASSAGE - 1))
    hits = _long_item_hits(rows, items)
    short = [n for (n,) in lengths.distinct().orderBy("n").collect()]
    if short:
        hits = hits.unionByName(_short_item_hits(rows, items, short))
    passage = F.when(F.col("found").isNotNull(), F.struct("start", "end"))
    return (
        hits.groupBy("doc_id", "copy")
        .agg(
            F.max("length").cast("long").alias("n_words"),
            F.sort_array(F.collect_set(passage)).alias("passages"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"),
        )
        .select(
            "doc_id",
            "copy",
            "n_words",
            _covered(F.col("passages")).cast("long").alias("n_hit"),
            "passages",
            "items",
            (F.size("items") > 0).alias("contaminated"),
        )
    )


def contamination_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`find_contamination` with the item ids as a count and a digest."""
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
