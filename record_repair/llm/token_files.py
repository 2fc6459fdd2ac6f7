"""Token ids of documents in ORC files, in the order of the documents' ids.

Each row of a file is one document. ORC writes the ids with integer run-length
encoding in stripes that tasks can read side by side. Its row indexes and Bloom
filters on ``doc_id`` let a reader that looks for some documents skip all stripes and
row groups without them, and those on ``part`` and ``offset`` do so for a stretch of
the token stream.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Rows for which an ORC file has one entry in its row index and one Bloom filter.
ROW_GROUP = 1_000

#: Pieces of text whose ids a Python worker remembers before it forgets those that it seldom used.
REMEMBERED = 500_000

#: Bytes of text that are encoded together.
TOGETHER = 2_000_000

#: A punctuation mark between a letter and a space; words recur more often without it.
_MARK, _APART = r"([A-Za-zÀ-ÖØ-öø-ɏ])([,.;:!?]) ", r"\1 \2 "

#: Texts that tell whether white space and marks after words only separate what a tokenizer encodes.
_PROBES = ("a b", "a  b", " a b ", "A, b. é! d? \n\nc; Word: x", "1 2\t3", "'s  x-y.")

WRITTEN = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_WRITTEN = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]
)


def split_pieces(texts: pa.StringArray) -> pa.ListArray:
    """The pieces of each text between spaces and line feeds, marks after words by themselves."""
    texts = pc.replace_substring(texts, "\n", " ")
    return pc.split_pattern(pc.replace_substring_regex(texts, _MARK, _APART), " ")


def encodes_by_piece(tokenizer: Tokenizer) -> bool:
    """True if a text's ids are those of its pieces, one after another."""

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    pieces = split_pieces(pa.array(_PROBES)).to_pylist()
    return all(ids(text) == [i for piece in found for i in ids(piece)] for text, found in zip(_PROBES, pieces))


class _Places(dict):
    """Numbers pieces of text in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        return place


class Encoder:
    """Encodes texts; if it can do so piece by piece, mostly by looking up pieces it has encoded before."""

    def __init__(self, definition: str):
        # Spark gives each task a core of its own; threads of the tokenizer would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_piece = encodes_by_piece(self.tokenizer)
        #: The place of each known piece; by place, the blocks that used it, its number of ids and where they start in the pool.
        self.places = _Places()
        self.uses = self.lengths = self.starts = np.empty(0, dtype=np.int64)
        self.pool = np.empty(0, dtype=np.int32)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The length of each text's ids, and the ids of all texts."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return lengths, np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(lengths.sum()))

    def _forget(self) -> None:
        """Keep the pieces that were used most, half of ``REMEMBERED`` at most."""
        least = 2
        while np.count_nonzero(self.uses >= least) > REMEMBERED // 2:
            least *= 2
        kept = np.flatnonzero(self.uses >= least)
        pieces = list(self.places)
        self.places = _Places(zip((pieces[k] for k in kept), range(len(kept))))
        self.pool = _stretches(self.pool, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.zeros(len(kept), dtype=np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and the ids of all texts one after another."""
        if not self.by_piece:
            return self._encode_all(texts.to_pylist())
        if len(self.places) > REMEMBERED:
            self._forget()
        pieces = split_pieces(texts)
        coded = pieces.values.dictionary_encode()
        known, distinct = len(self.places), coded.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.places.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        if len(self.places) > known:
            lengths, ids = self._encode_all(list(islice(self.places, known, None)))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, ids])
            self.uses = np.concatenate([self.uses, np.zeros(len(lengths), dtype=np.int64)])
        self.uses[places] += 1
        places = places[coded.indices.to_numpy()]
        lengths = self.lengths[places]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[pieces.offsets.to_numpy()]
        return np.diff(bounds), _stretches(self.pool, self.starts[places], lengths)


def _stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, one after another."""
    return values[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's definition; a Python worker keeps it for its next task."""
    return Encoder(definition)


def _blocks(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``TOGETHER`` bytes."""
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TOGETHER
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    return zip(starts.tolist(), [*starts[1:].tolist(), len(texts)])


def _encode_part(definition, end_id: int) -> Callable:
    """Encodes the sorted documents of one task, which become one part of the token stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, offset = encoder(definition.value).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1)
            for start, stop in _blocks(texts):
                lengths, ids = encode(texts.slice(start, stop - start))
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                parts = pa.array(np.full(stop - start, part, dtype=np.int32))
                before = pa.array(offset + ends - lengths - 1)
                columns = [batch.column(0).slice(start, stop - start), parts, before, pa.array(lengths + 1), lists]
                yield pa.RecordBatch.from_arrays(columns, schema=_WRITTEN)
                offset += int(ends[-1])

    return run


def write_token_ids(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write their ids to the new folder ``path``, by ascending document id.

    Every document's ids are followed by ``end_id``; a null or empty text has only
    that. Documents without an id come first, and those with equal ids are written in
    the table's order, so no id needs one task for all its rows. An empty table gives
    a folder without rows. Each task writes one part: its rows hold ``doc_id``,
    ``part``, ``offset`` (ids of the part before the document), ``n_tokens`` and ``ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ordered = rows.repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row").select("doc_id", "text")
    (
        ordered.mapInArrow(_encode_part(definition, end_id), WRITTEN)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", ROW_GROUP)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``part_start``, the number of ids in all parts before it.

    Reads two columns of numbers. One row for each file reaches the driver.
    """
    ends = spark.read.schema(WRITTEN).orc(path).groupBy("part").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    starts, total = [], 0
    for part, size in sorted(ends.collect()):
        starts.append((part, total))
        total += size
    return spark.createDataFrame(starts, "part int, part_start long")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    Filters on ``doc_id`` reach the files' Bloom filters and row indexes.
    """
    rows = spark.read.schema(WRITTEN).orc(path).join(F.broadcast(part_starts(spark, path)), "part")
    return rows.select("doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def little_endian_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def digest(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return digest(ids)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, read from the files."""
    found = read_token_ids(spark, path)
    return found.select("doc_id", "start", "n_tokens", little_endian_crc32(F.col("ids")).alias("ids_crc32"))
