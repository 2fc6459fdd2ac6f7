"""Sharding by a hierarchical weighted hash tree.

A key descends from region to rack to shard. Every shard draws an exponential
number from the hash of the key and its own name, at the rate of its weight. A
rack's draw is the smallest of its shards', a region's the smallest of its racks',
so each node draws at the rate of all the weight below it, and at every level the
smallest draw wins. A shard that is added or gains weight can only take keys into
itself; a shard that is removed or loses weight can only give away its own keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.llm.numbering import number_rows


class Shard(NamedTuple):
    """A leaf of the tree. ``number`` names the shard: it must stay the same when others change."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


#: Eight equal shards: two regions of two racks with two shards each.
EIGHT_SHARDS = [Shard(f"region{n // 4}", f"rack{n // 2}", n) for n in range(8)]


def _draw(key: Column, shard: Shard) -> Column:
    """An exponential draw at the rate ``shard.weight`` that depends on the key and the shard only."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.number)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(shard.weight))


def _first(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def _descend(shards: list[Shard], levels: list[str]) -> Column:
    """The leaf reached from a node whose leaves are ``shards``; each ``levels`` name is one step down."""
    if not levels:
        return F.lit(shards[0].number)
    below: dict[object, list[Shard]] = {}
    for shard in shards:
        below.setdefault(getattr(shard, levels[0]), []).append(shard)
    nodes = list(below.values())
    choice = _descend(nodes[-1], levels[1:])
    for i in range(len(nodes) - 2, -1, -1):
        own = _first([F.col(f"_draw{s.number}") for s in nodes[i]])
        others = _first([F.col(f"_draw{s.number}") for node in nodes[i + 1 :] for s in node])
        choice = F.when(own <= others, _descend(nodes[i], levels[1:])).otherwise(choice)
    return choice


def assign_shards(rows: DataFrame, key: str, shards: list[Shard], name: str = "shard") -> DataFrame:
    """Add ``name``, the number of the shard that each row's ``key`` descends to.

    Rows with equal keys share a shard, null keys too. Needs no shuffle. Shards of
    weight 0 or less get nothing; without any other shard a ``ValueError`` is raised.
    """
    live = [s for s in shards if s.weight > 0]
    if not live:
        raise ValueError("no shard has a positive weight")
    if len({s.number for s in live}) < len(live):
        raise ValueError("two shards have the same number")
    draws = rows.withColumns({f"_draw{s.number}": _draw(F.col(key), s) for s in live})
    placed = draws.withColumn(name, _descend(live, ["region", "rack", "number"]).cast("int"))
    return placed.drop(*(f"_draw{s.number}" for s in live))


def place_documents(
    documents: DataFrame,
    shards: list[Shard] = EIGHT_SHARDS,
    added: Shard | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard and slot of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for a null
    text), ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... within the shard) and
    ``grown_shard``, the shard if ``added`` joins the tree (null without it). Every
    input row gives one row; repeated rows share a shard and take a slot each. The
    texts themselves are not shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(rows, "doc_id", shards)
    if added is None:
        placed = placed.withColumn("grown_shard", F.lit(None).cast("int"))
    else:
        placed = assign_shards(placed, "doc_id", [*shards, added], "grown_shard")
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")


def write_shards(documents: DataFrame, path: str, shards: list[Shard] = EIGHT_SHARDS) -> None:
    """Write whole documents under ``path``, one ``shard=<number>`` folder for each shard.

    Large shards are split over several tasks and files.
    """
    placed = assign_shards(documents, "doc_id", shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
