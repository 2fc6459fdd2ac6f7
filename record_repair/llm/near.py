"""Groups of documents whose word shingles overlap almost entirely.

Two documents are linked if their sets of shingles have a Jaccard similarity of at
least a threshold. To find every link without comparing all documents, shingles are
dealt into parts by their hash, more parts than half the differences that two linked
sets can have. So any linked pair has a part with one difference at most. Each part has
three pieces, and two of them hold the same shingles in both sets. Each two pieces have
several global orders, and the first shingle under each is a prefix: linked documents
share all prefixes of some two pieces. These are joined into one key, which intersects
the filters of all orders before any two documents are compared. Other documents can
share a key too; the more orders there are, the fewer do.

Documents that share a key, directly or through others, form a family. Within each
family the whole sets are compared, so the links are exact.

The more documents there are, the longer the chains of chance agreements, which can join
many documents that have no link. The shingles of a large family are therefore dealt anew
by other hashes, among its own members only. Linked documents share a key in every deal,
others rarely do again, so the family falls apart without losing a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from record_repair.operators.components import connected_components
from record_repair.plans.session import checkpoint_root

#: Orders of each two pieces whose first shingles must all agree.
ORDERS = 6

#: Sets of a family compared in one go; larger families are split into blocks of this many.
BLOCK = 1000

#: Times that shingles are dealt anew, at most, to take families of more than ``BLOCK`` sets apart.
DEALS = 4

#: Shingles that up to so many sets of a family hold are counted pair by pair.
FEW_HOLDERS = 32

#: About so many sets of smaller families are compared in one task.
TOGETHER = 200

#: About so many keys are sorted together to find documents that share one.
KEYS_TOGETHER = 1_000_000

#: Shingles set aside as common at most (some 2 MB).
COMMON = 200_000

#: Up to so many ids with a hash of their text are sent to every executor (some 200 MB at most).
SENT_WHOLE = 2_000_000

_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)

#: Bytes of white space are 0; all others count from 1, with capitals A to Z lowered.
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_PLAIN[65:91] += 32
_PLAIN[[9, 10, 11, 12, 13, 32]] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base, inverse = int(_ODD[0]), pow(int(_ODD[0]), -1, 1 << 64)
    found = []
    for number in (base, inverse):
        steps = np.full(length, number, dtype=np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; fewer words make one run.

    Only the letters A to Z are lowered; words end at ASCII white space. Null texts
    and texts without words have none.
    """
    data = _PLAIN[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.concatenate([[False], data > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A word's hash is a slice of a running sum, moved to the text's beginning.
    up, down = _powers(1 << max(12, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(data * up[: len(data)], dtype=np.uint64)])
    word = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    size = min(words, len(word))
    run = np.full(len(word) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        run = _mixed(run * _ODD[1] + word[i : len(word) - size + 1 + i])
    return np.unique(run)


def _differences(size: int, other: int, percent: int) -> int:
    """Shingles that only one of two linked sets of these sizes can hold, at most."""
    return (100 - percent) * (size + other) // (100 + percent)


@cache
def _levels(percent: int) -> list[tuple[int, int, int]]:
    """Smallest size, size that is too large, and number of parts, of each level of sizes."""
    levels, least = [], 1
    while least < 1 << 40:
        above = max(least + 1, least * 3 // 2)
        spoilt = _differences(above - 1, above - 1, percent) // 2
        # The lower the threshold, the fewer shingles a piece holds and the more pieces stay empty.
        empty = np.exp(-above / (3 * spoilt + 3))
        levels.append((least, above, int((spoilt + 3) * (1 + 6 * empty**2))))
        least = above
    return levels


def _joined_prefixes(held: np.ndarray, level: int, parts: int, enough: int) -> tuple[np.ndarray, bool]:
    """Keys of the first parts of a set, up to the one that makes ``enough`` whole parts.

    A part has three pieces and a key for each two of them. It is whole if none of
    its keys is without shingles. Also tells if there were enough.
    """
    piece = (_mixed(held + np.uint64(level)) % np.uint64(3 * parts)).astype(np.int64)
    order = np.argsort(piece, kind="stable")
    piece, dealt = piece[order], held[order]
    begins = np.flatnonzero(np.append(len(piece) > 0, piece[1:] != piece[:-1])[: len(piece)])
    if not len(begins):
        return held[:0], False
    filled = np.zeros((parts, 3), dtype=bool)
    filled.ravel()[piece[begins]] = True
    whole = np.cumsum(filled.sum(axis=1) > 1)
    used = min(int(np.searchsorted(whole, enough)) + 1, parts)

    pairs = ([0, 0, 1], [1, 2, 2])
    number = np.arange(3 * used, dtype=np.uint64).reshape(used, 3) + np.uint64(level << 44)
    key = _mixed(number * _ODD[4])
    for i in range(ORDERS):
        first = np.full((parts, 3), np.iinfo(np.uint64).max, dtype=np.uint64)
        first.ravel()[piece[begins]] = np.minimum.reduceat(dealt * _ODD[i], begins)
        key = _mixed(key * _ODD[4] + np.minimum(first[:used, pairs[0]], first[:used, pairs[1]]))
    return key[filled[:used, pairs[0]] | filled[:used, pairs[1]]], bool(whole[-1] >= enough)


def prefix_keys(found: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The joined prefixes of a set of shingles; linked sets have one in common.

    A set is dealt out at the level of its size, and at each higher one where it can be
    linked to a set. Shingles in ``common`` (sorted) are left out at first. A set
    with too few whole parts to be sure of one with a single difference is dealt out
    again with them, and if that is not enough, has each single shingle as a key.
    """
    n, keys = len(found), []
    if not n:
        return found
    dealings = [found]
    if common is not None and len(common):
        near = np.minimum(np.searchsorted(common, found), len(common) - 1)
        dealings = [found[common[near] != found], found]
    levels = _levels(percent)
    own = next(i for i in range(len(levels)) if levels[i + 1][0] > n)
    for level, (least, above, parts) in list(enumerate(levels))[own:]:
        if level > own and n * 100 < percent * least:
            break
        spoilt = _differences(n, min(n * 100 // percent, above - 1), percent) // 2
        for held in dealings:
            joined, sure = _joined_prefixes(held, level, parts, spoilt + 1)
            keys.append(joined)
            if sure:
                break
        else:
            keys.append(_mixed(found ^ _ODD[5]))
    return np.concatenate(keys)


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of shingles that many texts share, ``COMMON`` at most.

    Counted over all texts, batch by batch; in each batch those in fewer than eight
    texts are left out. Which shingles are common changes the work, not the links.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts_with = np.unique(
                np.concatenate([shingles(text, words) for text in batch["text"]]), return_counts=True
            )
            many = texts_with >= 8
            yield pd.DataFrame({"shingle": found[many].view(np.int64), "texts": texts_with[many]})

    counted = texts.select("text").mapInPandas(count, "shingle long, texts long").groupBy("shingle")
    most = counted.agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "shingle").limit(COMMON)
    return np.sort(np.array([r.shingle for r in most.collect()], dtype=np.int64).view(np.uint64))


def _few_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, 2,000 at a time, to hold fewer shingles at once."""
    for batch in batches:
        for first in range(0, len(batch), 2000):
            yield batch.iloc[first : first + 2000]


def sharing_keys(described: DataFrame) -> DataFrame:
    """Enough pairs (``a``, ``b``) to connect all nodes that share a key.

    ``described`` has a ``node`` and its ``keys`` in each row. Every batch of rows joins its
    own nodes first and sends each key on once, so a key that very many nodes hold stays
    small. Keys travel packed by hash range, many to a row.
    """
    total = described.agg(F.sum(F.size("keys"))).first()[0] or 0
    ranges = total // KEYS_TOGETHER + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_rows(batches):
            held = batch.drop_duplicates("node").sort_values("node")
            if not held["keys"].map(len).sum():
                continue
            keys = np.concatenate(held["keys"].to_list()).view(np.uint64)
            nodes = np.repeat(held["node"].to_numpy(), held["keys"].map(len))
            once, links = _joined(keys, nodes)
            keys, nodes = keys[once], nodes[once]
            place = (keys % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order])) + 1
            packed = [
                (int(place[rows[0]]), False, keys[rows].tobytes(), nodes[rows].tobytes())
                for rows in np.split(order, cuts)
            ]
            packed.append((int(place[0]), True, links[0].tobytes(), links[1].tobytes()))
            yield pd.DataFrame(packed, columns=["place", "joined", "first", "second"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        done, sent = rows[rows["joined"]], rows[~rows["joined"]]
        keys = np.frombuffer(b"".join(sent["first"]), dtype=np.uint64)
        nodes = np.frombuffer(b"".join(sent["second"]), dtype=np.int64)
        _, links = _joined(keys, nodes)
        known = [np.frombuffer(b"".join(done[side]), dtype=np.int64) for side in ("first", "second")]
        links = _stars(np.append(links, known, axis=1))
        return pd.DataFrame({"a": links[0], "b": links[1]})

    packed = described.select("node", "keys").mapInPandas(
        pack, "place long, joined boolean, first binary, second binary"
    )
    return packed.groupBy("place").applyInPandas(join, "a long, b long").distinct()


def _joined(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one holder of each key, in order, and links that connect all others to it."""
    order = np.argsort(keys, kind="stable")
    begins = np.append(True, np.diff(keys[order]) > 0)[: len(keys)]
    holder = order[begins]
    pairs = np.stack([nodes[order], nodes[holder][np.cumsum(begins) - 1]])
    return np.sort(holder), _stars(pairs[:, pairs[0] != pairs[1]])


def _stars(links: np.ndarray) -> np.ndarray:
    """The fewest links that connect the same nodes: from each to the smallest that it reaches.

    Documents that are much alike share many keys, each with another holder, so their
    links would otherwise outnumber them many times.
    """
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while len(a):
        # The larger of two labels that a link joins takes the smaller one, with all that have it.
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    others = label != np.arange(len(nodes))
    return np.stack([nodes[others], nodes[label[others]]])


def _linked(sizes_a: np.ndarray, sizes_b: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    either = sizes_a[:, None] + sizes_b[None, :] - shared
    return (100 * shared >= percent * either) & (shared > 0)


def _held_by_others(row: np.ndarray, column: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which entries (set ``row`` holds shingle ``column``) can matter to a link.

    A set can only be linked if others hold at least ``percent`` per cent of its shingles.
    Each set that goes can leave others with too few, so this is repeated until none goes.
    """
    useful = np.ones(len(row), dtype=bool)
    while True:
        holders = np.bincount(column[useful], minlength=column.max(initial=0) + 1)
        useful &= holders[column] > 1
        held = np.bincount(row[useful], minlength=len(sizes))
        stays = useful & (100 * held >= percent * sizes)[row]
        if stays.sum() == useful.sum():
            return useful
        useful = stays


def _shared_counts(row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share; the diagonal has no meaning.

    Entries are sorted by shingle, then by set. Shingles with few holders are counted pair
    by pair, the others by multiplying matrices.
    """
    shared = np.zeros((n, n), dtype=np.float32)
    _, place, holders = np.unique(column, return_inverse=True, return_counts=True)
    few = holders[place] <= FEW_HOLDERS
    rare, holder = column[few], row[few]
    for step in range(1, FEW_HOLDERS):
        same = np.flatnonzero(rare[step:] == rare[:-step])
        if not len(same):
            break
        pairs, times = np.unique(holder[same] * n + holder[same + step], return_counts=True)
        shared.ravel()[pairs] += times
    shared += shared.T
    _, column = np.unique(column[~few], return_inverse=True)
    row = row[~few]
    for first in range(0, int(column.max(initial=-1)) + 1, 1024):
        a, b = np.searchsorted(column, [first, first + 1024])
        held = np.zeros((n, 1024), dtype=np.float32)
        held[row[a:b], column[a:b] - first] = 1.0
        shared += held @ held.T
    return shared


def family_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest place of a set that it is connected to by links within the list."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if shared and 100 * shared >= percent * (sizes.sum() - shared):
            label[1] = 0
        return label
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(label, sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    useful = _held_by_others(row, column, sizes, percent)
    compared, row = np.unique(row[useful], return_inverse=True)
    if len(compared):
        shared = _shared_counts(row, column[useful], len(compared))
        label[compared] = compared[_smallest_linked(shared, sizes[compared], percent)]
    return label


def _smallest_linked(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest place of a set that it is connected to, from their shared counts."""
    n = len(sizes)
    # Some rows at a time, so that only the shared counts and the links are held for all pairs.
    some = [slice(first, first + 100) for first in range(0, n, 100)]
    linked = np.concatenate([_linked(sizes[rows], sizes, np.rint(shared[rows]).astype(np.int64), percent) for rows in some])
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        new = np.concatenate([np.where(linked[rows], label[None, :], n).min(axis=1) for rows in some])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_groups(
    documents: DataFrame,
    words: int,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    set_common_aside: bool = False,
) -> DataFrame:
    """Link documents whose shingles of ``words`` words are at least ``percent`` per cent alike.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can
    be reached over links, for every row. Documents without words are linked with
    nothing. Rows that repeat an id are one document if their texts are equal. Equal
    sets are compared once, by a 64-bit hash of the set.

    With a low ``percent`` parts hold few shingles, and a passage that many documents
    share can fill some alone and join them all into one family. ``set_common_aside``
    counts shingles first and leaves common ones out of the prefixes where that is
    safe. It reads the texts once more and finds the same links.

    The shuffles hold hashes and, for documents in families, their sets of
    hashes; texts are never shuffled unless more than ``SENT_WHOLE`` documents are in
    families.
    """
    rows = _grouped_rows(documents, words, percent, id_col, text_col, set_common_aside)
    return rows.select("doc_id", "n_shingles", "component_id")


def _grouped_rows(
    documents: DataFrame, words: int, percent: int, id_col: str, text_col: str, set_common_aside: bool
) -> DataFrame:
    """:func:`near_groups` with ``copy``, the text's hash, and ``stays``.

    Of each group, ``stays`` holds for one id and text, with the smallest id. It holds for
    all documents without words.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("copy")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()

    common = common_shingles(texts, words) if set_common_aside else None

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_rows(batches):
            found = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "copy": batch["copy"],
                    "n_shingles": [len(s) for s in found],
                    "node": [_set_hash(s) for s in found],
                    "keys": [prefix_keys(s, percent, common).view(np.int64) for s in found],
                }
            )

    described = texts.mapInPandas(
        describe, f"doc_id {id_type}, copy long, n_shingles long, node long, keys array<long>"
    ).checkpoint()
    families = connected_components(sharing_keys(described))
    families = families.withColumnRenamed("component", "family").checkpoint()

    # The smallest id and a text that it has; null only if all ids are.
    smallest_id = F.min("doc_id").alias("smallest")
    its_copy = F.coalesce(F.min_by("copy", "doc_id"), F.min("copy")).alias("smallest_copy")
    is_smallest = F.col("doc_id").eqNullSafe(F.col("smallest")) & (F.col("copy") == F.col("smallest_copy"))

    holder = described.groupBy("node").agg(smallest_id, its_copy)

    def texts_of(nodes: DataFrame, count: int) -> DataFrame:
        """A text of each of ``count`` nodes."""
        members = holder.join(nodes, "node")
        return texts.join(F.broadcast(members) if count <= SENT_WHOLE else members, is_smallest)

    families = _taken_apart(families, texts_of, words, percent, common)
    in_families = families.count()
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    chosen = texts_of(families.join(sizes, "family"), in_families).select("family", "members", "node", "text")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            batch["shingles"] = [shingles(text, words).tobytes() for text in batch.pop("text")]
            yield batch

    sets = chosen.mapInPandas(sets_of, "family long, members long, node long, shingles binary")
    links = _links_in_families(sets, in_families // TOGETHER + 1, percent)
    groups = connected_components(links).withColumnRenamed("component", "group")

    grouped = described.select("doc_id", "copy", "n_shingles", "node").join(groups, "node", "left")
    whole = F.coalesce("group", "node")
    smallest = grouped.groupBy(whole.alias("whole")).agg(smallest_id, its_copy)
    return grouped.join(smallest, whole == F.col("whole")).select(
        "doc_id",
        "copy",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | is_smallest).alias("stays"),
    )


def _taken_apart(
    families: DataFrame,
    texts_of: Callable[[DataFrame, int], DataFrame],
    words: int,
    percent: int,
    common: np.ndarray | None = None,
) -> DataFrame:
    """``families(node, family)`` with those of more than ``BLOCK`` sets split where no link can be.

    ``texts_of`` gives the ``text`` of nodes, of which it is told the number. Sets that turn
    out to be linked with nothing are left out.
    """
    before = None
    for deal in range(1, DEALS + 1):
        sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
        sized = families.join(sizes, "family")
        large = sized.where(F.col("members") > BLOCK).select("node", "family")
        count = large.count()
        # What hardly shrinks any more consists of documents that are much alike.
        if not count or (before and count > 0.9 * before):
            break
        before = count
        described = texts_of(large, count).select("node", "family", "text").mapInPandas(
            _dealt_anew(deal, words, percent, common), "node long, keys array<long>"
        )
        apart = connected_components(sharing_keys(described.checkpoint())).withColumnRenamed("component", "family")
        small = sized.where(F.col("members") <= BLOCK).select("node", "family")
        families = small.unionByName(apart.select("node", "family")).checkpoint()
    return families


def _dealt_anew(deal: int, words: int, percent: int, common: np.ndarray | None):
    """A function that gives ``node`` and ``keys`` of texts, by other hashes in each ``deal``."""

    def other(found: np.ndarray) -> np.ndarray:
        return np.sort(_mixed((found ^ _ODD[1]) + np.uint64(deal)))

    aside = None if common is None else other(common)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_rows(batches):
            # Each family has keys of its own.
            own = batch["family"].to_numpy().view(np.uint64) * _ODD[2]
            keys = [prefix_keys(other(shingles(text, words)), percent, aside) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "keys": [_mixed(k ^ o).view(np.int64) for k, o in zip(keys, own)]})

    return describe


def _set_hash(found: np.ndarray) -> int:
    """A hash of a whole set that does not depend on any order."""
    total = _mixed(found).sum(dtype=np.uint64, keepdims=True) + _ODD[2:3] * np.uint64(len(found))
    return int(_mixed(total).view(np.int64)[0])


def _links_in_families(sets: DataFrame, tasks: int, percent: int) -> DataFrame:
    """Enough links (``a``, ``b``) to connect all linked sets of each family.

    Families of up to ``BLOCK`` sets are dealt out to ``tasks`` and compared whole. Larger ones
    are split into blocks, and each pair of blocks is a task of its own.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # Every block meets every other and itself once.
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other))
    )
    shared = F.xxhash64(F.pmod(F.xxhash64("family"), F.lit(tasks)))
    dealt = sets.select("family", "members", "node", "shingles", F.explode(pairs).alias("pair"))
    dealt = dealt.withColumn("task", F.when(F.col("members") <= BLOCK, shared).otherwise(F.xxhash64("family", "pair")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        # Rows that repeat an id and a text are one set.
        for _, family in rows.drop_duplicates("node").sort_values("node").groupby("family"):
            nodes = family["node"].to_numpy()
            label = family_links([np.frombuffer(s, dtype=np.uint64) for s in family["shingles"]], percent)
            joined = label != np.arange(len(label))
            found.append(pd.DataFrame({"a": nodes[joined], "b": nodes[label[joined]]}))
        return pd.concat(found)

    return dealt.select("task", "family", "node", "shingles").groupBy("task").applyInPandas(link, "a long, b long")


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group one with the smallest id stays.

    Of rows that agree on id and text one stays too. Rows without an id and without words
    all stay, as nothing tells whether they are the same document.
    """
    rows = _grouped_rows(documents, words, percent, "doc_id", "text", set_common_aside=True)
    found = rows.groupBy("doc_id", "copy").agg(
        F.max("stays").alias("stays"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("rows")
    )
    repeated = (F.col("rows") > 1) & (F.col("doc_id").isNotNull() | (F.col("n_shingles") > 0))
    found = found.filter(~F.col("stays") | repeated).checkpoint()
    rest = without_rows(documents, found)
    once = found.filter("stays")
    if once.isEmpty():
        return rest
    return rest.unionByName(_by_row(documents, once, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_rows(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` without the rows in ``dropped``, which is worked out once.

    ``dropped`` names rows by ``doc_id``, which may be null, and ``copy``, the hash of their text.
    """
    checkpoint_root(documents.sparkSession)
    return _by_row(documents, dropped.select("doc_id", "copy").distinct().checkpoint(), "left_anti")


def _by_row(documents: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join by id and text hash. Texts are only shuffled if there are more than ``SENT_WHOLE`` ``rows``."""
    named = rows.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy"))
    return documents.join(F.broadcast(named) if rows.count() <= SENT_WHOLE else named, same, how)
