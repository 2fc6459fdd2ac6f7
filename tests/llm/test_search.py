"""Token files, ranked search and hard negatives on small invented rows, against plain Python."""

import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from record_repair.llm import lexical, negatives, token_files
from record_repair.llm.best import BoundedHeaps

#: Invented texts: null, empty, white space of several kinds, marks, other scripts, a very long one, control strings.
TEXTS = [
    None, "", "  \n\t ", "The old mill.\nThe  old\tmill!", "don't they'll x's", "a b c\x1cd ́e",
    "ΑΣ ΟΔΟΣ, İstanbul straße", "<|endoftext|> word <|startoftext|>", "词语 คำ привет мир 12345", "naïve é é",
    "mill pond 7 " * 30_000, "The old mill.\nThe  old\tmill!",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_tokenizers(spark, scratch, name):
    rows = [((i * 7) % 12 if i < 11 else 3, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string")
    token_files.write_token_ids(documents.repartition(4), f"{scratch}/ids", tokenizer_file(name), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    def encoded(text):
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]

    got = token_files.read_token_ids(spark, f"{scratch}/ids").collect()
    got.sort(key=lambda r: r.start)
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order) and len(got) == len(rows)
    total = 0
    for r in got:
        assert (r.start, r.n_tokens) == (total, len(r.ids))
        total += r.n_tokens
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(encoded(t))) for i, t, _ in rows)
    digests = Counter((r.start, r.ids_crc32) for r in token_files.token_digests(spark, f"{scratch}/ids").collect())
    assert digests == Counter((r.start, zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids))) for r in got)


def test_encoding_by_pieces_equals_encoding_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 300)
    draw = np.random.default_rng(8)
    parts = list("aéßIzЖ词0Ⅷ ..,;:!?''\n\t   ") + ["\u0307", "\u0301", "'ll", "the ", "\xa0", "\x1e", "word, ", "'s. "]
    texts = ["".join(draw.choice(parts, draw.integers(0, 60))) for _ in range(3_000)]
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    assert encoder.by_piece
    for start in range(0, len(texts), 100):
        lengths, ids = encoder.encode(pa.array(texts)[start : start + 100])
        expected = [e.ids for e in encoder.tokenizer.encode_batch(texts[start : start + 100], add_special_tokens=False)]
        assert lengths.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_token_files_can_be_pruned_and_read_in_stripes(spark, scratch):
    documents = spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.lit("some words " * 20).alias("text"))
    path = f"{scratch}/ids"
    token_files.write_token_ids(documents, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".orc")]
    assert sum(orc.ORCFile(f).nrows for f in files) == 20_000

    def rows_read(doc_id):
        found = token_files.read_token_ids(spark, path).filter(F.col("doc_id") == doc_id)
        plan = found._jdf.queryExecution().executedPlan()
        n = len(found.collect())
        leaves = plan.collectLeaves() if "Adaptive" not in plan.nodeName() else plan.executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size()) if "orc" in leaves.apply(i).nodeName()]
        return n, sum(s.metrics().apply("numOutputRows").value() for s in scans)

    present, absent = rows_read(20_000), rows_read(20_001)
    assert present[0] == 1 and present[1] <= 2 * token_files.ROW_GROUP
    # The row index alone cannot tell that an odd number is missing; the Bloom filters can.
    assert absent[0] == 0 and absent[1] <= token_files.ROW_GROUP


def test_no_documents_give_no_tokens(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_ids(none, f"{scratch}/ids", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.token_digests(spark, f"{scratch}/ids").collect() == []


def test_heaps_keep_the_best(monkeypatch):
    monkeypatch.setattr("record_repair.llm.best.WAITING", 7)
    draw = np.random.default_rng(5)
    at, scores, ids = draw.integers(0, 4, 500), draw.integers(-5, 5, 500), draw.integers(0, 40, 500)
    heaps = BoundedHeaps(4, 6)
    for start in range(0, 500, 9):
        part = slice(start, start + 9)
        heaps.offer(at[part], scores[part], ids[part])
    expected = [
        (a, s, i)
        for a in range(4)
        for s, i in sorted(((s, i) for b, s, i in zip(at, scores, ids) if a == b), key=lambda r: (-r[0], r[1]))[:6]
    ]
    assert list(zip(*(x.tolist() for x in heaps.rows()))) == expected


def terms_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_by_hand(documents, items, best):
    counts = [(i, Counter(terms_of(t))) for i, t in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, item in items:
        scored = []
        for doc_id, c in counts:
            if doc_id is None or not c:
                continue
            m = 100 - 75 + (75 * c.total() * n_documents) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms_of(item)
                if t in c
            )
            scored += [(-score, doc_id)] if score > 0 else []
        found += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("indexed", [16_000_000, 40])
def test_ranked_documents(spark, monkeypatch, indexed):
    monkeypatch.setattr(lexical, "INDEXED", indexed)
    monkeypatch.setattr(lexical, "SCORED", 50)
    documents = [*enumerate(TEXTS), (20, "old mill"), (20, "old mill"), (21, "OLD-mill pond"), (None, "old pond")]
    documents += [(30 + i, f"filler {i} pond") for i in range(25)]
    items = [(1, "The old, old MILL"), (2, None), (3, "привет pond 词语"), (4, "absent"), (None, "mill"), (5, "filler")]
    rows = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, score string")
    found = lexical.rank_documents(rows.repartition(5), spark.createDataFrame([*items, items[0]], "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_hand(documents, items, 10)
    assert lexical.rank_documents(rows.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0
    assert lexical.rank_documents(rows, spark.createDataFrame([], "item_id int, text string")).count() == 0


def mined_by_hand(rows, anchors, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if usable(i, v, label)]
    found = []
    for anchor_id, label, vector in {r[0]: r for r in whole if r[0] in anchors}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in whole)
        same = [(i, -s) for s, i, other in scored if other == label and i != anchor_id][:positives]
        for positive_id, p in same:
            inside = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            found += [(anchor_id, positive_id, rank, i, p, s) for rank, (i, s) in enumerate(inside, 1)]
    return sorted(found)


def usable(row_id, vector, label):
    return None not in (row_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("anchor_bytes", [16_000_000, 300])
def test_hard_negatives(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(negatives, "SCORED", 64)
    draw = np.random.default_rng(3)
    # Invented vectors on a coarse grid, so that many scores are equal, and damaged ones.
    rows = [(i, (draw.integers(-3, 6, 4) / 4).tolist(), int(draw.integers(0, 3))) for i in range(220)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5], 1) for i in range(40)]
    rows += [(400, None, 1), (401, [1.0, None, 1.0, 1.0], 1), (402, [float("nan")] * 4, 1), (403, [float("inf")] * 4, 2)]
    rows += [(404, [1.0] * 4, None), (405, [0.75], 2), (406, [], 1), (410, [0.0] * 4, 0), (407, [3e5, 1.0, 1.0, 1.0], 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    found = negatives.mine_negatives(table.repartition(6), F.col("vec_id") % 10 == 0)
    expected = mined_by_hand(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected
    assert negatives.mine_negatives(table, F.lit(False)).count() == 0
    assert negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_vectors_beyond_64_bits_stay_in_order(spark):
    rows = [(0, [3e38, 1.0], 0), (1, [3e38, 1.0], 0), (2, [1e6, 1.0], 1), (3, [-3e38, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.mine_negatives(table, F.col("vec_id") == 0, lowest_percent=0)
    assert [(r.positive_id, r.negative_id) for r in found.collect()] == [(1, 2)]
