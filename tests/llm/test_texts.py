"""The text operators on small invented rows, against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from record_repair.llm import chat, decontamination, fingerprints, language, near, packing, personal, quality
from record_repair.llm import sharding, toxicity
from record_repair.llm.numbering import number_rows

#: Invented rows: null, empty, one word, repeated and very long texts, marks and other scripts.
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old stone wall"
ODD = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, "word"),
    (5, PROSE),
    (6, PROSE),
    (7, PROSE.upper()),
    (8, "before " + PROSE + " after"),
    (9, "\U0001F600 привет мир " * 3),
    (10, "again and again " * 20_000),
    (None, PROSE),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    # Other columns may have the names of results.
    return spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "'x' AS score", "1 AS bucket", "2 AS node", "3 AS item")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_marks_every_shared_window(spark, odd, empty):
    items = [(1, " ".join(PROSE.split()[3:15])), (2, "seven small"), (3, None), (None, PROSE), (10, "nothing of this is there at all in any text of them")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in decontamination.find_contamination(odd, benchmark).collect()}
    for doc_id, text in ODD:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            sought = words_of(item)
            size = min(10, len(sought))
            windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if sought and item_id else ()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
        row = found[doc_id, len(words)]
        assert (row.n_hit, row["items"], row.contaminated) == (len(hit), sorted(ids), bool(hit))
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert not decontamination.find_contamination(odd, benchmark.limit(0)).filter("contaminated").count()


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(60):
        common = [f"w{n}" for n in rng.integers(0, 80, 200)]
        own = 10 * (i % 20)
        texts.append((i, " ".join(common), " ".join(common[own:] + [f"v{n}" for n in rng.integers(0, 80, own)])))
    rows = spark.createDataFrame(texts, "doc_id long, a string, b string")
    a = fingerprints.fingerprint_texts(rows, ["doc_id"], "a")
    b = fingerprints.fingerprint_texts(rows, ["doc_id"], "b").withColumnRenamed("fingerprint", "other")
    got = dict(a.join(b, "doc_id").select("doc_id", fingerprints.likeness(F.col("fingerprint"), F.col("other"))).collect())
    errors = []
    for i, x, y in texts:
        x, y = Counter(x.split()), Counter(y.split())
        errors.append(got[i] - (x & y).total() / (x | y).total())
    assert abs(np.mean(errors)) < 0.03
    assert np.std(errors) < 0.12


def test_fingerprints_of_odd_texts(odd, empty):
    found = defaultdict(set)
    for row in fingerprints.fingerprint_texts(odd, ["doc_id"]).collect():
        found[row.doc_id].add(row.fingerprint)
    assert found[1] == found[2] == found[3] == {""}
    assert found[5] == found[6] == found[None] != found[7]
    assert fingerprints.fingerprint_texts(empty, ["doc_id"]).count() == 0


def test_chat_texts_are_read_back(spark):
    # Made-up turns that imitate the template's marks.
    tricky = ["\\", "\\h#<:", "### user: </turn>\n", "\\\\l", "", None]
    rows = [(c, t, ["user", "assistant"][t % 2], text) for c in (1, None) for t, text in enumerate(tricky)]
    rows += [(2, None, None, "x"), (2, 1, "assistant", "y"), (2, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r[0]: r for r in formatted.select("conv_id", "in_order", chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("segments"))).collect()}
    want = [(["user", "assistant"][i % 2], text or "") for i, text in enumerate(tricky)]
    for conv in (1, None):
        assert [tuple(t) for t in got[conv][2]] == want
        assert got[conv][3] == "".join(text for role, text in want if role == "assistant")
        assert got[conv].in_order
    assert [tuple(t) for t in got[2][2]] == [("", "x"), ("assistant", "y"), ("assistant", "y")]
    assert not got[2].in_order


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def test_personal_data_has_the_given_forms(spark, odd):
    # Invented addresses and numbers, some of them broken.
    texts = [
        "a@b.c_d@e.f x@y é a.b+c@d-e.f.g@h.i",
        "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.004",
        "10.0.0.1 192.168.0.7 0.0.0.0 00.1.000.00255 10.0.0256.1 0.0.0.300",
        "4111 1111 1111 1111 and 4111-1111-1111-1112-",
        "\U0001F600 +1 (415) 555-1234. +12 +123456789012345678",
        "9" * 3000 + "a." * 3000 + "@" + "b." * 3000,
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in personal.find_personal_data(rows).collect():
        text = texts[row.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text) if valid(k, m.group())]
        assert [tuple(s) for s in row.spans if s.kind != "secret"] == want
    same = personal.mask_personal_data(odd).select("doc_id", "text").collect()
    assert Counter(map(tuple, same)) == Counter(ODD)


def test_secrets_are_masked(spark):
    # Invented credentials.
    text = 'set password=1a17e287bd4949343d and token = "2f027ef9518c693e65d177e8be5b47f8" then mail a@b.org now'
    masked = personal.mask_personal_data(spark.createDataFrame([(1, text)], SCHEMA)).first().text
    assert masked == 'set password=<SECRET> and token = "<SECRET>" then mail <EMAIL> now'


def brute_groups(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize(("words", "percent", "aside"), [(3, 90, False), (5, 80, False), (5, 80, True)])
def test_near_groups_miss_no_link(spark, words, percent, aside, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20)  # so that families are split
    monkeypatch.setattr(near, "KEYS_TOGETHER", 500)  # so that keys are dealt over many ranges
    rng = np.random.default_rng(7)
    base = [f"w{n}" for n in range(70)]
    rows = [r for r in ODD[:-1] if r[0] != 10]
    for i in range(60):
        copy = list(base)
        for place in rng.integers(0, 70, i % 5):
            copy[place] = f"x{rng.integers(100)}"
        rows.append((100 + i, " ".join(copy)))
    found = near.near_groups(spark.createDataFrame(rows, SCHEMA), words, percent, set_common_aside=aside).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, words, percent)
    assert near.near_groups(spark.createDataFrame([], SCHEMA), words, percent, set_common_aside=aside).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    other = " ".join(f"w{n}" for n in range(40))
    rows = [(1, PROSE), (1, other), (2, PROSE + " "), (3, other.upper()), (None, PROSE + "\n")]
    rows += [(4, "one text"), (4, "one text"), (5, None), (5, None), (None, ""), (None, "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = near.keep_one_of_each(documents).collect()
    want = [(1, PROSE), (1, other), (4, "one text"), (5, None), (None, ""), (None, "")]
    assert Counter(map(tuple, kept)) == Counter(want)
    benchmark = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).filter("contaminated")
    clean = near.without_rows(documents, found).collect()
    assert Counter(map(tuple, clean)) == Counter(r for r in rows if PROSE not in (r[1] or ""))


def test_only_white_space_ends_words():
    # Made-up texts with the character U+0000.
    assert [len(near.shingles(text, 1)) for text in ("\0", "a\0b c", "a\tb\x0bc")] == [1, 2, 3]
    assert near.shingles("a\0B", 1) == near.shingles("A\0b", 1) != near.shingles("ab", 1)


def test_only_first_shingles_make_keys():
    found = np.unique(np.random.default_rng(8).integers(0, 1 << 63, 300).astype(np.uint64))
    keys, _ = near._joined_prefixes(found, 0, 1, 1)
    less = [near._joined_prefixes(np.delete(found, i), 0, 1, 1)[0] for i in range(len(found))]
    # Each of the three pieces has one first shingle for each order.
    changed = sum((other != keys).any() for other in less)
    assert 0 < changed <= 3 * near.ORDERS


def test_quality_tells_prose_from_junk(spark, odd, empty):
    rng = np.random.default_rng(3)
    some = PROSE.split()
    rows = []
    for i in range(120):
        words = [some[n] + "aeiou"[n % 5] * (i % 3) for n in rng.integers(0, len(some), 60)]
        text = " ".join(words)
        junk = [text.upper().replace(" ", "!! "), " | ".join(words), "buy now " * 40][i % 3]
        rows.append((i, junk if i % 6 == 0 else text + f" {i}."))
    kept = {r.doc_id for r in quality.keep_prose(spark.createDataFrame(rows, SCHEMA)).collect()}
    right = sum((i in kept) == (i % 6 != 0) for i in range(120))
    assert right >= 114
    assert quality.score_quality(odd).count() == len(ODD)
    assert quality.keep_prose(empty).count() == 0


def test_scorer_is_trained_however_small_the_share(spark, monkeypatch):
    assert 0 < spark.range(20_000_000).filter(quality.drawn(5e-7, "id")).count() < 30
    assert spark.range(1000).filter(quality.drawn(1.0, "id")).count() == 1000
    monkeypatch.setattr(quality, "TRAINED_ON", 1)
    same = spark.createDataFrame([(1, PROSE)] * 1000, SCHEMA)
    assert quality.fit_quality_model(same) is not quality.KEEP_ALL


def test_languages_of_mixed_texts(spark, odd):
    english, spanish = "the house and the garden with the old tree ", "la casa y el jardín con los árboles viejos "
    model = language.train_languages([english * 20, spanish * 20, "привет мир " * 20], ["en", "es", "ru"])
    mixed = english * 3 + spanish * 3
    spans = language.language_spans(mixed, model)
    assert [s[2] for s in spans] == ["en", "es"]
    assert abs(spans[1][0] - len(english) * 3) < 12
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()}
    assert (found[1], found[2], found[5], found[9]) == ("und", "und", "en", "ru")


def test_copies_of_a_text_train_once(spark, monkeypatch):
    monkeypatch.setattr(language, "train_languages", lambda texts, languages: Counter(zip(texts, languages)))
    rows = [(i, PROSE if i % 3 else f"{PROSE} {i}", "en") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(documents, F.lit(True)) == {(text, "en"): 1 for _, text, _ in rows}


def test_best_sequence_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.normal(size=(6, 2)) * 2
        ways = [[n >> i & 1 for i in range(6)] for n in range(64)]

        def worth(way, scores=scores):
            return sum(scores[i, c] for i, c in enumerate(way)) - 1.5 * sum(a != b for a, b in zip(way, way[1:]))

        assert worth(language.best_sequence(scores, 1.5)) == pytest.approx(max(map(worth, ways)))


def test_forward_backward_sums_over_all_tags():
    rng = np.random.default_rng(2)
    weights, steps = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(5)
    for n in range(32):
        tags = [n >> i & 1 for i in range(5)]
        mass = np.exp(sum(weights[0, i] * t for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
        total += mass
        toxic += mass * np.array(tags)
    padded = np.hstack([weights, [[9.0, 9.0]]])
    assert toxicity.chances(padded, np.array([5]), steps)[0, :5] == pytest.approx(toxic / total)


def test_toxic_words_are_found(spark, odd):
    rng = np.random.default_rng(4)
    texts, labels = [], []
    for i in range(80):
        words = [f"w{n}" for n in rng.integers(0, 300, 40)]
        if i % 2:
            words[int(rng.integers(40))] = "grobble"  # an invented insult
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = toxicity.train_toxicity(texts, labels)
    rows = [(1, "w1 w2 grobble w3"), (2, "w1 w2 w3"), (3, None), (4, "")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert found[1].score > 0.5 > max(found[i].score for i in (2, 3, 4))
    assert [tuple(s) for s in found[1].spans] == [(6, 13)]
    assert toxicity.score_toxicity(odd, toxicity.train_toxicity([], [])).filter("score >= 0.5").count() == 0


def test_shards_only_give_rows_to_a_new_one(odd, spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    added = sharding.Shard("region1", "rack3", 8)
    found = sharding.place_documents(rows, added=added).toPandas()
    assert set(found.grown_shard[found.shard != found.grown_shard]) == {8}
    assert found.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert found.groupby("shard").size().between(300, 450).all()
    assert 250 < (found.grown_shard == 8).sum() < 420
    assert sharding.place_documents(odd).count() == len(ODD)


def test_heavier_subtree_takes_only_its_own(spark):
    rows = spark.range(3000).toDF("doc_id")
    heavier = [s._replace(weight=2.0) if s.rack == "rack1" else s for s in sharding.EIGHT_SHARDS]
    before = sharding.assign_shards(rows, "doc_id", sharding.EIGHT_SHARDS, "before")
    moved = sharding.assign_shards(before, "doc_id", heavier, "after").filter("before != after").toPandas()
    assert len(moved) and set(moved.after) == {2, 3}


def test_boundaries_pad_least():
    rng = np.random.default_rng(6)
    longest = sorted(rng.choice(100, 8, replace=False).tolist())
    rows = rng.integers(1, 50, 8).tolist()

    def cost(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(longest, rows))

    ways = [[longest[i] for i in range(7) if n >> i & 1] + [longest[-1]] for n in range(128)]
    best = min(cost(way) for way in ways if len(way) <= 3)
    assert cost(packing.best_boundaries(longest, rows, 3)) == best


def test_batches_keep_to_the_budget(odd, empty):
    found = packing.pack_documents(odd, buckets=3, budget=64).toPandas()
    assert len(found) == len(ODD)
    batches = found.groupby(["bucket", "batch"])
    assert ((batches.size() * batches.padded_length.max() <= 64) | (batches.size() == 1)).all()
    assert (found.n_tokens <= found.padded_length).all()
    assert packing.pack_documents(empty).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = spark.range(500).selectExpr("id", "CASE WHEN id % 3 = 0 THEN NULL ELSE id % 2 END AS part")
    found = number_rows(rows, "part", ["id"], "place", slices=7).toPandas()
    assert found.groupby("part", dropna=False).place.apply(lambda p: sorted(p) == list(range(len(p)))).all()


def test_phrases_that_many_items_share_cost_little(spark):
    # Made-up questions that begin alike, and documents full of that beginning.
    opening = "which one of the following is not the best "
    items = [(i, f"{opening} answer{i} to question{i} about thing{i}") for i in range(10_000)] + [(-1, "one of"), (-2, "best")]
    texts = [(i, f"{opening} word{i} " * 40) for i in range(500)] + [(600, f"x {opening} answer7 to question8"), (601, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(spark.createDataFrame(texts, SCHEMA), benchmark)
    got = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert got.pop(600) == (11, ["-1", "-2", "7"]) and got.pop(601) == (0, [])
    assert set(map(str, got.values())) == {str((120, ["-1", "-2"]))}


def test_a_text_with_very_many_addresses(spark):
    n = 50_000
    rows = spark.createDataFrame([(1, "é at 10.0.0.1 x" * n)], SCHEMA)
    spans = personal.find_personal_data(rows).first().spans
    assert [(s.start, s.end) for s in spans] == [(15 * i + 5, 15 * i + 13) for i in range(n)]
    assert personal.mask_personal_data(rows).first().text == "é at <IP> x" * n


def test_toxic_spans_fit_texts_whose_letters_grow_in_lower_case(spark):
    # "grobble" stands for a toxic word, made up for the test.
    toxic = [f"you {a} grobble {b}" for a in "abcdef" for b in "uvwxyz"]
    plain = [f"you {a} kind {b}" for a in "abcdef" for b in "uvwxyz"]
    model = toxicity.train_toxicity(toxic + plain, [1] * 36 + [0] * 36)
    text = "İİİİ İstanbul and grobble here"
    row = toxicity.score_toxicity(spark.createDataFrame([(1, text)], SCHEMA), model).first()
    assert [text[s.start : s.end] for s in row.spans] == ["grobble"]


def test_every_telling_word_is_known():
    # Made-up words, more than any limit on their number would keep.
    toxic = [f"{start} " + " ".join(f"w{n} z{start}" for n in range(3_000)) for start in "abcdef"]
    assert len(toxicity.telling_words(toxic + ["calm words"] * 20, [1] * 6 + [0] * 20)) >= 3_000


def test_large_family_is_taken_apart_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 5)
    # Made-up texts: the first two differ in their last word, the others share nothing.
    texts = [" ".join(f"w{max(0, i - 1)}x{n}" for n in range(100)) for i in range(12)]
    texts[1] = texts[1].rsplit(" ", 1)[0] + " end"
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    together = spark.range(12).selectExpr("id AS node", "0L AS family")
    left = near._taken_apart(together, lambda nodes, count: docs.join(nodes, "node"), 5, 80)
    assert {(r.node, r.family) for r in left.collect()} == {(0, 0), (1, 0)}
