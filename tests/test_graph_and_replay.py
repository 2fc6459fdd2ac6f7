"""Declarative versions of iterative or sequential logic against plain loops."""

import datetime as dt
import random

from record_repair.functions.timekeys import key_list
from record_repair.operators.reconcile import reconcile_records
from record_repair.plans.customers import connected_components
from record_repair.plans.partitions import replay_requests


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # Made-up customer/session links: chains, a hub and isolated pairs.
    edges = [(f"c{rng.randint(0, 40):02d}", f"s{rng.randint(0, 30)}") for _ in range(80)]
    edges += [("c90", "s90"), ("c91", "s90"), ("c91", "s91"), ("c92", "s91"), ("c99", "s99")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c, s in edges:
        parent[find(c)] = find(s)
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(c), set()).add(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    df = spark.createDataFrame(edges, "node string, via string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_replay_matches_sequential_loop(spark):
    # Made-up run requests against a made-up starting output.
    files = [(1, "none", "2024030110"), (2, "none", "20240311"), (3, "zip", "2024031012"), (4, "none", "2024031200")]
    existing = [("/o/h", "2024031010"), ("/o/h", "2024031011"), ("/o/d", "20240310"), ("/o/d", "20240309")]
    t0 = dt.datetime(2024, 4, 1)
    requests = [
        (1, t0, "/landing/events", "/o/h", "2024-03-10T09:00", "2024-03-10T12:00", "hour"),
        (2, t0 + dt.timedelta(hours=1), "/landing/events", "/o/d", "2024-03-10", "2024-03-13", "day"),
        (3, t0 + dt.timedelta(hours=1), "/landing/events_zip", "/o/h", "2024-03-10T10:00", "2024-03-10T13:00", "hour"),
        (4, t0 + dt.timedelta(hours=2), "/landing/events", "/o/h", "2024-03-10T12:00", "2024-03-10T11:00", "hour"),
    ]
    codec_of = {"/landing/events": "none", "/landing/events_zip": "zip"}
    state = {k: None for k in existing}
    for rid, _, inp, out, start, end, grain in sorted(requests, key=lambda r: (r[1], r[0])):
        for key in key_list(start, end, grain):
            state.pop((out, key), None)
            sel = [f for f in files if f[1] == codec_of[inp]]
            hit = any(f[2] == key for f in sel) if grain == "hour" else any(f[2].startswith(key) for f in sel)
            if hit:
                state[(out, key)] = rid
    req_df = spark.createDataFrame(
        [(r[0], r[1], "0", "gzip", r[2], r[3], r[4], r[5], r[6]) for r in requests],
        "request_id long, requested_at timestamp, zipped_arg string, codec_arg string, input_root string, "
        "output_root string, start_arg string, end_arg string, grain_arg string",
    )
    files_df = spark.createDataFrame(files, "file_id long, codec string, part_time string")
    existing_df = spark.createDataFrame(existing, "output_root string, part_time string")
    got = {(r.output_root, r.part_time): r.written_by for r in replay_requests(req_df, files_df, existing_df).collect()}
    assert got == state


def test_reconcile_finds_losses_and_copies(spark):
    source = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], "file_id long, record_no long")
    kept = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "file_id long, record_no long")
    rejected = spark.createDataFrame([(2, 1), (9, 9)], "file_id long, record_no long")
    got = {tuple(r) for r in reconcile_records(source, kept, rejected, ["file_id", "record_no"]).collect()}
    assert got == {(1, 2, 1, 2), (1, 3, 1, 0), (9, 9, 0, 1)}
