"""Record framing against a line-by-line Python framing, at many chunk sizes."""

import os

import pytest
from pyspark.sql import functions as F

from record_repair.sources.framing import frame_records, in_one_chunk
from record_repair.sources.lines import lines_from_table, read_text_lines

# Made-up files for the test: multi-line quoted fields, CRLF, a header, a
# blank line, a continuation that looks like a record start, and a file
# with a stray quote that stays open to its end.
FILES = {
    1: ["1,a,2,\"x", "y\",z", "3,b,4,w"],
    2: ["customer_id_type_id,customer_id", "5,\"multi\r", "12,not a start\"\r", "6,c\r", ""],
    3: ["7,\"stray", "8,swallowed", "9,too"],
    4: ["only"],
    5: ["\"a\"\"b\",c", "\"\"", "10,\"", "\",end"],
}


def python_quote_records(lines):
    records, cur, quotes = [], [], 0
    for line in lines:
        cur.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            records.append(cur)
            cur = []
    if cur:
        records.append(cur)
    out = []
    for rec in records:
        raw = "\n".join(rec)
        out.append((len(rec), raw[:-1] if raw.endswith("\r") else raw))
    return out


def python_start_records(lines):
    import re

    records = []
    for i, line in enumerate(lines):
        if i == 0 or re.match(r"-?[0-9]+,", line):
            records.append([line])
        else:
            records[-1].append(line)
    out = []
    for rec in records:
        raw = "\n".join(rec)
        out.append((len(rec), raw[:-1] if raw.endswith("\r") else raw))
    return out


def _table(spark, repeat_rows=True):
    rows = []
    for fid, lines in FILES.items():
        for i, line in enumerate(lines, start=1):
            rows.append((fid, i, line, "2024030101"))
            if repeat_rows and i == 2:
                rows.append((fid, i, line, "2024030101"))  # a copied row
    return spark.createDataFrame(rows, "file_id long, line_no long, line string, part_time string")


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 4096])
@pytest.mark.parametrize("framing", ["quotes", "start"])
def test_frames_equal_python(spark, chunk_lines, framing):
    lines = lines_from_table(_table(spark), chunk_lines=chunk_lines)
    got = frame_records(lines, framing).orderBy("file_id", "record_no").collect()
    brute = python_quote_records if framing == "quotes" else python_start_records
    expected = [
        (fid, n + 1, k, raw) for fid, ls in FILES.items() for n, (k, raw) in enumerate(brute(ls))
    ]
    assert [(r.file_id, r.record_no, r.n_lines, r.raw) for r in got] == expected


def test_text_reader_with_small_splits(spark, scratch):
    root = os.path.join(scratch, "landing")
    for fid, lines in FILES.items():
        d = os.path.join(root, "part_time=2024030101")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"f{fid}.csv"), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    # A large file made of many small records, so it spans many splits.
    big = [f"{i},\"line\nbreak {i}\",x" for i in range(2000)]
    with open(os.path.join(root, "part_time=2024030101", "big.csv"), "w", newline="") as fh:
        fh.write("".join(r + "\n" for r in big))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, root)
        assert lines.rdd.getNumPartitions() > 5
        got = frame_records(lines, "quotes").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_id, []).append((r.record_no, r.n_lines, r.raw))
    for fid, ls in FILES.items():
        exp = [(i + 1, k, raw) for i, (k, raw) in enumerate(python_quote_records(ls))]
        assert sorted(by_file[f"part_time=2024030101/f{fid}.csv"]) == exp
    big_got = sorted(by_file["part_time=2024030101/big.csv"])
    assert [raw for _, _, raw in big_got] == [r for r in (x.replace("\\n", "\n") for x in big)]
    assert all(r.part_time == "2024030101" for r in got)


def test_start_flag_column_overrides_pattern(spark):
    lines = lines_from_table(_table(spark, repeat_rows=False)).withColumn(
        "start_flag", F.col("ord") == 1
    )
    got = frame_records(lines, "start").groupBy("file_id").count().collect()
    assert {r.file_id: r["count"] for r in got} == {fid: 1 for fid in FILES}


@pytest.mark.parametrize("chunk_lines", [1, 2, 4096])
def test_record_after_a_stray_quote_is_whole(spark, chunk_lines):
    # File 3 holds a stray quote: its first record runs to the end of the file.
    lines = lines_from_table(_table(spark, repeat_rows=False), chunk_lines=chunk_lines)
    stray = frame_records(lines, "quotes").where("file_id = 3").collect()
    assert [(r.record_no, r.n_lines, r.raw) for r in stray] == [(1, 3, "\n".join(FILES[3]))]


def test_long_record_is_neither_cut_nor_rejected(spark):
    from record_repair.jobs import events_from_records
    from record_repair.operators.rules import classify_events

    # A made-up event whose property spans 3,000 long lines.
    long = "\n".join(["x" * 1000] * 3000)
    text = f'1,c1,5,2024-03-01 10:00:00,v,"{long}",k,j,p,c,9'
    rows = [(1, "2024030110", i, line) for i, line in enumerate(text.split("\n"), 1)]
    table = spark.createDataFrame(rows, "file_id long, part_time string, line_no long, line string")
    records = frame_records(lines_from_table(table, chunk_lines=500), "quotes")
    (row,) = classify_events(events_from_records(records)).select("raw", "reject_reason").collect()
    assert row.raw == text and row.reject_reason is None


def test_spark_multiline_reader_agrees_with_framing(spark, scratch):
    from record_repair.jobs import events_from_records
    from record_repair.schema import EVENT_COLUMNS
    from record_repair.sources.csv import read_multiline_csv

    # Made-up events: a quoted property with a line break and doubled quotes,
    # an empty field, and one record that is one field short.
    recs = [
        '1,c1,5,2024-03-01 10:00:00,v,"{""sid"":""s1""}\nmore",k,j,p,c,9',
        '2,,6,2024-03-01 11:00:00,v,,k,j,p,c,"1,5"',
        '3,c3,7,2024-03-01 12:00:00,v,p,k,j,p,c',
    ]
    root = os.path.join(scratch, "csv")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w", newline="") as fh:
        fh.write("".join(r + "\n" for r in recs))
    got = read_multiline_csv(spark, root).orderBy("customer_id_type_id").collect()
    assert [r.width_ok for r in got] == [True, True, False]
    framed = events_from_records(frame_records(read_text_lines(spark, root), "quotes"))
    want = {r.customer_id_type_id: r for r in framed.collect()}
    for r in got[:2]:
        assert [r[c] for c in EVENT_COLUMNS] == [want[r.customer_id_type_id][c] for c in EVENT_COLUMNS]


def test_lines_are_shuffled_once(spark):
    rows = [(1, n, f'{n},"a', "2024030110") for n in range(1, 9)]  # made-up lines with stray quotes
    table = spark.createDataFrame(rows, "file_id long, line_no long, line string, part_time string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = frame_records(lines_from_table(table, 3))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = [step for step in plan.split("\n") if "Exchange hashpartitioning" in step and "Reused" not in step]
    # All lines, the totals of chunks by file and by chunk, and the records at the ends of chunks.
    assert len(shuffles) == 4


@pytest.mark.parametrize("framing", ["quotes", "start"])
def test_whole_files_are_framed_with_one_shuffle(spark, scratch, framing):
    os.makedirs(f"{scratch}/part_time=2024030101")
    for fid, lines in FILES.items():
        with open(f"{scratch}/part_time=2024030101/{fid}.csv", "w", newline="", encoding="utf-8") as file:
            file.write("\ufeff" * (fid % 2) + "\n".join(lines) + "\n")
    lines = read_text_lines(spark, scratch)
    # Copies of lines are dropped.
    copied = lines.unionByName(lines.where("chunk = 0"))
    assert in_one_chunk(copied) and not in_one_chunk(lines_from_table(_table(spark), 1))
    whole = frame_records(copied, framing, one_chunk=True)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected = frame_records(lines, framing)
    assert whole.columns == expected.columns
    columns = ["file_id", "record_no", "n_lines", "raw", "first_byte", "last_byte", "part_time"]
    got = whole.select(*columns).collect()
    assert len(got) > len(FILES) and sorted(got) == sorted(expected.select(*columns).collect())
