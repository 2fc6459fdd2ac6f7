"""Runaway records, the event table, runs with their side outputs, audits and the hourly refresh."""

import io
import os
import zipfile
from datetime import datetime, timezone

import pytest
from record_repair.plans import  landing
from record_repair.plans.refresh import refresh_output
from record_repair.sinks import text as sink
from record_repair.sources.lines import lines_from_table

LINES = "file_id long, part_time string, line_no long, line string"


def lines_of(files):
    return [(i, part, n, line) for i, part, text in files for n, line in enumerate(text.split("\n"), 1)]


def expected_runaways(files):
    found = set()
    for file_id, _, text in files:
        record, no, quotes = [], 1, 0
        lines = text.split("\n")
        for at, line in enumerate(lines):
            record.append(line)
            quotes += line.count('"')
            if quotes % 2 == 0 or at == len(lines) - 1:
                raw = "\n".join(record).removesuffix("\r").removeprefix("\ufeff" if no == 1 else "")
                if len(record) > 1 and not all(map(well_formed, fields_of(raw))):
                    found.add((file_id, no))
                record, no = [], no + 1
    return found


def fields_of(raw):
    fields, quotes = [""], 0
    for c in raw:
        quotes += c == '"'
        if c == "," and quotes % 2 == 0:
            fields.append("")
        else:
            fields[-1] += c
    return fields


def well_formed(field):
    enclosed = len(field) >= 2 and field[0] == field[-1] == '"'
    return '"' not in field or (enclosed and '"' not in field[1:-1].replace('""', ""))


def event(type_id, customer, sid, ts="2024-03-01 10:00:00.25", key="k"):
    prop = f'"{{""sid"":""{sid}""}}"' if sid else ""
    return f"{type_id},{customer},+5,{ts},v,{prop},{key},j,p,c,9"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A made-up landing zone: two plain files, an archive and a broken one."""
    root = str(tmp_path_factory.mktemp("landed"))
    plain = [
        (1, "2024030910", "\n".join([event(1, "ann", "s1"), event("", "UNKNOWN", "s1"), event(1, "", "s2"), "short"])),
        (2, "2024030911", "\n".join([
            event(1, "ann", "s1", key="other"), event(1, "bob", "s2"), event(2, "eve", "s2"), event("", "", "s2"),
            event("x", "eve", "s2"), event(1, "", ""), event(1, "cy", "s3", ts="soon"),
        ])),
        (5, "2024031010", "short"),
    ]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("a.csv", event(3, "UNKNOWN", "s3") + "\n" + event(3, "dot", "s4") + "\nbad\n")
    at = datetime(2024, 3, 20, tzinfo=timezone.utc)
    files = [(i, f"part_time={p}/{i}", p, "web", "none", at, None) for i, p, _ in plain]
    files += [(3, "part_time=20240309/3", "20240309", "web", "zip", at, None), (4, "x/4", "2024031105", "web", "zip", at, None)]
    schema = "file_id long, file_name string, part_time string, feed string, codec string, arrived_at timestamp, declared_records long"
    spark.createDataFrame(files, schema).write.parquet(f"{root}/landing_files.parquet")
    spark.createDataFrame(lines_of(plain), LINES).write.parquet(f"{root}/file_lines.parquet")
    archives = [(3, bytearray(content.getvalue())), (4, bytearray(b"never an archive"))]
    spark.createDataFrame(archives, "file_id long, content binary").write.parquet(f"{root}/zip_archives.parquet")
    return root


def test_refresh_touches_only_what_needs_it(spark, landed, scratch):
    dst, day = f"{scratch}/hourly", lambda d: datetime(2024, 3, d, tzinfo=timezone.utc)
    old = [("2024030910", day(10)), ("2024030811", day(9)), ("2024030911", day(25))]
    for key, _ in old:
        os.makedirs(f"{dst}/part_time={key}")
        with open(f"{dst}/part_time={key}/old.txt", "w") as file:
            file.write("old\n")
    existing = spark.createDataFrame(old, "part_time string, written_at timestamp")
    lines, files = lines_from_table(landing.file_lines(spark, landed)), landing.plain_files(spark, landed)
    report = refresh_output(spark, lines, files, existing, dst)
    rows = {r.part_time: (r.action, r.lines, r.rejected) for r in report.collect()}
    assert rows == {
        "2024030910": ("rewritten", 3, 1), "2024030811": ("removed", None, None),
        "2024030911": ("unchanged", None, None), "2024031010": ("written", 0, 1),
    }
    assert sink.list_partition_keys(spark, dst) == ["2024030910", "2024030911", "2024031010"]
    assert os.listdir(f"{dst}/part_time=2024030911") == ["old.txt"] and os.listdir(f"{dst}/part_time=2024031010") == []
    before = {(d, f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(dst) for f in names}
    again = refresh_output(spark, lines, files, report.where("action != 'removed'").select("part_time", "written_at"), dst)
    assert {r.action for r in again.collect()} == {"unchanged"}
    assert before == {(d, f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(dst) for f in names}


def test_complete_events_are_not_shuffled_to_be_repaired(spark):
    from record_repair.operators.events import EVENT_TABLE, repair_customers

    # Made-up events: one without a customer, one complete, one without a session.
    rows = [(1, None, "s"), (1, "ann", "s"), (None, None, None)]
    events = spark.createDataFrame([(t, c, 5, "", None, s, "v", "p", "j", "n", "c", "9") for t, c, s in rows], EVENT_TABLE)
    repaired = repair_customers(events.hint("merge"))
    assert sorted((r.sid or "", r.customer_id or "") for r in repaired.collect()) == [("", ""), ("s", "ann"), ("s", "ann")]
    assert repaired._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
