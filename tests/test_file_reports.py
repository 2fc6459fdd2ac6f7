"""Reports on whole files: record counts, framings that differ, runaway sizes and learned record starts."""

import io
import zipfile
from datetime import datetime, timezone

import pytest

from record_repair.plans import files, models, quality

# Made-up records; quotes were misplaced in files 2 and 5 for the test.
ONE = "1,c{0},5,2024-03-01 10:00:00,v,p,k,j,p,c,9"
TWO = '1,c{0},5,2024-03-01 10:00:00,v,"two\nlines",k,j,p,c,9'
FILES = {
    1: ([ONE.format(1), TWO.format(2)], 2),
    2: ([ONE.format(1), '1,c,5,2024-03-01 10:00:00,v,stray",k,j,p,c,9', ONE.format(3), ONE.format(4)], 4),
    4: ([], 3),
    5: ([TWO.format(n) for n in range(30)] + ['1,c,5,2024-03-01 10:00:00,v,",k,j,p,c,9'] + [ONE.format(n) for n in range(30)], None),
    6: ([ONE.format(n) for n in range(40)], 40),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("file-reports"))
    at = datetime(2024, 3, 20, tzinfo=timezone.utc)
    rows = [(i, f"x/{i}", "2024030910", "web", "none", at, declared) for i, (_, declared) in FILES.items()]
    rows += [(7, "x/7", "2024030910", "pos", "zip", at, 5), (8, "x/8", "2024030910", "pos", "zip", at, 1)]
    schema = "file_id long, file_name string, part_time string, feed string, codec string, arrived_at timestamp, declared_records long"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/landing_files.parquet")
    lines = [
        (i, "2024030910", n, line) for i, (records, _) in FILES.items() if records
        for n, line in enumerate("\n".join(records).split("\n"), 1)
    ]
    spark.createDataFrame(lines, "file_id long, part_time string, line_no long, line string").write.parquet(f"{root}/file_lines.parquet")
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("a.csv", TWO.format(1) + "\n" + ONE.format(2))
        archive.writestr("b.csv", ONE.format(3))
    archives = [(7, bytearray(content.getvalue())), (8, bytearray(b"not an archive"))]
    spark.createDataFrame(archives, "file_id long, content binary").write.parquet(f"{root}/zip_archives.parquet")
    return root


def test_declared_counts_that_differ(spark, landed):
    found = sorted(map(tuple, files.reconcile_declared_counts(spark, landed).collect()))
    assert found == [(2, "web", 4, 2, -2), (4, "web", 3, 0, -3), (7, "pos", 5, 3, -2), (8, "pos", 1, 0, -1)]


def test_framings_that_differ(spark, landed):
    found = sorted(map(tuple, files.framing_disagreements(spark, landed).collect()))
    assert found == [(2, 2, 4, 3), (5, 31, 61, 62)]


def test_oversized_records_by_cause(spark, landed):
    found = quality.oversized_records(spark, landed, max_lines=2, max_bytes=100).collect()
    stray = "\n".join(FILES[2][0][1:])
    tail = "\n".join(FILES[5][0][30:])
    assert sorted(map(tuple, found)) == [(2, 2, 3, len(stray), "both"), (5, 31, 31, len(tail), "both")]
    by_lines = quality.oversized_records(spark, landed, max_lines=2, max_bytes=10_000).collect()
    assert {r.cause for r in by_lines} == {"lines"} and len(by_lines) == 2
    by_bytes = quality.oversized_records(spark, landed, max_lines=30, max_bytes=100).collect()
    assert {(r.file_id, r.cause) for r in by_bytes} == {(2, "bytes"), (5, "both")}


def test_learned_starts_free_records_after_a_stray_quote(spark, landed):
    found = {}
    for row in models.learned_framing_records(spark, landed).collect():
        found.setdefault(row.file_id, {})[row.record_no] = row.raw
    assert found.keys() == {2, 5}
    for file_id, records in found.items():
        assert [records[n] for n in sorted(records)] == FILES[file_id][0]


def test_learned_starts_beat_the_pattern_on_held_out_files(spark, data_dir):
    found = {r.method: r for r in models.record_start_model(spark, f"{data_dir}/sf0.01").collect()}
    learned, pattern = found["learned"], found["start_pattern"]
    assert learned.files == pattern.files > 0 and learned.files_exact > pattern.files_exact
    assert learned.precision > 0.99 and learned.recall > 0.99
