"""End-to-end jobs on small landing folders written by the tests."""

import os
import zipfile

import pytest

from record_repair import jobs
from record_repair.sinks import text as sink

# Made-up event files: a kept record with a line break inside a quoted
# property, a record with a bad event type, an epoch time stamp and a
# record with too few fields.
GOOD = '1,c1,5,2024-03-01 10:00:00,v,"{""sid"":""s1""}\nmore",k,j,p,c,"9"'
BAD_TYPE = '1,c1,x,2024-03-01 10:00:00,v,p,k,j,p,c,9'
EPOCH = '1,c1,5,1970-01-01 00:00:00,v,p,k,j,p,c,9'
SHORT = '1,c1,5'


def _land(root, key, name, records):
    d = os.path.join(root, f"part_time={key}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, name), "w", newline="") as fh:
        fh.write("".join(r + "\n" for r in records))


def test_clean_event_files(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(src, "2024030110", "a.csv", [GOOD, BAD_TYPE, EPOCH, SHORT, GOOD])
    counters = jobs.clean_event_files(spark, src, dst, codec="SNAPPY")
    assert counters == {
        "records_in": 5, "number_lines": 2, "records_with_empty_props": 0, "invalid_column_count": 1,
        "invalid_customer_id": 0, "invalid_event_type": 1, "invalid_ts": 1,
    }
    files = [f for f in os.listdir(dst) if f.startswith("part-")]
    assert files and all(f.endswith(".snappy") for f in files)
    # The original dialect keeps the line break of the property.
    lines = sorted(r.line for r in sink.read_lines(spark, dst).collect())
    assert lines == ['1,c1,5,2024-03-01 10:00:00,v,"{"sid":"s1"}'] * 2 + ['more",,j,p,c,"9"'] * 2


def test_missing_input_fails_before_output(spark, scratch):
    dst = os.path.join(scratch, "out")
    os.makedirs(dst)
    with pytest.raises(FileNotFoundError):
        jobs.clean_event_files(spark, os.path.join(scratch, "nope"), dst)
    assert os.path.isdir(dst)


def test_overwrite_and_codec_fallback(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(src, "2024030110", "a.csv", [GOOD])
    jobs.clean_event_files(spark, src, dst, codec="lz4", dialect="safe")
    jobs.clean_event_files(spark, src, dst, codec="gzip", dialect="safe")
    back = sink.read_lines(spark, dst).collect()
    assert len(back) == 1 and back[0].codec_written == "gzip"
    assert "\n" not in back[0].line


def test_backfill_replaces_only_the_range(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(src, "2024030823", "a.csv", [GOOD])
    _land(src, "20240309", "daily.csv", [GOOD, GOOD])
    _land(src, "2024030910", "b.csv", [GOOD])
    _land(src, "2024031012", "c.csv", [BAD_TYPE])      # all rejected
    # An existing output: one key out of range, one stale key in range.
    for key in ("20240301", "20240311", "20240309"):
        os.makedirs(os.path.join(dst, f"part_time={key}"))
        with open(os.path.join(dst, f"part_time={key}", "old.txt"), "w") as fh:
            fh.write("old\n")
    result = jobs.backfill_event_files(spark, src, dst, "2024-03-08", "2024-03-12", "day", "snappy")
    assert result.keys == ["20240308", "20240309", "20240310", "20240311"]
    assert result.missing == ["20240311"]
    assert result.written == {"20240308", "20240309"}
    present = sorted(sink.list_partition_keys(spark, dst))
    assert present == ["20240301", "20240308", "20240309", "20240310"]
    assert os.listdir(os.path.join(dst, "part_time=20240310")) == []
    lines = sink.read_partitioned_lines(spark, dst).where("line != 'old'").groupBy("part_time").count().collect()
    # Two lines per kept record: the property holds one line break.
    assert {r.part_time: r["count"] for r in lines} == {"20240308": 2, "20240309": 6}
    assert sink.read_partitioned_lines(spark, dst).where("line = 'old'").collect()[0].part_time == "20240301"
    counters = {r.part_time: r.number_lines for r in result.counters.collect()}
    assert counters == {"20240308": 1, "20240309": 3, "20240310": 0}


def test_hour_range_is_exact(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(src, "2024030910", "a.csv", [GOOD])
    _land(src, "20240309", "daily.csv", [GOOD])
    result = jobs.backfill_event_files(spark, src, dst, "2024-03-09T09:00", "2024-03-09T12:00", "hour", "gzip")
    assert result.written == {"2024030910"}
    assert result.missing == ["2024030909", "2024030911"]


def test_scan_event_partitions_prunes_by_key(spark, scratch):
    src = os.path.join(scratch, "in")
    _land(src, "2024030910", "a.csv", [GOOD])
    _land(src, "20240309", "daily.csv", [GOOD, BAD_TYPE])
    _land(src, "2024-03-09", "dashed.csv", [GOOD])
    _land(src, "2024031001", "b.csv", [GOOD])
    days = jobs.scan_event_partitions(spark, src, "2024-03-09", "2024-03-10", "day")
    assert sorted(r.part_time for r in days.collect()) == ["20240309", "20240309", "2024030910"]
    hours = jobs.scan_event_partitions(spark, src, "2024-03-10T01:00", "2024-03-10T02:00", "hour")
    assert [r.part_time for r in hours.collect()] == ["2024031001"]


def test_zipped_files_are_cleaned_like_plain_ones(spark, scratch):
    src = os.path.join(scratch, "in")
    folder = os.path.join(src, "part_time=2024030910")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("one.csv", f"{GOOD}\n{BAD_TYPE}\n")
        archive.writestr("sub/two.csv", f"{GOOD}\n")
        archive.writestr("none.csv", "")
    # An archive that was damaged for the test: it is skipped.
    with open(os.path.join(folder, "a.zip"), "rb") as fh:
        content = bytearray(fh.read())
    content[45] ^= 0xFF
    with open(os.path.join(folder, "b.zip"), "wb") as fh:
        fh.write(content)

    counters = jobs.clean_event_files(spark, src, os.path.join(scratch, "out"), dialect="safe", zipped=True)
    assert (counters["records_in"], counters["number_lines"], counters["invalid_event_type"]) == (3, 2, 1)

    ranged = os.path.join(scratch, "ranged")
    result = jobs.backfill_event_files(
        spark, src, ranged, "2024-03-09T10:00", "2024-03-09T12:00", "hour", dialect="safe", zipped=True
    )
    assert (result.written, result.missing) == ({"2024030910"}, ["2024030911"])
    assert sink.read_partitioned_lines(spark, ranged).count() == 2
