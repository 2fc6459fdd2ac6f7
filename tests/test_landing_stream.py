"""The landing stream over a folder without any fixed layout, across a restart."""

import os
import zipfile

from record_repair import jobs

# Made-up event records: kept with a line break and a comma, and of a bad event type.
GOOD = '1,c{0},5,2024-03-01 10:00:00,v,"{{""sid"":""s{0}""}}\nmore, yes",k,j,p,c,9'
BAD = "1,c{0},-5,2024-03-01 10:00:00,v,p,k,j,p,c,9"


def _put(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)


def _zip(root, name, members):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in members.items():
            archive.writestr(member, text)


def test_file_jobs_keep_a_byte_order_mark(spark, scratch):
    src = os.path.join(scratch, "in")
    _put(src, "part_time=2024030110/a.csv", f"\ufeff{GOOD.format(1)}\n" * 2)
    records = jobs.scan_event_partitions(spark, src, "2024-03-01", "2024-03-02")
    assert [r.customer_id_type_id for r in records.orderBy("record_no").collect()] == ["\ufeff1", "\ufeff1"]
