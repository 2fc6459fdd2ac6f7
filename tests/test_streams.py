"""The file stream against the batch job, across a stop and restart."""

import os

from pyspark.sql import functions as F
from record_repair.functions.reuse import built_once
from record_repair.operators import quality
from record_repair.sinks.tables import read_quarantine, write_quarantine

# Made-up event records; the third file re-sends the first one's content.
REC = '{i},c{i},5,2024-03-0{d} 10:00:00,v,"{{""sid"":""s{i}""}}\nx",k,j,p,c,9'
BAD = '{i},c{i},-5,2024-03-0{d} 10:00:00,v,p,k,j,p,c,9'


def _land(root, key, fid, records):
    d = os.path.join(root, f"part_time={key}", f"file_id={fid}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "part-0.csv"), "w", newline="") as fh:
        fh.write("".join(r + "\n" for r in records))


def test_columns_are_built_once_for_all_micro_batches(spark):
    built = []

    @built_once
    def column(name):
        built.append(name)
        return F.col(name)

    assert column("a") is column("a")
    assert column("b") is not column("a")
    assert built == ["a", "b"]
    assert quality.counter_exprs() is quality.counter_exprs()


def test_quarantine_of_a_micro_batch_takes_one_job(spark, scratch):
    rows = [(1, i, "20240301", 3, f"a,b,{i}", reason) for i, reason in enumerate(["INVALID_TS", "INVALID_EVENT_TYPE"] * 3)]
    schema = "file_id long, record_no long, part_time string, n_fields int, raw string, reject_reason string"
    rejects = spark.createDataFrame(rows, schema)
    group = f"quarantine of {scratch}"
    spark.sparkContext.setJobGroup(group, "write rejects")
    write_quarantine(rejects, f"{scratch}/quarantine", rebalance=False)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    got = read_quarantine(spark, f"{scratch}/quarantine").select("file_id", "record_no", "part_time", "n_fields", "raw", "reject_reason")
    assert sorted(map(tuple, got.collect())) == sorted(rows)
