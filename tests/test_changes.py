"""The event table as dated changes, and counters by date of arrival."""

import os
import random
from datetime import date

from pyspark.sql import functions as F

from record_repair.operators.changes import event_changes, first_arrivals
from record_repair.operators.events import EVENT_TABLE_COLUMNS, repair_customers, typed_events
from record_repair.schema import EVENT_COLUMNS
from record_repair.streaming.arrivals import arrival_counters, clean_arrivals_stream, log_arrivals

SCHEMA = ", ".join(f"{c} string" for c in EVENT_COLUMNS) + ", arrived_on date"


def record(day, type_id, customer, sid, event_type="5"):
    prop = f'{{"sid":"{sid}"}}' if sid else ""
    return (type_id, customer, event_type, "2024-03-01 10:00:00", "v", prop, "k", "j", "p", "c", "9", date(2024, 3, day) if day else None)


def test_a_repair_comes_and_goes(spark):
    kept = spark.createDataFrame([
        record(1, "", "", "s1"), record(2, "1", "ann", "s1"), record(3, "1", "ann", "s1"), record(4, "2", "bob", "s1"),
        record(4, "", "", "s1"), record(None, "3", "eve", "s1"),
    ], SCHEMA)
    changes = event_changes(first_arrivals(kept)).collect()
    got = sorted(((r.changed_on.day, r.change, r.customer_type, r.customer_id) for r in changes), key=str)
    assert [g for g in got if g[0] == 1] == [(1, "added", None, None)]
    # Repaired by the first customer of its session, and no longer once there is a second.
    assert [g for g in got if g[0] == 2] == [(2, "added", 1, "ann"), (2, "added", 1, "ann"), (2, "removed", None, None)]
    assert {g[1:] for g in got if g[0] == 4} == {("added", 2, "bob"), ("added", None, None), ("removed", 1, "ann")}
    assert not [g for g in got if g[0] == 3]
    assert event_changes(first_arrivals(kept.limit(0))).count() == 0


def test_changes_add_up_to_the_table_of_each_date(spark):
    draw = random.Random(3)
    rows = [
        record(draw.randint(1, 6), draw.choice(["", "1", "+1", "2", "x"]), draw.choice(["", "UNKNOWN", "ann", "bob", "eve"]),
               draw.choice(["", "s1", "s2", "s3", "s4", "s5", "s6", "s7"]), draw.choice(["5", "+5", "6"]))
        for _ in range(260)
    ]
    kept = spark.createDataFrame(rows, SCHEMA).cache()
    changes = event_changes(first_arrivals(kept)).cache()
    assert changes.where("change = 'removed'").count() > 10
    one = F.when(F.col("change") == "added", 1).otherwise(-1).alias("n")
    for day in range(1, 7):
        as_of = F.lit(date(2024, 3, day))
        table = repair_customers(typed_events(kept.where(F.col("arrived_on") <= as_of)))
        net = changes.where(F.col("changed_on") <= as_of).select(*EVENT_TABLE_COLUMNS, one)
        net = net.unionByName(table.withColumn("n", F.lit(-1))).groupBy(*EVENT_TABLE_COLUMNS).agg(F.sum("n").alias("n"))
        assert net.where("n <> 0").count() == 0
    both_ways = changes.groupBy("changed_on", *EVENT_TABLE_COLUMNS).agg(F.count_distinct("change").alias("n"))
    assert both_ways.where("n > 1").count() == 0


def test_counters_by_date_of_arrival(spark, scratch):
    src, log, dst = (os.path.join(scratch, x) for x in ("in", "log", "out"))
    os.makedirs(src)
    # Made-up records: kept, of a bad type, and too short.
    texts = {"a": "1,c,5,t,v,p,k,j,p,c,9\n", "b": "1,,-5,t,v,p,k,j,p,c,9\nshort\n", "c": "", "d": '1,c,5,t,v,"two\nlines",k,j,p,c,9\n'}
    for name, text in texts.items():
        with open(f"{src}/{name}.csv", "w") as file:
            file.write(text)
    arrived = [(date(2024, 3, 2), "a"), (date(2024, 3, 1), "b"), (date(2024, 3, 3), "c"), (date(2024, 3, 2), "d"), (date(2024, 3, 5), "a")]
    files = spark.createDataFrame([(on, f"{src}/{name}.csv") for on, name in arrived], "arrival_date date, path string")
    for wave in ("arrival_date <= '2024-03-02'", "arrival_date > '2024-03-02'"):
        log_arrivals(files.where(wave), log)
        for _ in range(2):  # the second start finds nothing new
            clean_arrivals_stream(spark, src, log, dst, f"{scratch}/checkpoint").awaitTermination()
    rows = {r.arrival_date.day: tuple(r)[1:] for r in arrival_counters(spark, dst).collect()}
    assert rows == {1: (2, 0, 0, 1, 1, 1, 0), 2: (2, 2, 0, 0, 0, 0, 0), 5: (1, 1, 0, 0, 0, 0, 0)}
    batches = sorted(os.listdir(f"{dst}/counters"))
    assert batches == [f"batch_id={n}" for n in range(4)]
