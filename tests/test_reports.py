"""Reports on small invented rows with known answers."""

import glob
import io
import zipfile

from record_repair.functions.ids import readable_timestamp
from record_repair.operators.components import connected_components
from record_repair.plans import customers
from record_repair.plans.models import reject_rate_anomalies
from record_repair.plans.session import checkpoint_root
from pyspark.sql import functions as F


def test_one_bad_hour_is_flagged(spark):
    rows = []
    for day in range(1, 11):
        for i in range(200):
            bad = i % 20 == 0 or (day == 7 and i % 2 == 0)
            rows.append(("web", f"202403{day:02d}05", "invalid_ts" if bad else None))
    rows.append(("pos", "2024030105", "invalid_ts"))  # no other hour to compare with
    found = reject_rate_anomalies(
        spark.createDataFrame(rows, "feed string, part_time string, reject_reason string")
    ).collect()
    assert len(found) == 11
    assert [(r.feed, r.part_time) for r in found if r.anomalous] == [("web", "2024030705")]


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(150)] + [(500, 501), (900, 900), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(151)}, 500: 500, 501: 500, 900: 900}
    assert len(found) == 154


def test_few_links_leave_few_files(spark):
    # A session whose shuffles have many partitions, as a large job's do.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/rdd-*/part-*"))
    found = connected_components(session.range(40).selectExpr("id AS a", "id + 1 AS b"))
    assert found.where("component = 0").count() == 41
    assert len(set(glob.glob(f"{root}/rdd-*/part-*")) - before) < 64


def test_customers_are_chained_by_sessions(spark):
    seen = [(f"c{i:03d}", f"s{j}") for i in range(150) for j in (i, i + 1)] + [("z", "other")]
    found = customers.connected_components(spark.createDataFrame(seen, "node string, via string")).collect()
    assert {r.node: r.component for r in found} == {**{f"c{i:03d}": "c000" for i in range(150)}, "z": "z"}


def _archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_times_skipped_by_summer_time_stay(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-02-30 01:00:00",)], "t string")
        found = [r[0] for r in rows.select(readable_timestamp(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2024-03-10 02:30:00", None]
