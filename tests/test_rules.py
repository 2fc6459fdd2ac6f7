"""The ordered event rules and the six counters."""

from pyspark.sql import functions as F

from record_repair.functions.ids import valid_id
from record_repair.operators import quality, rewrite
from record_repair.operators.rules import classify_events
from record_repair.schema import EVENT_COLUMNS


def test_valid_id(spark):
    cases = {
        "0": True, "7": True, "+7": True, "-0": True, "-1": False, "": False, " 7": False,
        "7\n": False, "7 ": False, "2147483647": True, "2147483648": False, "007": True,
        "٣": False, "UNKNOWN": False, "1.0": False, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["ok"] for r in df.select("c", valid_id(F.col("c")).alias("ok")).collect()}
    assert got == cases


def _event(**kw):
    base = dict(zip(EVENT_COLUMNS, ["1", "c1", "5", "2024-03-01 10:00:00", "v", "p", "k", "j", "pr", "c", "9"]))
    base.update(kw)
    return base


def test_classify_order_and_counters(spark):
    rows = [
        (11, _event()),                                                  # kept
        (10, _event()),                                                  # wrong width
        (11, _event(event_type_id="-1", customer_id="UNKNOWN")),         # type dropped, 1 issue
        (11, _event(event_type_id="x", event_ts="")),                    # type wins over ts
        (11, _event(event_ts="")),                                       # ts empty
        (11, _event(event_ts="1970-01-01")),                             # epoch
        (11, _event(event_ts="1969-12-31")),                             # kept
        (11, _event(customer_id_type_id="", customer_id="")),            # kept, 2 issues
        (11, _event(customer_id="unknown")),                             # kept, sentinel is case-sensitive
        (11, _event(event_property="")),                                 # kept, empty props
    ]
    data = [(n, *[e[c] for c in EVENT_COLUMNS]) for n, e in rows]
    schema = "n_fields int, " + ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    c = classify_events(spark.createDataFrame(data, schema))
    got = [(r["reject_reason"], r["customer_issues"]) for r in c.collect()]
    assert got == [
        (None, 0), ("INVALID_COLUMN_COUNT", 0), ("INVALID_EVENT_TYPE", 1), ("INVALID_EVENT_TYPE", 0),
        ("INVALID_TS", 0), ("INVALID_TS", 0), (None, 0), (None, 2), (None, 0), (None, 0),
    ]
    q = quality.quality_counters(c).collect()[0].asDict()
    assert q == {
        "records_in": 10, "number_lines": 5, "records_with_empty_props": 1, "invalid_column_count": 1,
        "invalid_customer_id": 3, "invalid_event_type": 2, "invalid_ts": 2,
    }
    assert q["records_in"] == q["number_lines"] + q["invalid_column_count"] + q["invalid_event_type"] + q["invalid_ts"]


def test_compat_and_safe_lines(spark):
    e = _event(event_property='a\\nb "q"\nz', value="1,5", source_key="drop", job_id='x,"y"')
    df = spark.createDataFrame([tuple(e[c] for c in EVENT_COLUMNS)], ", ".join(f"{c} string" for c in EVENT_COLUMNS))
    compat = rewrite.to_delimited_lines(df, "compat").collect()[0]["line"]
    assert compat == '1,c1,5,2024-03-01 10:00:00,v,"a\\\\nb "q"\nz",,x,"y",pr,c,"1,5"'
    safe = rewrite.to_delimited_lines(df, "safe").collect()[0]["line"]
    assert "\n" not in safe
    assert safe == '1,c1,5,2024-03-01 10:00:00,v,"a\\\\nb ""q""\\nz",,"x,""y""",pr,c,"1,5"'
