"""Key ranges as Spark expressions against the plain Python stepping."""


from record_repair.functions.timekeys import key_list
from record_repair.plans.partitions import request_keys, dispatch

CASES = [
    (1, "2024-03-01", "2024-03-04", None),
    (2, "2024-03-01T22:00", "2024-03-02T02:00", "hour"),
    (3, "2024-03-01T22:30", "2024-03-02T01:00", "hour"),       # unaligned start
    (4, "2024-03-02", "2024-03-01", "day"),                   # reversed
    (5, "2024-03-01T00:00+02:00", "2024-03-01T03:00Z", "hour"),  # offsets
    (6, "2024-03-01", "2024-03-01", "Hour"),                  # empty, day grain
    (7, "2024-02-30", "2024-03-02", "day"),                   # invalid date
    (8, "2024-03-01 10:00", "2024-03-02", "day"),             # space separator
    (9, None, None, "hour"),                                  # simple mode
]


def test_keys_match_python(spark):
    df = spark.createDataFrame(
        [(i, s, e, g, "0", "snappy") for i, s, e, g in CASES],
        "request_id long, start_arg string, end_arg string, grain_arg string, zipped_arg string, codec_arg string",
    )
    got = {}
    for r in request_keys(df).orderBy("request_id", "seq").collect():
        got.setdefault(r.request_id, []).append(r.part_time)
    for i, s, e, g in CASES:
        if i in (7, 8, 9):
            assert i not in got
            continue
        assert got.get(i, []) == key_list(s, e, "hour" if g == "hour" else "day"), i
    modes = {r.request_id: r.mode for r in dispatch(df).collect()}
    assert modes[7] == modes[8] == "invalid" and modes[9] == "simple" and modes[6] == "day"
    assert got[5] == ["2024030100", "2024030101", "2024030102", "2024030103", "2024030104"]
