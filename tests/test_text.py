"""Field splitting, quoting and escaping against plain Python versions."""

import csv
import io
import random

from pyspark.sql import functions as F

from record_repair.functions import text

ODD_RECORDS = [
    "",
    "a",
    "a,b,c",
    ",,",
    '"a,b",c',
    '"he said ""hi""",x',
    '"multi\nline",2',
    '"crlf\r\ninside",3',
    'a"b,c',
    '"unclosed,field',
    '"",""',
    "\ufeffhead,er",
    "1,UNKNOWN,7,2024-03-01 00:00:00,v1,\"{\"\"sid\"\":\"\"s1\"\"}\",k,j,p,c,\"9,5\"",
]


def _python_fields(record):
    # Comma splits a field when an even number of quotes precede it; a field
    # that starts and ends with a quote loses them and undoubles inner ones.
    fields, cur, quotes = [], [], 0
    for ch in record:
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(cur))
            cur = []
            continue
        if ch == '"':
            quotes += 1
        cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def test_split_matches_python(spark):
    df = spark.createDataFrame([(r,) for r in ODD_RECORDS], "raw string")
    got = df.select("raw", text.split_csv_fields("raw").alias("f0")).select(
        "raw", text.unquote_fields("f0").alias("fields")
    ).collect()
    for row in got:
        assert row["fields"] == _python_fields(row["raw"]), row["raw"]


def test_split_matches_csv_module_on_valid_csv(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', '\n', ' ', 'é', '\\', 'n']
    rows = []
    for _ in range(300):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 5))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    got = df.select("raw", text.split_csv_fields("raw").alias("f0"))
    got = {r["raw"]: r["fields"] for r in got.select("raw", text.unquote_fields("f0").alias("fields")).collect()}
    for raw, fields in rows:
        expected = next(csv.reader([raw])) if raw else [""]
        assert got[raw] == expected, raw


def test_escape_round_trip(spark):
    rng = random.Random(3)
    alphabet = ["a", "\\", "n", "r", "\n", "\r", "\\n", "\\\\"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(500)]
    values += ["", "\\", "\\n", "\\\\n", "\n", "\r\n", "ends\\"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    esc = df.select("v", text.escape_line_breaks(F.col("v")).alias("e"))
    back = esc.select("v", "e", text.unescape_line_breaks(F.col("e")).alias("u")).collect()
    for r in back:
        assert "\n" not in r["e"] and "\r" not in r["e"]
        assert r["u"] == r["v"], repr(r["v"])


def test_newline_tokens_and_quotes(spark):
    df = spark.createDataFrame([("a\\nb",), ("x\ny",), ("",), ('say "hi"',)], "v string")
    got = df.select(
        text.escape_newline_tokens(F.col("v")).alias("t"),
        text.quote_if_non_empty(F.col("v")).alias("q"),
    ).collect()
    assert [r["t"] for r in got] == ["a\\\\nb", "x\ny", "", 'say "hi"']
    assert [r["q"] for r in got] == ['"a\\nb"', '"x\ny"', "", '"say "hi""']


def test_session_id(spark):
    df = spark.createDataFrame([('{"sid":"abc","x":1}',), ('{"sid":""}',), ("none",)], "p string")
    got = [r[0] for r in df.select(text.session_id(F.col("p"))).collect()]
    assert got == ["abc", None, None]
