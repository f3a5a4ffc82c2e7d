"""Column functions: request times, blank tests and splitting rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlens.functions.dates import request_hour, request_time, request_time_dashed
from adlens.functions.numbers import parse_int
from adlens.functions.text import not_blank, split_dropping_trailing


def test_request_time_layouts(spark):
    texts = [
        "2026-11-03 10:15:59", "2026/11/03 10:15:59", "2026-11/03 10:15:59", "2026-02-30 10:00:00",
        "2026-11-03 24:00:00", "2026-11-03 10:61:00", "", "２０２６-11-03 10:15:59", " 2026-11-03 10:15:59",
        "2026-11-03T10:15:59", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "requestdate string")
    got = df.select(
        request_time().alias("ts"), request_time_dashed().alias("dashed"), request_hour().alias("hour")
    ).collect()
    ts = dt.datetime(2026, 11, 3, 10, 15, 59)
    hour = dt.datetime(2026, 11, 3, 10)
    assert [r["ts"] for r in got] == [ts, ts] + [None] * 9
    assert [r["dashed"] for r in got] == [ts] + [None] * 10
    assert [r["hour"] for r in got] == [hour, hour] + [None] * 9
    assert dict(df.select(request_time().alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_not_blank(spark):
    values = ["a", " a ", "", " ", "\t", "　", " ", None, " x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(not_blank("v")).collect()] == [True, True, False, False, False, False, False, False, True]


def test_split_dropping_trailing(spark):
    values = ["a;b;", "a;;b", ";a", ";", "", "a;b;;", "[]"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_dropping_trailing(F.col("v"), ";")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], [], [], ["a", "b"], ["[]"]]


def test_a_final_line_break_is_part_of_the_text(spark):
    df = spark.createDataFrame([("3\r", "2026-11-02 10:00:00\n", "a;b;\n")], "i string, t string, s string")
    r = df.select(
        parse_int(F.col("i")).alias("i"), request_time("t").alias("t"), split_dropping_trailing("s", ";").alias("s")
    ).first()
    assert (r["i"], r["t"], r["s"]) == (None, None, ["a", "b", "\n"])
