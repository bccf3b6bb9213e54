"""Number parsing, trimming, UTF-8 decoding, click validation and text formats."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from streamtally.functions.formatting import cluster_line, dropped_line, prediction_line
from streamtally.functions.numbers import parse_decimal, parse_int32, parse_number
from streamtally.functions.text import clean_fields, decode_utf8, jvm_trim


def test_number_shapes(spark):
    cases = ["1", "+4", "-0.5", "1.", ".5", "3.289e2", "1E-3", "NaN", "-Infinity", "+Infinity",
             "abc", "1,2", "1.5.2", "", " 1", "inf", "0x10", "1e999"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    rows = df.select("s", parse_decimal(F.col("s")).alias("d"), parse_number(F.col("s")).alias("n")).collect()
    got = {r.s: (r.d, r.n) for r in rows}
    assert got["3.289e2"] == (328.9, 328.9)
    assert got["1."] == (1.0, 1.0) and got[".5"] == (0.5, 0.5)
    assert got["NaN"][0] is None and math.isnan(got["NaN"][1])
    assert got["-Infinity"][1] == -math.inf and got["+Infinity"][1] == math.inf
    for bad in ["abc", "1,2", "1.5.2", "", " 1", "inf", "0x10"]:
        assert got[bad] == (None, None), bad
    assert got["1e999"][0] == math.inf  # a finite check rejects it where needed


def test_int32_bounds(spark):
    cases = ["2147483647", "-2147483648", "2147483648", "3.5", " 4", "+7", "007", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.i for r in df.select(parse_int32(F.col("s")).alias("i")).collect()]
    assert got == [2147483647, -2147483648, None, None, None, 7, 7, None]


def test_trim_and_clean_fields(spark):
    df = spark.createDataFrame([(" \t1, 2 ,,3,\x01",), ("",), (",,",), ("1,,2",)], "v string")
    rows = df.select(jvm_trim(F.col("v")).alias("t"), clean_fields(F.col("v")).alias("f")).collect()
    assert rows[0].t == "1, 2 ,,3,"
    assert [r.f for r in rows] == [["1", "2", "3"], [], [], ["1", "2"]]


def test_decode_utf8_replaces_invalid_bytes(spark):
    # made-up byte strings, deliberately invalid UTF-8, for the test
    payloads = [b"a\xffb", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"ok", None]
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in payloads], "v binary")
    got = [r.s for r in df.select(decode_utf8(F.col("v")).alias("s")).collect()]
    assert got == [p.decode("utf-8", "replace") if p is not None else None for p in payloads]


def test_printed_lines(spark):
    df = spark.createDataFrame([([1.5], 1.0, [2.0, 3.0, 12669.0, 1e7], 0, 42)], "f array<double>, p double, v array<double>, k int, t bigint")
    row = df.select(
        prediction_line(F.col("f"), F.col("p")).alias("a"),
        cluster_line(F.col("v"), F.col("k")).alias("b"),
        dropped_line(F.col("t")).alias("c"),
    ).first()
    assert row.a == "[1.5]--1.0"
    assert row.b == "The data [2.0,3.0,12669.0,1.0E7] belongs to cluster 0"
    assert row.c == "Dropped 42 word(s) totally"
