"""Tokenising follows the JVM split rule on hand-written and generated lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.tokens import split_tokens

from .helpers import jvm_split

# made-up lines for the test, covering the awkward cases of the split rule
SPACE_LINES = [
    "a b spark", "spark  flow", " c flow ", "", "   ", "A a",
    "tab\tinside word", "cr at end\r", "cr then space \r", "no-break space", " ", "x",
    "café café", "\U0001f600 emoji", "  lead", "trail  ", None,
]


def test_f1_space_lines(spark):
    df = spark.createDataFrame([(v,) for v in SPACE_LINES], "value string")
    got = [r.t for r in df.select(split_tokens(F.col("value")).alias("t")).collect()]
    for line, tokens in zip(SPACE_LINES, got):
        if line is None:
            assert tokens is None
        else:
            assert tokens == jvm_split(line, " "), line
    # the F1 counts: "" 3, A 1, a 2, b 1, c 1, flow 2, spark 2 over the first six lines
    flat = [t for tokens in got[:6] for t in tokens]
    assert sorted(flat) == sorted(["a", "b", "spark", "spark", "", "flow", "", "c", "flow", "", "A", "a"])


def test_f2_underscore_lines(spark):
    lines = ["x_y_x", "y__z_", "x y", "___", "_lead", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.t for r in df.select(split_tokens(F.col("value"), "_").alias("t")).collect()]
    assert got == [jvm_split(v, "_") for v in lines]
    assert got[1] == ["y", "", "z"] and got[2] == ["x y"] and got[3] == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "b", "_", "\t", "\r", "é"], max_size=8), min_size=1, max_size=30))
def test_generated_lines_match_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    rows = df.select("i", split_tokens(F.col("value")).alias("s"), split_tokens(F.col("value"), "_").alias("u")).collect()
    for r in rows:
        assert r.s == jvm_split(lines[r.i], " ")
        assert r.u == jvm_split(lines[r.i], "_")
