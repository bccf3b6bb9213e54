"""Totals joined to rows, and the jobs that compare words by them, against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pytest
from tests.helpers import jvm_split, write_table

from streamtally.operators import totals
from streamtally.plans import socket_feed
from streamtally.sources.tables import SOCKET_LINES_SCHEMA


@pytest.mark.parametrize("frequent", [1, 4, 1000])
def test_join_totals(spark, monkeypatch, frequent):
    monkeypatch.setattr(totals, "FREQUENT", frequent)
    pairs = [("hot", f"w{i}") for i in range(30)] + [(f"w{i}", "hot") for i in range(9)] + [("hot", "hot")] * 2 + [(None, "hot"), ("w1", None)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    sums = [Counter(pair[i] for pair in pairs) for i in (0, 1)]
    tables = [rows.groupBy(key).count().withColumnRenamed("count", f"n_{key}") for key in ("a", "b")]
    got = totals.join_totals(rows, tables, len(pairs)).select("a", "b", "n_a", "n_b").collect()
    assert Counter(map(tuple, got)) == Counter((a, b, sums[0][a], sums[1][b]) for a, b in pairs if a and b)
    assert totals.join_totals(rows.limit(0), [table.limit(0) for table in tables], 0).count() == 0


def test_rows_with_frequent_keys_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS k", "id")
    joined = totals.join_totals(rows, [rows.groupBy("k").count()], 1000)
    joined.collect()
    frequent = joined._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "rightHint=(strategy=broadcast)" in frequent


@pytest.mark.parametrize("frequent", [1, 12, 100_000])
def test_word_collocations_of_odd_lines(spark, scratch_dir, monkeypatch, frequent):
    monkeypatch.setattr(totals, "FREQUENT", frequent)
    values = ["new york"] * 9 + [f"the w{i} of the w{i + 1}" for i in range(40)] + [" a  b ", "", "   ", None, "alone", "new york x new"]
    write_table(spark, scratch_dir, "socket_lines", [(i, None, None, None, v) for i, v in enumerate(values)], SOCKET_LINES_SCHEMA)
    counts = Counter(pair for v in values if v is not None for pair in pairwise(jvm_split(v, " ")))
    n, rows, cols = counts.total(), Counter(), Counter()
    for (first, second), cnt in counts.items():
        rows[first] += cnt
        cols[second] += cnt
    want = {}
    for (first, second), cnt in counts.items():
        r, c = rows[first], cols[second]
        cells = [(cnt, r * c), (r - cnt, r * (n - c)), (c - cnt, (n - r) * c), (n - r - c + cnt, (n - r) * (n - c))]
        score = 2 * sum(seen * math.log(seen * n / product) for seen, product in cells if seen)
        if cnt * n > r * c and score >= 5:
            want[first, second] = (cnt, pytest.approx(score))
    got = socket_feed.word_collocations(spark, scratch_dir, min_score=5).collect()
    assert {(r.first, r.second): (r.cnt, r.score) for r in got} == want and len(got) == len(want) > 2


def test_word_collocations_shuffle_no_pairs_of_frequent_words(spark, sf0001):
    plan = socket_feed.word_collocations(spark, sf0001)._jdf.queryExecution().optimizedPlan()
    assert plan.children().head().toString().count("rightHint=(strategy=broadcast)") == 2
