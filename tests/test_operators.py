"""Operators against brute-force answers on small built rows, including awkward ones."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from streamtally.operators.running import running_total
from streamtally.operators.sequence import with_previous
from streamtally.operators.sketches import approx_distinct, frequent_items


def test_running_total_crosses_blocks_and_null_keys(spark):
    rnd = random.Random(7)
    rows = [(k, t, rnd.randint(0, 9)) for k in ["x", "y", None] for t in rnd.sample(range(0, 200), 40)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = running_total(df, "t", "v", "total", keys=["k"], block_seconds=16).collect()
    want = {}
    for k, t, v in rows:
        want[(k, t)] = sum(v2 for k2, t2, v2 in rows if k2 == k and t2 <= t)
    assert len(got) == len(rows)
    for r in got:
        assert r.total == want[(r.k, r.t)]


def test_running_total_without_keys(spark):
    rows = [(t, t % 3) for t in range(50)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = {r.t: r.total for r in running_total(df, "t", "v", "total", block_seconds=7).collect()}
    assert len(got) == len(rows)
    assert got == {t: sum(v for t2, v in rows if t2 <= t) for t, _ in rows}


def test_with_previous_across_buckets(spark):
    rnd = random.Random(3)
    rows = []
    for part in [0, 1]:
        offsets = sorted(rnd.sample(range(0, 500), 60))
        rows += [("t", part, o, rnd.randint(0, 100)) for o in offsets]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got = with_previous(df, ["topic", "partition"], "offset", "v", "prev", bucket_width=37).collect()
    want = {}
    for part in [0, 1]:
        seq = sorted((o, v) for _, p, o, v in rows if p == part)
        for i, (o, v) in enumerate(seq):
            want[(part, o)] = seq[i - 1][1] if i else None
    assert {(r.partition, r.offset): r.prev for r in got} == want


def test_frequent_items_exact_and_complete(spark):
    rnd = random.Random(11)
    words = ["hot"] * 3000 + ["warm"] * 60 + ["edge"] * 50 + [f"w{rnd.randint(0, 4000)}" for _ in range(6890)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = {r.word: r.est for r in frequent_items(df, phi=0.005, eps=0.0005).collect()}
    counts = Counter(words)
    n = len(words)
    want = {w: c for w, c in counts.items() if c >= 0.005 * n}
    assert got == want


def test_approx_distinct_small_groups_exact(spark):
    rows = [(g, f"v{i}") for g in range(1, 120, 7) for i in range(g)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct(F.col("v")).alias("n")).collect()}
    assert all(got[g] == g for g in got if g <= 100)
