"""Importance resampling against a plain count of every run of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

from tests.llm.helpers import ODD_TEXTS, documents

from streamtally.llm import target_resampling


def runs(text: str | None, longest: int) -> list[int]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return [zlib.crc32(b" ".join(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts: list, target: list, longest: int, buckets: int) -> dict:
    s, t = (Counter(crc % buckets for text in side for crc in runs(text, longest)) for side in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows, able = {}, []
    for i, text in enumerate(texts):
        found = runs(text, longest)
        weight = sum(gain(crc % buckets) for crc in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(runs(text, 1)) >= 20:
            able.append((-rows[i][2], i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 30 // 100], 1):
        rows[i][3] = rank
    return rows


def test_ranks_and_weights(spark):
    texts = [" ".join(f"w{i * j % 31}" for j in range(5 + i)) + "." for i in range(90)] + ODD_TEXTS + ["Été-42 A\x00b, été"]
    target = ["w1 w2 w3 w4, w5!", None, "ÉTÉ 42 a b w30 w30"]
    aims = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    for longest in (1, 3):
        found = target_resampling.resampled(documents(spark, texts), aims, max_words=longest, buckets=500, percent=30).collect()
        assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected(texts, target, longest, 500)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    aims = spark.createDataFrame([], "item_id long, text string")
    assert target_resampling.resampled(documents(spark, []), aims).count() == 0
    docs = documents(spark, ["one two three " * 10])
    docs = docs.union(docs).union(docs.selectExpr("null", *[c for c in docs.columns if c != "doc_id"]))
    found = target_resampling.resampled(docs, aims, percent=100).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3] and all(r.score is not None for r in found)
