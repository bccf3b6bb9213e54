"""Phrases against a plain count of all of them."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.helpers import ODD_TEXTS, documents

from pyspark.sql import functions as F

from streamtally.llm import phrase_mining


def expected(rows: list[tuple], limit: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = set()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]:
                        covered.add(p[i:j])
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, b" ".join(p), a, f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, _, phrase, a, l, r) in enumerate(sorted(scored)[:limit], 1):
            found.append((lang, rank, phrase.decode(), a, l, r, n, -score))
    return sorted(found)


def corpus(spark):
    draw, texts = random.Random(3), []
    common = [f"c{i}" for i in range(12)]
    fixed = [" ".join(f"{name}{i}" for i in range(size)) for name, size in (("p", 2), ("q", 3), ("r", 4), ("S", 6), ("é", 5))]
    for _ in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(common) for _ in range(30)]
        texts.append("".join(part + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for part in parts))
    langs = [("en", "de", None)[i % 3] for i in range(400)]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(texts + ODD_TEXTS, langs + ["en"] * len(ODD_TEXTS)))]
    docs = documents(spark, texts + ODD_TEXTS).drop("lang")
    return docs.join(spark.createDataFrame([(i, lang) for i, _, lang in rows], "doc_id long, lang string"), "doc_id"), [(lang, text) for _, text, lang in rows]


def test_first_phrases_of_each_language(spark):
    docs, rows = corpus(spark)
    for limit in (3, 20, 5000):  # a floor that holds, floors that sink, and all phrases
        found = phrase_mining.top_phrases(docs, limit)
        assert sorted(tuple(r) for r in found.collect()) == expected(rows, limit)


def test_empty_table(spark):
    assert phrase_mining.top_phrases(documents(spark, [])).count() == 0
    assert phrase_mining.top_phrases(documents(spark, [None, ""]).withColumn("lang", F.lit(None).cast("string"))).count() == 0
