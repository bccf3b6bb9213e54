"""MinHash components against a plain comparison of all pairs."""

import re

import numpy as np
from tests.llm.helpers import ODD_TEXTS, documents
from tests.llm.test_near_duplicates import edited_texts

from streamtally.llm import minhash
from streamtally.llm.shingles import mixed


def shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_similar_texts(spark):
    texts = edited_texts() + ODD_TEXTS
    sets = [shingles(text, 5) for text in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert rows == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_estimate_is_close_to_the_similarity(spark):
    rows, truth = [], []
    for i, shared in enumerate((0, 50, 100, 150, 190)):
        values = mixed(np.arange(1000 * i + 1, 1000 * i + 401 - shared))
        pair = minhash.packed(minhash.minima([values[:200], values[200 - shared :]]))
        rows.append((i, *map(int, pair.ravel())))
        truth.append(shared / (400 - shared))
    names = [f"{side}.{p}" for side in "xy" for p in minhash.PLANES]
    df = spark.createDataFrame(rows, ["i", *[n.replace(".", "_") for n in names]])
    sides = {side: [f"{side}_{p} as {p}" for p in minhash.PLANES] for side in "xy"}
    df = df.selectExpr("i", *[f"named_struct({', '.join(f'{chr(39)}{p}{chr(39)}, {side}_{p}' for p in minhash.PLANES)}) as {side}" for side in sides])
    found = [r[0] for r in df.orderBy("i").select(minhash.estimate("x", "y")).collect()]
    assert np.allclose(found, truth, atol=0.2)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0
    docs = documents(spark, ["same words in both of these", "same words in both of these"])
    docs = docs.union(docs).union(docs.selectExpr("null", *[c for c in docs.columns if c != "doc_id"]))
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == 6 and {r.component_id for r in found} == {0}
    assert sum(r.kept for r in found) == 2
