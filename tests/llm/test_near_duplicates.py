"""Near-duplicate components and repeated passages against plain comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
from tests.llm.helpers import ODD_TEXTS, documents

from streamtally.llm import jaccard_join, repeated_passages
from streamtally.llm.bit_filter import BitFilter


def edited_texts() -> list[str]:
    """Made-up texts in groups of near copies, with chains, a shared line and short texts."""
    draw, texts = random.Random(5), []
    for size in (8, 20, 60, 150):
        for _ in range(6):
            words = [f"w{draw.randrange(5000)}" for _ in range(size)]
            for _ in range(7):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(draw.randrange(3)):
                    words[draw.randrange(size)] = f"v{draw.randrange(5000)}"
    shared = " ".join(f"line{i}" for i in range(12))
    return texts + [f"{shared} {draw.random()} {draw.random()} end" for _ in range(40)] + ["A b C", "a B c", "a b"]


def test_components_of_similar_texts(spark):
    texts = edited_texts() + ODD_TEXTS
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = documents(spark, texts)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, 4, 85).collect()}
    assert rows == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [text, f"{text} x", "other words that stand alone here", None, ""])
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.schema.names == docs.schema.names
    assert {r.doc_id for r in kept.collect()} == {0, 2, 3, 4}
    assert jaccard_join.near_duplicates(documents(spark, []), 4, 85).count() == 0


def test_passages_of_earlier_documents_go(spark):
    draw = random.Random(6)
    blocks = ["".join(draw.choice("abcdefgé \n") for _ in range(n)) for n in (30, 49, 50, 51, 70, 200)]
    texts = ["".join(draw.choice(blocks) for _ in range(draw.randrange(6))) for _ in range(60)] + ODD_TEXTS + ["ab" * 80, "ab" * 90]
    seen, rows = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= set(strings)
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        rows[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = repeated_passages.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == rows
    assert repeated_passages.without_repeats(documents(spark, [])).count() == 0


def test_many_short_texts_that_differ(spark):
    texts = [f"Chapter {i} of {i * 7}" for i in range(20_000)] + ["chapter 5 of 35"]
    rows = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(documents(spark, texts), 4, 85).collect()}
    assert rows == {**{i: i for i in range(20_000)}, 20_000: 5}


def test_signatures_of_the_same_nodes_are_one_group(spark):
    groups = {1: [10, 11], 2: [10, 11], 3: [10, 11, 12], 4: [12], 5: [11, 12], 6: [10, 11]}
    members = spark.createDataFrame([(n, s) for s, nodes in groups.items() for n in nodes], "node long, signature long")
    found = {tuple(r) for r in jaccard_join.distinct_groups(members).select("signature", "node", "weight").collect()}
    assert found == {(1, 10, 3), (1, 11, 3), (3, 10, 1), (3, 11, 1), (3, 12, 1), (5, 11, 1), (5, 12, 1)}


def test_segments_are_named_by_their_bytes():
    draw = random.Random(8)
    shared = bytes(draw.randrange(97, 101) for _ in range(400))
    texts = [b"x" * 170 + shared, shared + b"y" * 60, shared[:200] + b"z" + shared[200:], b"short", b""]
    names = {}
    for text in texts:
        starts, sizes, picks, strings = repeated_passages.segments(text, 50)
        assert sizes.sum() == max(0, len(text) - 49) and (sizes <= 50).all()
        assert set(picks) == set(repeated_passages.first_picks(text, 50))
        for start, size, name in zip(starts, sizes, strings):
            names.setdefault(text[start : start + size + 49], set()).add(int(name))
    assert all(len(found) == 1 for found in names.values())
    assert len(set.union(*names.values())) == len(names)


def test_bit_filter_misses_no_value_and_few_others_pass(spark):
    held = BitFilter.of(spark.range(0, 60_000, 3), "id").possible(spark.range(60_000), "id")
    found = np.array([r.id for r in held.collect()])
    assert (found % 3 == 0).sum() == 20_000 and len(found) < 22_000
