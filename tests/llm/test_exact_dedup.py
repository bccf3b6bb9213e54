"""Exact de-duplication against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

from tests.llm.helpers import ODD_TEXTS, SCHEMA, documents

from streamtally.llm import exact_dedup


def test_groups_of_equal_texts(spark):
    texts = ODD_TEXTS + ["copy"] * 300 + [f"text {i}" for i in range(500)] + ["copy ", "Copy", "text 7"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in exact_dedup.duplicate_report(docs).collect()}
    for i, text in enumerate(texts):
        ids = groups[text or ""]
        sha = hashlib.sha256((text or "").encode()).hexdigest()
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == (max(ids), len(ids), max(ids) == i, sha)
    stay = exact_dedup.drop_duplicates(docs)
    assert stay.schema.names == docs.schema.names
    assert {r.doc_id for r in stay.collect()} == {max(ids) for ids in groups.values()}


def test_repeated_rows_null_ids_and_no_rows(spark):
    row = (1, "a", None, None, None, None, None, None)
    docs = spark.createDataFrame([row, row, (None, *row[1:]), (None, "b", *row[2:])], SCHEMA)
    report = exact_dedup.duplicate_report(docs).collect()
    assert sorted((r.text_sha256[:2], r.group_size) for r in report if r.kept) == [("3e", 1), ("ca", 3)]
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_duplicates(docs).collect()) == [(0, "b"), (1, "a")]
    assert exact_dedup.duplicate_report(documents(spark, [])).count() == 0
