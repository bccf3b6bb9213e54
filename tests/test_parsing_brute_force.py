"""Parsing jobs against plain Python implementations of their rules, on real and odd tables."""

from __future__ import annotations

import math
import os
import re

import pytest

from streamtally.plans import classifier, clustering

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(NaN|Infinity)")


def jvm_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] <= " ":
        i += 1
    while j > i and s[j - 1] <= " ":
        j -= 1
    return s[i:j]


def number(s: str, special: bool) -> float | None:
    if DECIMAL.fullmatch(s):
        return float(s)
    if special and SPECIAL.fullmatch(s):
        return float(s.replace("Infinity", "inf"))
    return None


def training_reason(value: str) -> str | None:
    if value == "":
        return "blank"
    fields = value.rstrip(",").split(",")
    if len(fields) < 2:
        return "fields"
    x = number(jvm_trim(fields[0]), special=False)
    if x is None or not math.isfinite(x):
        return "feature"
    y = number(jvm_trim(fields[1]), special=True)
    if y not in (0.0, 1.0):
        return "label"
    return None


def spend_fields(value: str) -> list[str]:
    return [f for f in (jvm_trim(p) for p in value.split(",")) if f != ""]


def spend_reason(value: str) -> str | None:
    fields = spend_fields(value)
    if not all(DECIMAL.fullmatch(f) for f in fields):
        return "number"
    if len(fields) != 8:
        return "width"
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(spark, folder, name):
    return [(r.line_no, r.value) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_training_lines(spark, folder):
    lines = rows(spark, folder, "train_points")
    want = {n: training_reason(v) for n, v in lines}
    got = {r.line_no: r.reason for r in classifier.training_point_quarantine(spark, folder).collect()}
    assert got == {n: r for n, r in want.items() if r is not None}
    points = {r.line_no: (r.label, r.features) for r in classifier.labeled_points(spark, folder).collect()}
    for n, v in lines:
        if want[n] is None:
            f = v.split(",")
            assert points[n] == (float(jvm_trim(f[1])), [float(jvm_trim(f[0]))])
    assert len(points) == sum(r is None for r in want.values())


def test_scoring_lines(spark, folder):
    lines = rows(spark, folder, "score_points")
    parsed = {n: number(jvm_trim(v), special=True) for n, v in lines if v != ""}
    bad = {r.line_no for r in classifier.scoring_point_quarantine(spark, folder).collect()}
    assert bad == {n for n, x in parsed.items() if x is None}
    good = {r.line_no: r.features[0] for r in classifier.scalar_vectors(spark, folder).collect()}
    want = {n: x for n, x in parsed.items() if x is not None}
    assert good.keys() == want.keys()
    for n, x in want.items():
        assert (math.isnan(x) and math.isnan(good[n])) or good[n] == x


def test_spend_lines(spark, folder):
    train = rows(spark, folder, "spend_train")
    score = rows(spark, folder, "spend_score")
    want = {("spend_train", n): spend_reason(v) for n, v in train if "Channel" not in v}
    want.update({("spend_score", n): spend_reason(v) for n, v in score})
    got = {(r.file, r.line_no): r.reason for r in clustering.spend_row_quarantine(spark, folder).collect()}
    assert got == {k: r for k, r in want.items() if r is not None}
    vectors = {r.line_no: r.features for r in clustering.spend_vectors(spark, folder).collect()}
    assert vectors == {n: [float(f) for f in spend_fields(v)] for n, v in train
                       if "Channel" not in v and spend_reason(v) is None}
    fields = {r.line_no: (r.fields, r.n_fields) for r in clustering.clean_fields(spark, folder).collect()}
    assert fields == {n: (spend_fields(v), len(spend_fields(v))) for n, v in score}
