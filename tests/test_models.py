"""Classifier and k-means on small built files with known answers, plus laws on real tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.operators import kmeans as km
from streamtally.plans import classifier, clustering
from streamtally.sources.tables import NUMBERED_LINES_SCHEMA

from .helpers import write_table


@pytest.fixture()
def f6_folder(spark, scratch_dir):
    train = ["-3,0", "-2,0", "-1,0", "-0.5,1", "0.5,0", "1,1", "2,1", "3,1",
             "", "x,label", "1,2", "0.3,", "5", "n/a,1", " 2 ,\t1.0", "1,1,junk", "1e999,1"]
    score = ["-2", "", "0", "1.5", "  ", "abc", "1,2", " 3e0 ", "NaN", "-Infinity"]
    write_table(spark, scratch_dir, "train_points", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    write_table(spark, scratch_dir, "score_points", [(i + 1, v) for i, v in enumerate(score)], NUMBERED_LINES_SCHEMA)
    return scratch_dir


def test_f6_training_quarantine(spark, f6_folder):
    got = {r.line_no: r.reason for r in classifier.training_point_quarantine(spark, f6_folder).collect()}
    assert got == {9: "blank", 10: "feature", 11: "label", 12: "fields", 13: "fields", 14: "feature", 17: "feature"}
    labels = {r.line_no: (r.label, r.features) for r in classifier.labeled_points(spark, f6_folder).collect()}
    assert labels[15] == (1.0, [2.0]) and labels[16] == (1.0, [1.0])


def test_f6_weight_matches_recurrence(spark, scratch_dir):
    train = ["-3,0", "-2,0", "-1,0", "-0.5,1", "0.5,0", "1,1", "2,1", "3,1"]
    write_table(spark, scratch_dir, "train_points", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    fit = classifier.logistic_weight_fit(spark, scratch_dir).first()
    assert fit.iterations == 62 and fit.weight == pytest.approx(1.366665, abs=5e-6)
    trace = classifier.logistic_training_trace(spark, scratch_dir).orderBy("step").collect()
    assert len(trace) == 62 and trace[-1].weight == fit.weight
    xs = np.array([-3, -2, -1, -0.5, 0.5, 1, 2, 3.0])
    ys = np.array([0, 0, 0, 1, 0, 1, 1, 1.0])
    w = 0.0
    for t, row in enumerate(trace, start=1):
        w = w - (1 / math.sqrt(t)) * np.mean((1 / (1 + np.exp(-w * xs)) - ys) * xs)
        assert row.weight == pytest.approx(w, rel=1e-12)
        assert row.loss == pytest.approx(np.mean(np.log1p(np.exp(w * xs)) - ys * w * xs), rel=1e-12)


def test_optimum_is_stationary(spark, scratch_dir):
    train = ["-3,0", "-2,0", "-1,0", "-0.5,1", "0.5,0", "1,1", "2,1", "3,1", "0.2,0", "-0.1,1"]
    write_table(spark, scratch_dir, "train_points", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    best = classifier.logistic_optimum(spark, scratch_dir).first()
    xs = np.array([float(v.split(",")[0]) for v in train])
    ys = np.array([float(v.split(",")[1]) for v in train])

    def loss(w):
        return np.mean(np.log1p(np.exp(w * xs)) - ys * w * xs)

    assert loss(best.weight) <= min(loss(best.weight * (1 + 1e-4)), loss(best.weight * (1 - 1e-4)))
    assert best.loss == pytest.approx(loss(best.weight), rel=1e-12)


def test_f6_scoring(spark, f6_folder):
    rows = {r.line_no: r for r in classifier.label_with_weight(spark, f6_folder, weight=1.3667).collect()}
    assert rows[1].prediction == 0.0 and rows[3].prediction == 0.0 and rows[4].prediction == 1.0
    assert rows[8].x == 3.0 and rows[9].prediction == 0.0 and rows[10].prediction == 0.0
    assert 2 not in rows
    bad = {r.line_no for r in classifier.scoring_point_quarantine(spark, f6_folder).collect()}
    assert bad == {5, 6, 7}
    lines = {r.line_no: r.line for r in classifier.score(classifier.good_scoring(
        spark.read.parquet(f"{f6_folder}/score_points.parquet")), 1.3667).collect()}
    assert lines[1] == "[-2.0]--0.0" and lines[3] == "[0.0]--0.0" and lines[4] == "[1.5]--1.0"


@pytest.fixture()
def f7_folder(spark, scratch_dir):
    train = ["Channel,Region", "0,0", "0, 2", "2,,0", "2,2,", "10,10", "10,12", "12,10", "12,12", "channel,x", "1,2,3", ""]
    score = ["1,0", "9,9", "6,6", "Channel,Region", "", "1,2,3"]
    write_table(spark, scratch_dir, "spend_train", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    write_table(spark, scratch_dir, "spend_score", [(i + 1, v) for i, v in enumerate(score)], NUMBERED_LINES_SCHEMA)
    return scratch_dir


def test_f7_known_centres(spark, f7_folder):
    rows = clustering.training_rows(spark.read.parquet(f"{f7_folder}/spend_train.parquet"), width=2)
    centres, cost = km.fit(rows, k=2, seed=1)
    assert centres == [pytest.approx([1.0, 1.0]), pytest.approx([11.0, 11.0])]
    assert cost == pytest.approx(16.0)
    fixed = km.lloyd(rows, [[0.0, 0.0], [12.0, 12.0]])
    assert fixed[0] == [pytest.approx([1.0, 1.0]), pytest.approx([11.0, 11.0])] and fixed[1] == {0: 4, 1: 4}
    test = spark.createDataFrame([(1, [1.0, 0.0]), (2, [9.0, 9.0]), (3, [6.0, 6.0])], "line_no long, features array<double>")
    got = {r.line_no: r.cluster for r in clustering.assigned_rows(test, centres).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_f7_quarantine(spark, f7_folder):
    got = {(r.file, r.line_no): r.reason for r in clustering.spend_row_quarantine(spark, f7_folder).collect()}
    assert got == {
        ("spend_train", 2): "width", ("spend_train", 3): "width", ("spend_train", 4): "width",
        ("spend_train", 5): "width", ("spend_train", 6): "width", ("spend_train", 7): "width",
        ("spend_train", 8): "width", ("spend_train", 9): "width", ("spend_train", 10): "number",
        ("spend_train", 11): "width", ("spend_train", 12): "width",
        ("spend_score", 1): "width", ("spend_score", 2): "width", ("spend_score", 3): "width",
        ("spend_score", 4): "number", ("spend_score", 5): "width", ("spend_score", 6): "width",
    }
    fields = {r.line_no: (r.fields, r.n_fields) for r in clustering.clean_fields(spark, f7_folder).collect()}
    assert fields[5] == ([], 0) and fields[4] == (["Channel", "Region"], 2)


def test_spend_centres_are_means_of_their_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    centres = [r.center for r in clustering.kmeans_centres(spark, folder).orderBy("cluster").collect()]
    assert centres == sorted(centres)
    rows = clustering.training_rows(spark.read.parquet(f"{folder}/spend_train.parquet"))
    stats = km.cluster_stats(rows, centres)
    for i, c in enumerate(centres):
        size, sums = stats[i]
        assert size > 0
        for v, s in zip(c, sums):
            assert abs(v - s / size) <= 0.005 * max(abs(v), 1.0)
    cost = {r.cluster: (r.size, r.cost) for r in clustering.kmeans_cost(spark, folder).collect()}
    assert sum(s for s, _ in cost.values()) == rows.count()
    scored = clustering.kmeans_scored_rows(spark, folder)
    check = km.assign(scored.select("line_no", "features"), centres)
    assert check.join(scored.select("line_no", F.col("cluster").alias("c")), "line_no").where("cluster != c").count() == 0


def test_fixed_start_is_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = clustering.kmeans_fixed_start(spark, folder).orderBy("cluster").collect()
    b = clustering.kmeans_fixed_start(spark, folder).orderBy("cluster").collect()
    assert a == b and a[0].rounds <= 30 and sum(r.size for r in a) == clustering.spend_vectors(spark, folder).count()


def test_written_outputs(spark, f6_folder, scratch_dir):
    out = f"{scratch_dir}/classifier"
    classifier.write_outputs(spark, f6_folder, out)
    lines = [r.value for r in spark.read.text(f"{out}/predictions").collect()]
    assert lines == ["[-2.0]--0.0", "[0.0]--0.0", "[1.5]--1.0", "[3.0]--1.0", "[NaN]--0.0", "[-Infinity]--0.0"]
    assert spark.read.parquet(f"{out}/scoring_quarantine").count() == 3
    assert spark.read.parquet(f"{out}/model").count() == 1

    folder = f"{scratch_dir}/spend"
    train = ["Channel,Region,A,B,C,D,E,F"] + [",".join(str(v + g * 100) for v in range(8)) for g in (0, 0, 1, 1)]
    score = ["1,1,1,1,1,1,1,1", "99,99,99,99,99,99,99,99", "1,2", "abc"]
    write_table(spark, folder, "spend_train", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    write_table(spark, folder, "spend_score", [(i + 1, v) for i, v in enumerate(score)], NUMBERED_LINES_SCHEMA)
    out = f"{scratch_dir}/clusters"
    clustering.write_outputs(spark, folder, out)
    assert [r.center for r in spark.read.parquet(f"{out}/centres").orderBy("cluster").collect()] == [
        [float(v) for v in range(8)], [float(v + 100) for v in range(8)]]
    assert [r.value for r in spark.read.text(f"{out}/assignments").collect()] == [
        "The data [1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0] belongs to cluster 0",
        "The data [99.0,99.0,99.0,99.0,99.0,99.0,99.0,99.0] belongs to cluster 1"]
    assert {(r.line_no, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()} == {(3, "width"), (4, "number")}


def test_every_call_fits_anew(spark, scratch_dir, monkeypatch):
    train = ["-3,0", "-2,0", "-1,0", "-0.5,1", "0.5,0", "1,1", "2,1", "3,1"]
    write_table(spark, scratch_dir, "train_points", [(i + 1, v) for i, v in enumerate(train)], NUMBERED_LINES_SCHEMA)
    fits, descend = [], classifier.lr.gradient_descent
    monkeypatch.setattr(classifier.lr, "gradient_descent", lambda *a, **k: fits.append(1) or descend(*a, **k))
    assert classifier.fitted_weight(spark, scratch_dir) == classifier.fitted_weight(spark, scratch_dir)
    assert len(fits) == 2
