"""Click sessions, producer retries and classifier quality against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamtally.operators import records as rec
from streamtally.plans import classifier, message_log
from streamtally.sources.tables import topic_records


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_click_sessions(spark, folder):
    good = rec.good_clicks(topic_records(spark, folder)).where("key is not null")
    micros = good.select("key", F.unix_micros("timestamp").alias("at"), "click_count").collect()
    by_device = defaultdict(list)
    for r in micros:
        by_device[bytes(r.key).decode("utf-8", "replace")].append((r.at, r.click_count))
    for gap in (60, 1800):
        want = set()
        for device, clicks in by_device.items():
            session = []
            for click in sorted(clicks):
                if session and click[0] - session[-1][0] > gap * 1_000_000:
                    want.add((device, session[0][0], session[-1][0], len(session), sum(c for _, c in session)))
                    session = []
                session.append(click)
            want.add((device, session[0][0], session[-1][0], len(session), sum(c for _, c in session)))
        found = message_log.device_click_sessions(spark, folder, gap)
        found = found.select("device", F.unix_micros("session_start"), F.unix_micros("session_end"), "records", "clicks").collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_producer_retries(spark, folder, scratch_dir):
    log = topic_records(spark, folder)
    # Made-up retries: null and invalid keys and payloads, and a key and payload that swap places.
    at = log.agg(F.min("timestamp")).first()[0]
    payloads = [(None, None), (None, b"a"), (b"a", None), (b"\xff", b"\xfe "), (b"\xfe", b"\xfe ")]
    rows = [(k, v, "app.clicks", 0, 10**12 + 10 * i + j, at, 0) for j in (3, 1, 2) for i, (k, v) in enumerate(payloads)]
    log.unionByName(spark.createDataFrame(rows, log.schema)).write.parquet(f"{scratch_dir}/topic_records.parquet")
    groups = defaultdict(set)
    for r in topic_records(spark, scratch_dir).collect():
        value, key = (None if x is None else bytes(x) for x in (r.value, r.key))
        groups[r.topic, r.partition, key, value, r.timestamp].add(r.offset)
    want = {(t, p, o, min(offsets)) for (t, p, *_), offsets in groups.items() for o in offsets if o > min(offsets)}
    found = message_log.producer_retries(spark, scratch_dir).collect()
    assert len(found) == len(want) >= 10 and {tuple(r) for r in found} == want


@pytest.mark.parametrize("weight", [1.5, -2e-300, 0.0])
def test_classifier_quality(spark, weight):
    points = [(float(i % 7 - 3), float(i * i % 5 < 2)) for i in range(200)] + [(0.0, 1.0)] * 5 + [(1e308, 0.0), (5e-324, 1.0)]
    sign = (weight > 0) - (weight < 0)
    ones, zeros = ([sign * x for x, y in points if y == label] for label in (1, 0))
    area = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    row = classifier.quality(spark.createDataFrame(points, "x double, y double"), weight).first()
    above = sum(x > 0 for x in ones), sum(x > 0 for x in zeros)
    assert tuple(row)[:4] == (above[0], above[1], len(zeros) - above[1], len(ones) - above[0])
    assert row.auc == pytest.approx(area, abs=1e-12)


def test_classifier_quality_without_zeros(spark):
    assert tuple(classifier.quality(spark.createDataFrame([(1.0, 1.0)], "x double, y double"), 1.0).first()) == (1, 0, 0, 0, None)
