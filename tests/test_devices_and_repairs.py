"""Device profiles, click credits, repaired file counts, validation and outliers against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamtally.operators import records as rec
from streamtally.plans import classifier, clustering, message_log
from streamtally.sources.tables import topic_records


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def text(raw) -> str:
    return bytes(raw).decode("utf-8", "replace")


def good_clicks(spark, folder):
    rows = rec.good_clicks(topic_records(spark, folder)).where("key is not null")
    return rows.select("partition", "offset", "key", F.unix_micros("timestamp").alias("at"), "os_type", "click_count").collect()


def test_device_profiles(spark, folder):
    retries = {tuple(r)[:3] for r in message_log.producer_retries(spark, folder).collect()}
    log = topic_records(spark, folder).withColumn("at", F.unix_micros("timestamp")).collect()
    records = {(r.topic, r.partition, r.offset): r for r in log if r.key is not None}
    times, messages, clicks, systems = defaultdict(list), Counter(), defaultdict(list), defaultdict(Counter)
    for place, r in records.items():
        if place not in retries:
            times[text(r.key)].append(r.at)
            messages[text(r.key)] += r.topic == rec.CHAT_TOPIC and r.value is not None
    for r in good_clicks(spark, folder):
        if (rec.CLICK_TOPIC, r.partition, r.offset) not in retries:
            clicks[text(r.key)].append(r.click_count)
            systems[text(r.key)].update([r.os_type] if r.os_type is not None else [])
    want = set()
    for device, at in times.items():
        main = min(systems[device], key=lambda os_type: (-systems[device][os_type], os_type.encode()), default=None)
        want.add((device, min(at), max(at), len(clicks[device]), sum(clicks[device]), main, messages[device]))
    found = message_log.device_profiles(spark, folder)
    found = found.withColumn("first_seen", F.unix_micros("first_seen")).withColumn("last_seen", F.unix_micros("last_seen")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("within,part", [(1800, 60), (90, 600), (7200, 7)])
def test_click_attribution(spark, folder, within, part):
    log = topic_records(spark, folder).where("key is not null and value is not null").where(F.col("topic") == rec.CHAT_TOPIC)
    chats = {(r.partition, r.offset): r for r in log.withColumn("at", F.unix_micros("timestamp")).collect()}
    by_device, want = defaultdict(list), {}
    for place, r in chats.items():
        by_device[text(r.key)].append((r.at, place))
        want.setdefault(text(r.value), [0, 0, 0])[0] += 1
    for click in good_clicks(spark, folder):
        last = max((chat for chat in by_device[text(click.key)] if chat[0] <= click.at), default=None)
        if last and click.at - last[0] <= within * 1_000_000:
            credit = want[text(chats[last[1]].value)]
            credit[1] += 1
            credit[2] += click.click_count
    found = message_log.click_attribution(spark, folder, within, part).collect()
    assert len(found) == len(want) and {r.message: [r.sent, r.click_records, r.clicks] for r in found} == want


def test_cross_validation(spark):
    points = [(i - 40, (i * 37 % 41 - 20) / 7, float((i * 37 % 41 - 20) + i % 17 > 6)) for i in range(120)]
    for row in classifier.cross_validation(spark.createDataFrame(points, "line_no long, x double, y double")).collect():
        others = [(x, y) for n, x, y in points if n % 5 != row.fold]
        slope = sum((1 / (1 + math.exp(-row.weight * x)) - y) * x for x, y in others) / len(others)
        own = [(x, y) for n, x, y in points if n % 5 == row.fold]
        loss = sum(math.log1p(math.exp(row.weight * x)) - y * row.weight * x for x, y in own) / len(own)
        assert abs(slope) < 1e-8 and row.lines == len(own)
        assert row.correct == sum((row.weight * x > 0) == (y == 1) for x, y in own)
        assert row.log_loss == pytest.approx(loss, abs=1e-12)


@pytest.mark.parametrize("points", [[(0, 1.0, 1.0), (1, 2.0, 1.0), (2, -1.0, 0.0)], [(0, 0.0, 1.0), (1, 0.0, 0.0)], [(5, 1.0, 1.0), (10, 1.0, 0.0)]])
def test_cross_validation_without_a_best_weight(spark, points):
    rows = classifier.cross_validation(spark.createDataFrame(points, "line_no long, x double, y double")).collect()
    assert sum(r.lines for r in rows) == len(points)
    assert {(r.weight, r.correct, r.log_loss) for r in rows} == {(None, None, None)}


def test_outliers(spark):
    near = [(i, [float(i % 5), float(i % 3)]) for i in range(100)]
    ring = [(i, [1000.0 + 0.1 * (i % 2), 1000.0 + 0.1 * (1 - i % 2)]) for i in range(200, 240)]
    rows = spark.createDataFrame([*near, (100, [60.0, 0.0]), (101, [60.0, 0.0]), *ring], "line_no long, features array<double>")
    found = clustering.outliers(rows, [[2.0, 1.0], [1000.0, 1000.0]]).collect()
    distances = [math.dist(x, [2.0, 1.0]) for _, x in [*near, (0, [60.0, 0.0]), (0, [60.0, 0.0])]]
    mean = sum(distances) / len(distances)
    limit = mean + 3 * math.sqrt(sum((d - mean) ** 2 for d in distances) / len(distances))
    assert {(r.line_no, r.cluster) for r in found} == {(100, 0), (101, 0)}
    assert found[0].limit == pytest.approx(limit) and found[0].distance == pytest.approx(distances[-1])
