"""Relations that must hold between jobs, checked on the small and the odd tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtally.plans import message_log, socket_feed
from streamtally.operators import records as rec
from streamtally.sources.tables import topic_records
from .helpers import jvm_split


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_kept_plus_dropped_is_all_tokens(spark, folder):
    kept = socket_feed.blocklist_kept_counts(spark, folder).groupBy("batch_end").agg(F.sum("cnt").alias("kept"))
    dropped = socket_feed.blocklist_dropped_totals(spark, folder)
    stats = socket_feed.batch_token_stats(spark, folder, seconds=10)
    joined = stats.join(dropped, "batch_end").join(kept, "batch_end", "left").collect()
    assert joined and len(joined) == stats.count()
    for r in joined:
        assert (r.kept or 0) + r.dropped == r.tokens
    total = socket_feed.blocked_word_total(spark, folder).first()
    assert total.dropped == max(r.dropped_total for r in joined)
    by_word = socket_feed.dropped_by_word(spark, folder).groupBy("batch_end").agg(F.sum("dropped").alias("d"))
    per_batch = {r.batch_end: r.dropped for r in dropped.collect()}
    for r in by_word.collect():
        assert per_batch[r.batch_end] == r.d


def test_sliding_rows_group_to_sliding_counts(spark, folder):
    rows = socket_feed.sliding_word_rows(spark, folder).groupBy("window_end", "word").agg(F.count("*").alias("cnt"))
    counts = socket_feed.sliding_word_counts(spark, folder).select("window_end", "word", "cnt")
    assert rows.exceptAll(counts).count() == 0 and counts.exceptAll(rows).count() == 0


def test_batch_preview_is_first_words(spark, folder):
    preview = socket_feed.batch_preview(spark, folder).collect()
    counts = socket_feed.socket_word_counts(spark, folder).collect()
    by_batch = {}
    for r in counts:
        by_batch.setdefault(r.batch_end, []).append((r.word.encode("utf-8"), r.word, r.cnt))
    want = set()
    for b, items in by_batch.items():
        for rank, (_, w, c) in enumerate(sorted(items)[:10], start=1):
            want.add((b, rank, w, c))
    assert {(r.batch_end, r.rank, r.word, r.cnt) for r in preview} == want


def test_heavy_words_against_brute_force(spark, folder):
    lines = [r.value for r in spark.read.parquet(f"{folder}/socket_lines.parquet").select("value").collect()]
    counts = Counter(t for v in lines if v is not None for t in jvm_split(v, " "))
    n = sum(counts.values())
    got = {r.word: r.est for r in socket_feed.approx_heavy_words(spark, folder).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= (0.005 - 0.0005) * n
        assert counts[w] <= est <= counts[w] + 0.0005 * n


def test_approx_distinct_within_bounds(spark, folder):
    exact = {r.batch_end: r.distinct_words for r in socket_feed.batch_token_stats(spark, folder).collect()}
    approx = {r.batch_end: r.approx_distinct for r in socket_feed.approx_distinct_words_per_batch(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for b, e in exact.items():
        a = approx[b]
        if e <= 100:
            assert a == e
        assert abs(a - e) <= 0.15 * e
        within += abs(a - e) <= 0.05 * e
    assert within >= 0.95 * len(exact)


def test_click_laws(spark, folder):
    errors = message_log.click_errors_per_batch(spark, folder).collect()
    for r in errors:
        assert r.good + r.bad_json + r.bad_missing + r.bad_count == r.records
    total = {r.os_type: r.clicks for r in message_log.clicks_by_os_total(spark, folder).collect()}
    summed = message_log.clicks_by_os(spark, folder).groupBy("os_type").agg(F.sum("clicks").alias("c")).collect()
    assert {r.os_type: r.c for r in summed} == total
    quarantined = message_log.click_payload_quarantine(spark, folder).count()
    assert quarantined == sum(r.records - r.good for r in errors)
    devices = message_log.approx_devices_per_os(spark, folder).collect()
    good = rec.good_clicks(topic_records(spark, folder))
    exact = {r.os_type: r.n for r in good.groupBy("os_type").agg(F.count_distinct(F.col("key")).alias("n")).collect()}
    for r in devices:
        e = exact.get(r.os_type, 0)
        assert (r.approx_devices == e) if e <= 100 else abs(r.approx_devices - e) <= 0.05 * e


def test_running_totals_end_at_grand_totals(spark, folder):
    running = socket_feed.running_word_counts(spark, folder)
    last = running.groupBy("word").agg(F.max("total").alias("t"))
    totals = socket_feed.word_totals(spark, folder).select("word", F.col("cnt").alias("t"))
    assert last.exceptAll(totals).count() == 0
    clicks = message_log.running_clicks_by_os(spark, folder).groupBy("os_type").agg(F.max("total_clicks").alias("t"))
    grand = message_log.clicks_by_os_total(spark, folder).select("os_type", F.col("clicks").alias("t"))
    # a negative count can make an earlier running total larger than the last one
    latest = message_log.running_clicks_by_os(spark, folder).groupBy("os_type").agg(
        F.max_by("total_clicks", "batch_end").alias("t"))
    assert latest.exceptAll(grand).count() == 0 and clicks.count() == grand.count()


def test_message_counts_add_up(spark, folder):
    per_batch = message_log.chat_message_counts(spark, folder).groupBy("message").agg(F.sum("cnt").alias("cnt"))
    totals = message_log.message_totals(spark, folder)
    assert per_batch.exceptAll(totals).count() == 0
    decoded = message_log.decoded_messages(spark, folder)
    offsets = message_log.consumed_offsets(spark, folder).agg(F.sum("records")).first()[0]
    assert decoded.count() == offsets
    keys = message_log.records_per_key(spark, folder).agg(F.sum("records")).first()[0]
    assert keys == offsets
    assert not math.isnan(float(keys))


def test_user_statement_per_batch(spark, folder):
    default = socket_feed.batch_sql_query(spark, folder).select("batch_end", "word", "cnt")
    assert default.exceptAll(socket_feed.socket_word_counts(spark, folder)).count() == 0
    longest = socket_feed.batch_sql_query(
        spark, folder, "select batch_end, max(length(word)) as longest from records group by batch_end")
    stats = socket_feed.batch_token_stats(spark, folder).where("tokens > 0")
    assert longest.count() == stats.count()


def test_vocabulary_ends_at_distinct_words(spark, folder):
    growth = socket_feed.vocabulary_growth(spark, folder).agg(F.max("vocabulary"), F.sum("new_words")).first()
    words = socket_feed.word_totals(spark, folder).count()
    assert growth[0] == growth[1] == words
