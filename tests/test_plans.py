"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from streamtally.plans import message_log, socket_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_blocklist_join_is_broadcast(spark, folder):
    for job in (socket_feed.kept_word_totals, socket_feed.blocklist_kept_counts, socket_feed.dropped_by_word):
        text = plan_text(job(spark, folder))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [
    socket_feed.word_totals, socket_feed.socket_word_counts, socket_feed.sliding_word_counts,
    socket_feed.blocklist_dropped_totals, message_log.clicks_by_os, message_log.redelivery_report,
])
def test_no_python_in_the_plan(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInArrow" not in text


def test_scans_read_only_needed_columns(spark, folder):
    text = socket_feed.word_totals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in text
    clicks = plan_text(message_log.clicks_by_os_total(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app.clicks)]" in clicks


def test_counts_aggregate_before_the_shuffle(spark, folder):
    text = plan_text(socket_feed.socket_word_counts(spark, folder))
    assert "partial_count" in text


def test_top_k_limits_before_the_shuffle(spark, folder):
    text = plan_text(socket_feed.top_words_per_minute(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text
