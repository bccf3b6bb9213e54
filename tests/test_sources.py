"""Readers build the expected streams without contacting any server."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from streamtally.sources import streams
from streamtally.sources.tables import SOCKET_LINES_SCHEMA, TOPIC_RECORDS_SCHEMA, read_table


def test_socket_reader_shape(spark):
    df = streams.socket_stream(spark, "localhost", 9999)
    assert df.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [("ts", "timestamp"), ("value", "string")]


def test_kafka_reader_needs_its_connector(spark):
    try:
        df = streams.kafka_stream(spark, "broker:9092", "app.clicks", group_id="clicks-by-os")
    except Exception as err:  # the connector package is not on this class path
        assert "kafka" in str(err).lower()
    else:
        assert df.columns == [f.name for f in TOPIC_RECORDS_SCHEMA]


def test_kafka_options():
    assert streams.kafka_options("broker:9092", "a,b") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "latest",
    }
    assert streams.kafka_options("broker:9092", "a", "counts", max_offsets_per_trigger=500, min_partitions=8) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a", "startingOffsets": "earliest",
        "kafka.group.id": "counts", "maxOffsetsPerTrigger": "500", "minPartitions": "8",
    }
    start = dt.datetime(2026, 3, 2, 11, tzinfo=dt.timezone.utc)
    assert streams.kafka_options("broker:9092", "a", start=start) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a", "startingTimestamp": "1772449200000",
    }


def test_table_stream_uses_declared_schema(spark, data_root):
    df = streams.table_stream(spark, os.path.join(data_root, "sf0.001"), "socket_lines")
    assert df.isStreaming and df.schema == SOCKET_LINES_SCHEMA
    assert read_table(spark, os.path.join(data_root, "sf0.001"), "socket_lines").schema == SOCKET_LINES_SCHEMA


def test_since_is_stored_beside_the_checkpoint(spark, scratch_dir):
    chk = os.path.join(scratch_dir, "chk")
    first = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    assert streams.resolve_since(spark, chk, first) == first
    later = dt.datetime(2026, 3, 3, 8, 0, tzinfo=dt.timezone.utc)
    assert streams.resolve_since(spark, chk, later) == first
    with pytest.raises(ValueError):
        streams.resolve_since(spark, os.path.join(scratch_dir, "other"), dt.datetime(2026, 3, 2))
