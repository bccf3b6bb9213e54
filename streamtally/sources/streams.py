"""Unbounded readers: socket, message broker, files landing in a folder, staged tables.

Every reader declares its schema, so a stream does not infer types from whatever arrives first.

* ``socket_stream`` and ``kafka_stream`` are thin adapters over Spark's own sources. The socket
  source is read on the driver and cannot be replayed, so it suits demos only; the message-source
  reader keeps offsets in the query's checkpoint, and each running query should get its own
  consumer group.
* ``landed_file_stream`` reads text files that appear in a folder, once each, and skips files
  modified before ``since``. Spark's file listing already skips names starting with ``_`` or
  ``.``. ``resolve_since`` keeps ``since`` in a file beside the checkpoint, so a restart after
  an outage does not skip files that landed meanwhile.
* ``table_stream`` replays Parquet files of a declared table layout as a stream (file by file),
  which is how a stored log is fed through the same jobs as a live one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``folder`` with the declared layout of table ``name``."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint as ``ts, value`` (arrival time, line)."""
    raw = (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", True).load()
    )
    return raw.select(F.col("timestamp").alias("ts"), "value")


def kafka_options(
    bootstrap_servers: str,
    topics: str,
    group_id: str | None = None,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    start: dt.datetime | None = None,
) -> dict[str, str]:
    """Reader options for ``topics`` (comma-separated); see ``kafka_stream``."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": None if start else starting_offsets or ("earliest" if group_id else "latest"),
        "startingTimestamp": start and round(start.timestamp() * 1000),
        "kafka.group.id": group_id,
        "maxOffsetsPerTrigger": max_offsets_per_trigger,
        "minPartitions": min_partitions,
    }
    return {name: str(value) for name, value in options.items() if value}


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, **options) -> DataFrame:
    """Records of ``topics`` with the message-source columns; ``options`` as in ``kafka_options``.

    Without ``group_id`` the reader works as a direct consumer and starts at the latest offsets;
    with one it starts at the earliest, and with ``start`` at the first record of each partition from that
    time on. Later starts resume from the query's checkpoint.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **options))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def resolve_since(spark: SparkSession, checkpoint: str, since: dt.datetime | None = None) -> dt.datetime:
    """The start time stored beside ``checkpoint``; stores ``since`` (or now) on first use."""
    marker = checkpoint.rstrip("/") + ".since"
    try:
        row = spark.read.text(marker).first()
    except Exception:
        row = None
    if row is not None and row.value:
        return dt.datetime.fromisoformat(row.value)
    chosen = since or dt.datetime.now(dt.timezone.utc)
    if chosen.tzinfo is None:
        raise ValueError("since must carry a time zone")
    spark.createDataFrame([(chosen.isoformat(),)], "value string").coalesce(1).write.mode("errorifexists").text(marker)
    return chosen


def landed_file_stream(
    spark: SparkSession, folder: str, since: dt.datetime, max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """Lines of files landing in ``folder`` as ``path, file_mtime, value``.

    Files modified before ``since`` are skipped. A file is read once, as it is when listed;
    lines appended later are not read.
    """
    from ..plans.landed_files import since_literal

    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.load(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "value",
    ).where(F.col("file_mtime") >= since_literal(since))
