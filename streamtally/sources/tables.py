"""Bounded readers for the input tables, one Parquet file per table in a folder.

Every reader declares the schema it relies on, so a stream over the same folder can use the
same schema, and selects only what the callers need; Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's message-source (Kafka) columns.
TOPIC_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SOCKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

BLOCKED_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

NUMBERED_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

SCHEMAS = {
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "socket_lines": SOCKET_LINES_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "blocked_words": BLOCKED_WORDS_SCHEMA,
    "train_points": NUMBERED_LINES_SCHEMA,
    "score_points": NUMBERED_LINES_SCHEMA,
    "spend_train": NUMBERED_LINES_SCHEMA,
    "spend_score": NUMBERED_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "socket_lines")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def blocked_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocked_words")


def numbered_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A text file stored as ``(line_no, value)`` rows: train_points, score_points, spend_*."""
    return read_table(spark, folder, name)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder of them) as one ``value`` row per line, blank lines included."""
    return spark.read.text(path)
