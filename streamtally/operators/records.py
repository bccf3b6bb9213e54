"""Message-log records: de-duplication, decoding and click validation.

A record is one ``(topic, partition, offset)``. The log may hold the same record more than once
(redelivery); those rows are identical and count once. A producer retry writes the same payload
under a new offset and is a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clicks import with_click
from ..functions.text import decode_utf8
from ..functions.timebox import interval_end

RECORD_KEY = ["topic", "partition", "offset"]
CLICK_TOPIC = "app.clicks"
CHAT_TOPIC = "chat.messages"


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``, keeping ``columns`` (all by default).

    Redelivered copies of a record are identical rows, so de-duplicating whole rows gives one
    row per record. Whole-row ``distinct`` plans as a hash aggregate with a partial step
    before the shuffle (copies in one input split collapse before they are exchanged), where
    keeping the first payload per key would need a sort-based aggregate over binary values.
    """
    keep = [c for c in (columns or log.columns) if c not in RECORD_KEY]
    return log.select(*RECORD_KEY, *keep).distinct()


def topic_records(log: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct records of one topic. The topic filter is pushed to the scan."""
    return distinct_records(log.where(F.col("topic") == topic), columns)


def decoded(records: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Records with ``key_text`` and ``message`` decoded as UTF-8, and their ``batch_end``."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8(F.col("key")).alias("key_text"),
        decode_utf8(F.col("value")).alias("message"),
        "timestamp",
        interval_end(F.col("timestamp"), batch_seconds).alias("batch_end"),
    )


def parsed_clicks(log: DataFrame, batch_seconds: int = 5, keep_text: bool = True) -> DataFrame:
    """Every distinct click record, parsed.

    Columns: ``partition, offset, timestamp, batch_end, key``, ``value`` (decoded text, only
    with ``keep_text``), ``os_type, click_count, reason`` (``reason`` null for a good record).

    Payloads are parsed before copies are removed. Copies parse alike, so the result is the
    same, and without ``keep_text`` the shuffle that removes copies carries the parsed fields
    instead of the (up to several KB) payloads.
    """
    rows = log.where(F.col("topic") == CLICK_TOPIC).select(
        "partition", "offset", "timestamp", "key", F.explode(F.array(decode_utf8(F.col("value")))).alias("value")
    )
    clicks = with_click(rows, F.col("value"))
    clicks = (clicks if keep_text else clicks.drop("value")).distinct()
    return clicks.withColumn("batch_end", interval_end(F.col("timestamp"), batch_seconds))


def good_clicks(log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Click records that give an operating system and a 32-bit click count."""
    return parsed_clicks(log, batch_seconds, keep_text=False).where(F.col("reason").isNull())


def chat_messages(log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Distinct chat records with ``message`` decoded and ``batch_end``; the key is dropped."""
    chat = topic_records(log, CHAT_TOPIC, ["value", "timestamp"])
    return chat.select(
        "timestamp",
        interval_end(F.col("timestamp"), batch_seconds).alias("batch_end"),
        decode_utf8(F.col("value")).alias("message"),
    )
