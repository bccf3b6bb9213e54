"""Jobs over the message log: click events and chat messages in Spark's message-source layout.

A record is one ``(topic, partition, offset)``; redelivered copies count once and a producer
retry under a new offset counts again. Payloads and keys are decoded as UTF-8 with U+FFFD for
invalid bytes. Click payloads are validated by ``functions.clicks``; bad ones are quarantined
with a reason and add nothing to the sums. Batches are epoch-aligned intervals of the record
time ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clicks import REASON_COUNT, REASON_JSON, REASON_MISSING, with_click
from ..functions.text import decode_utf8
from ..functions.timebox import interval_end, interval_start
from ..operators import records as rec
from ..operators.counting import count_rows, explode_tokens
from ..operators.running import running_total
from ..operators.sequence import with_previous
from ..operators.sketches import approx_distinct
from ..operators.windows import expand_to_windows
from ..sources.tables import topic_records

BATCH_SECONDS = 5
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
MINUTE = 60


# ---------------------------------------------------------------------------------------
# DataFrame-level steps
# ---------------------------------------------------------------------------------------


def _good(col):
    """``col`` for a good click record, null for a quarantined one."""
    return F.when(F.col("reason").isNull(), col)


def good_click_sums(parsed: DataFrame, keys: list) -> DataFrame:
    """``*keys, clicks, records`` over good records of parsed clicks.

    Bad records are excluded inside the aggregate rather than by a filter: a filter on the
    parse result would be pushed below the projection and parse every payload a second time.
    Groups without a good record are dropped afterwards.
    """
    sums = parsed.groupBy(*keys).agg(
        F.sum(_good(F.col("click_count").cast("bigint"))).alias("clicks"),
        F.count(_good(F.lit(1))).alias("records"),
    )
    return sums.where(F.col("records") > 0)


def batch_clicks(log: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, os_type, clicks, records`` over good click records."""
    return good_click_sums(rec.parsed_clicks(log, seconds, keep_text=False), ["batch_end", "os_type"])


def quarantined_clicks(log: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Bad click records: ``partition, offset, batch_end, value, reason``."""
    return rec.parsed_clicks(log, seconds).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "batch_end", "value", "reason"
    )


def batch_messages(log: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, message, cnt``: identical whole chat messages per batch."""
    return count_rows(rec.chat_messages(log, seconds), ["batch_end", "message"])


def payload_click_totals(payloads: DataFrame, value: str = "value") -> DataFrame:
    """``os_type, clicks, records`` over decoded JSON click payloads; bad ones add nothing."""
    return good_click_sums(with_click(payloads.select(value), F.col(value)), ["os_type"])


def message_counts(messages: DataFrame, message: str = "message") -> DataFrame:
    """``message, cnt``: identical whole messages; a null message is its own group."""
    return count_rows(messages.select(F.col(message).alias("message")), ["message"])


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def clicks_by_os(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Sum of good click counts per operating system per 5-second batch."""
    return batch_clicks(topic_records(spark, folder), seconds).select("batch_end", "os_type", "clicks")


def clicks_by_os_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of good click counts and number of good records per operating system."""
    return good_click_sums(rec.parsed_clicks(topic_records(spark, folder), keep_text=False), ["os_type"])


def click_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every click record parsed, with ``ok`` false for the ones that fail."""
    parsed = rec.parsed_clicks(topic_records(spark, folder), keep_text=False)
    return parsed.select(
        "partition", "offset", "os_type", "click_count", F.col("reason").isNull().alias("ok")
    )


def click_payload_quarantine(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Bad click records with their batch, decoded payload and reason."""
    return quarantined_clicks(topic_records(spark, folder), seconds)


def click_errors_per_batch(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per batch: click records, good ones and bad ones by reason."""
    parsed = rec.parsed_clicks(topic_records(spark, folder), seconds, keep_text=False)
    reason = F.col("reason")
    return parsed.groupBy("batch_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNull(), True)).alias("good"),
        F.count(F.when(reason == REASON_JSON, True)).alias("bad_json"),
        F.count(F.when(reason == REASON_MISSING, True)).alias("bad_missing"),
        F.count(F.when(reason == REASON_COUNT, True)).alias("bad_count"),
    )


def clicks_by_os_sliding(
    spark: SparkSession, folder: str, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Every 5 seconds, clicks and good records per operating system over the last 10 seconds."""
    partial = batch_clicks(topic_records(spark, folder), slide)
    return expand_to_windows(partial, length, slide, keys=["os_type"], values=["clicks", "records"])


def clicks_per_device_minute(spark: SparkSession, folder: str, seconds: int = MINUTE) -> DataFrame:
    """Good clicks and records per device key per one-minute window of record time."""
    parsed = rec.parsed_clicks(topic_records(spark, folder), keep_text=False).select(
        interval_start(F.col("timestamp"), seconds).alias("window_start"),
        decode_utf8(F.col("key")).alias("device"),
        "click_count", "reason",
    )
    return good_click_sums(parsed, ["window_start", "device"])


def running_clicks_by_os(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """After each batch, the running click total of every operating system seen in it."""
    partial = batch_clicks(topic_records(spark, folder), seconds)
    totals = running_total(partial, "batch_end", "clicks", "total_clicks", keys=["os_type"])
    return totals.select("batch_end", "os_type", "total_clicks")


def chat_message_counts(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Identical whole chat messages per 5-second batch."""
    return batch_messages(topic_records(spark, folder), seconds)


def chat_message_sliding_counts(
    spark: SparkSession, folder: str, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Every 5 seconds, identical chat messages over the last 10 seconds."""
    partial = batch_messages(topic_records(spark, folder), slide)
    return expand_to_windows(partial, length, slide, keys=["message"], values=["cnt"])


def chat_word_counts(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Space-separated words of chat messages per 5-second batch."""
    messages = rec.chat_messages(topic_records(spark, folder), seconds)
    tokens = explode_tokens(messages, line="message", keep=["batch_end"])
    return count_rows(tokens, ["batch_end", "word"])


def message_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Identical whole chat messages over the whole log."""
    return count_rows(rec.chat_messages(topic_records(spark, folder)), ["message"])


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and device key; a null key is its own group."""
    records = rec.distinct_records(topic_records(spark, folder), ["key"])
    return records.groupBy("topic", decode_utf8(F.col("key")).alias("key_text")).agg(
        F.count(F.lit(1)).alias("records")
    )


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: rows, distinct records, repeated rows, and records whose time
    is earlier than that of the record at the next-lower offset.

    Copies are counted while they are collapsed, so the log is aggregated once; each record is
    then compared with its predecessor inside offset buckets (``operators.sequence``).
    """
    log = topic_records(spark, folder)
    records = log.groupBy("topic", "partition", "offset", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    ordered = with_previous(records, ["topic", "partition"], "offset", "timestamp", "prev_ts", bucket_source=log)
    per_part = ordered.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("timestamp") < F.col("prev_ts"), True)).alias("late_records"),
    )
    return per_part.select(
        "topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("repeats"),
        "late_records",
    )


def click_lateness_per_batch(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per 5-second batch of record time: click records, those that arrived out of order, and
    the largest lag.

    A record is out of order when its time is earlier than that of the record at the next-lower
    offset of its partition; its lag is that difference in seconds. The largest lag per batch
    tells how long a lateness allowance a stream needs to keep every record.
    """
    log = topic_records(spark, folder).where(F.col("topic") == rec.CLICK_TOPIC)
    records = rec.distinct_records(log, ["timestamp"])
    ordered = with_previous(records, ["topic", "partition"], "offset", "timestamp", "prev_ts", bucket_source=log)
    lag = (F.unix_micros("prev_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.col("prev_ts").isNotNull() & (F.col("timestamp") < F.col("prev_ts"))
    return ordered.groupBy(interval_end(F.col("timestamp"), seconds).alias("batch_end")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, True)).alias("out_of_order"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"),
    )


CLICK_LATENESS_PER_BATCH_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records WHERE topic = 'app.clicks'),
l AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM r)
SELECT to_timestamp(((epoch_us("timestamp") // 5000000) + 1) * 5) AS batch_end, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE "timestamp" < prev)::BIGINT AS out_of_order,
       max(CASE WHEN "timestamp" < prev THEN (epoch_us(prev) - epoch_us("timestamp")) / 1e6 END)::DOUBLE AS max_lag_seconds
FROM l GROUP BY ALL
"""


def device_click_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each device's good clicks in sessions, parted by more than ``gap_seconds`` of silence.

    Clicks are first summed per device and interval of the length of the gap: two clicks of an interval are
    always in one session. So a device costs one row per interval, however many clicks it sends, and
    only these few rows are put in order to find the silences between them.
    """
    clicks = rec.parsed_clicks(topic_records(spark, folder), keep_text=False)
    good = clicks.where(F.col("reason").isNull() & F.col("key").isNotNull())
    gap = gap_seconds * 1_000_000
    parts = good.groupBy(decode_utf8(F.col("key")).alias("device"), interval_start(F.col("timestamp"), gap_seconds).alias("part")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("records"), F.sum(F.col("click_count").cast("bigint")).alias("clicks"),
    )
    in_order = Window.partitionBy("device").orderBy("part")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = parts.withColumn("starts", F.when(silence <= gap, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("device", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("records").alias("records"), F.sum("clicks").alias("clicks"),
    ).drop("session")


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeat the key, payload and time of one with a lower offset, and that offset.

    The log is grouped by a hash of key and payload first, so payloads aren't shuffled. Only the records
    whose hash has several offsets are then compared byte by byte, where null equals null.
    """
    same = ["topic", "partition", "timestamp", "hash"]
    log = topic_records(spark, folder).select(*same[:3], "offset", "key", "value", F.xxhash64("key", "value").alias("hash"))
    repeated = log.groupBy(*same).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).where("low < high")
    records = log.join(repeated.select(*same), same, "left_semi").distinct()
    originals = records.groupBy(*same, F.col("key").alias("own_key"), F.col("value").alias("own_value")).agg(
        F.min("offset").alias("original_offset"))
    both = records.join(originals, same).where("key <=> own_key and value <=> own_value and offset > original_offset")
    return both.select("topic", "partition", "offset", "original_offset")


def device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device: when it was active, its good clicks, its main operating system, its messages.

    Producer retries are left out. Records are summed per device and operating system first, so a device
    costs a few rows however much it sends, and its main system is the largest of these sums.
    """
    log = topic_records(spark, folder).where(F.col("key").isNotNull())
    clicks = rec.parsed_clicks(log, keep_text=False).withColumn("topic", F.lit(rec.CLICK_TOPIC)).withColumn("message", F.lit(0))
    is_message = ((F.col("topic") == rec.CHAT_TOPIC) & F.col("value").isNotNull()).cast("int")
    others = log.where(F.col("topic") != rec.CLICK_TOPIC).withColumn("message", is_message)
    others = rec.distinct_records(others, ["timestamp", "key", "message"]).withColumn("reason", F.lit("no click"))
    records = clicks.drop("batch_end").unionByName(others, allowMissingColumns=True)
    records = records.join(producer_retries(spark, folder), rec.RECORD_KEY, "left_anti")
    by_os = records.groupBy(decode_utf8(F.col("key")).alias("device"), "os_type").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(_good(F.lit(1))).alias("records"),
        F.sum(_good(F.col("click_count").cast("bigint"))).alias("clicks"), F.sum("message").alias("messages"),
    )
    main = F.min(F.when(F.col("os_type").isNotNull(), F.struct(-F.col("records"), "os_type")))
    return by_os.groupBy("device").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.sum("records").alias("click_records"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), main["os_type"].alias("main_os"), F.sum("messages").alias("messages"),
    )


def click_attribution(spark: SparkSession, folder: str, within_seconds: int = 1800, slice_seconds: int = MINUTE) -> DataFrame:
    """Per chat message text: how often it was sent, and the good clicks credited to it.

    A click is credited to the last message that its device sent at most ``within_seconds`` before. A
    device's records are put in order within slices of time only, so a busy device is spread over many
    tasks. Into each slice goes the last message from before it, found on one row per device and slice.
    Credits are summed per chat record before they meet the texts.
    """
    log = topic_records(spark, folder)
    device, part = decode_utf8(F.col("key")).alias("device"), interval_start(F.col("timestamp"), slice_seconds).alias("part")
    chats = rec.topic_records(log, rec.CHAT_TOPIC, ["key", "value", "timestamp"]).where("key is not null and value is not null")
    chat = F.struct("timestamp", "partition", "offset")
    sent = chats.select(device, part, chat.alias("chat"))
    clicks = rec.good_clicks(log).where("key is not null").select(device, part, "timestamp", F.col("click_count").cast("bigint").alias("clicks"))

    clicked = log.where((F.col("topic") == rec.CLICK_TOPIC) & F.col("key").isNotNull()).select(device, part).distinct()
    slices = sent.unionByName(clicked, allowMissingColumns=True).groupBy("device", "part").agg(F.max("chat").alias("chat"))
    before = Window.partitionBy("device").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("device", "part", F.last("chat", ignorenulls=True).over(before).alias("chat")).where("chat is not null")

    events = sent.unionByName(carried).withColumn("timestamp", F.col("chat.timestamp")).unionByName(clicks, allowMissingColumns=True)
    in_order = Window.partitionBy("device", "part").orderBy("timestamp", F.col("chat").isNull(), "chat")
    latest = F.last("chat", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = events.withColumn("latest", latest).where(F.col("chat").isNull())
    near = F.unix_micros("timestamp") - F.unix_micros("latest.timestamp") <= within_seconds * 1_000_000
    credits = credited.where(near).groupBy("latest.partition", "latest.offset").agg(
        F.count(F.lit(1)).alias("click_records"), F.sum("clicks").alias("clicks"))
    return chats.join(credits, ["partition", "offset"], "left").groupBy(decode_utf8(F.col("value")).alias("message")).agg(
        F.count(F.lit(1)).alias("sent"), F.coalesce(F.sum("click_records"), F.lit(0)).alias("click_records"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
    )


def consumed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition, the next offset to consume and the distinct records read."""
    log = topic_records(spark, folder)
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count_distinct("offset").alias("records")
    )


def decoded_messages(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every record once, with key and payload decoded and its 5-second batch."""
    return rec.decoded(rec.distinct_records(topic_records(spark, folder)), seconds)


def approx_devices_per_os(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Per operating system: estimated distinct devices among good clicks, and good records.

    A device is a distinct non-null key; keys are compared as raw bytes (hex-encoded for the
    sketch), so two invalid keys that decode to the same text stay two devices.
    """
    parsed = rec.parsed_clicks(topic_records(spark, folder), keep_text=False)
    sums = parsed.groupBy("os_type").agg(
        approx_distinct(_good(F.hex(F.col("key"))), lg_k).cast("bigint").alias("approx_devices"),
        F.count(_good(F.lit(1))).alias("exact_records"),
    )
    return sums.where(F.col("exact_records") > 0)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose payloads are all valid UTF-8 JSON or plain text
# ---------------------------------------------------------------------------------------

CONSUMED_OFFSETS_SQL = """
SELECT topic, partition, (max("offset") + 1)::BIGINT AS next_offset, count(DISTINCT "offset")::BIGINT AS records
FROM topic_records GROUP BY ALL
"""

REDELIVERY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records),
l AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM r),
c AS (SELECT topic, partition, count(*)::BIGINT AS rows FROM topic_records GROUP BY ALL)
SELECT c.topic, c.partition, c.rows, count(*)::BIGINT AS records, (c.rows - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE l."timestamp" < l.prev)::BIGINT AS late_records
FROM l JOIN c USING (topic, partition) GROUP BY c.topic, c.partition, c.rows
"""
