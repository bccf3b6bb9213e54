"""Jobs over the socket feed: lines received with an arrival time ``ts``.

Batches are epoch-aligned intervals of ``ts`` (5 seconds unless stated), named by their end.
Tokens follow the JVM split rule (see ``functions.tokens``): single spaces separate tokens,
leading and inner empty tokens count, trailing ones do not, and nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import dropped_line
from ..functions.timebox import interval_end, interval_start, shift, sliding_starts
from ..functions.text import utf8_length
from ..functions.tokens import split_tokens
from ..operators import blocklist as bl
from ..operators.counting import count_rows, explode_tokens
from ..operators.ranking import top_k
from ..operators.running import running_total
from ..operators.sketches import approx_distinct, frequent_items
from ..operators.totals import join_totals
from ..operators.windows import expand_to_windows
from ..session import computed_once
from ..sources.tables import blocked_words, socket_lines

BATCH_SECONDS = 5
BLOCKLIST_BATCH_SECONDS = 10
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
MINUTE = 60

# ---------------------------------------------------------------------------------------
# DataFrame-level steps, shared with the streaming jobs
# ---------------------------------------------------------------------------------------


def with_batch(lines: DataFrame, seconds: int = BATCH_SECONDS, ts: str = "ts") -> DataFrame:
    """``lines`` with ``batch_end``, the end of the epoch-aligned interval holding ``ts``."""
    return lines.withColumn("batch_end", interval_end(F.col(ts), seconds))


def batch_word_counts(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_end, word, cnt``: occurrences of each word per batch."""
    tokens = explode_tokens(with_batch(lines, seconds), keep=["batch_end"])
    return count_rows(tokens, ["batch_end", "word"])


def total_word_counts(lines: DataFrame) -> DataFrame:
    """``word, cnt`` over all lines."""
    return count_rows(explode_tokens(lines), ["word"])


def kept_batch_counts(lines: DataFrame, blocklist: DataFrame, seconds: int = BLOCKLIST_BATCH_SECONDS) -> DataFrame:
    """Per-batch counts of the words not on the blocklist."""
    return bl.kept(batch_word_counts(lines, seconds), blocklist)


def batch_dropped(lines: DataFrame, blocklist: DataFrame, seconds: int = BLOCKLIST_BATCH_SECONDS) -> DataFrame:
    """``batch_end, dropped``: blocked occurrences per batch, 0 for a batch with none.

    Every batch with a line appears, so lines without tokens are kept by ``explode_outer``.
    """
    batched = with_batch(lines, seconds)
    tokens = batched.select("batch_end", F.explode_outer(split_tokens(F.col("value"))).alias("word"))
    flagged = bl.flag_blocked(tokens, blocklist)
    return flagged.groupBy("batch_end").agg(
        F.sum(F.col("is_blocked").cast("bigint")).alias("dropped")
    )


def dropped_totals(per_batch: DataFrame) -> DataFrame:
    """``batch_end, dropped, dropped_total`` from a ``batch_end, dropped`` table."""
    return running_total(per_batch, "batch_end", "dropped", "dropped_total").select(
        "batch_end", "dropped", "dropped_total"
    )


def sliding_token_counts(timed: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Sliding-window counts of timed tokens ``ts, word`` (one row per occurrence).

    A token without a time falls in no window and is left out.
    """
    timed = timed.where(F.col("ts").isNotNull())
    partial = count_rows(timed.withColumn("batch_end", interval_end(F.col("ts"), slide)), ["batch_end", "word"])
    return expand_to_windows(partial, length, slide, keys=["word"], values=["cnt"])


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over the whole feed read as one bounded table."""
    return total_word_counts(socket_lines(spark, folder))


def kept_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals of the words not on the blocklist."""
    lines = socket_lines(spark, folder)
    return bl.kept(total_word_counts(lines), bl.blocklist_set(blocked_words(spark, folder)))


def blocked_word_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: blocked token occurrences (``dropped``) and all token occurrences (``tokens``)."""
    totals = total_word_counts(socket_lines(spark, folder))
    flagged = bl.flag_blocked(totals, bl.blocklist_set(blocked_words(spark, folder)))
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col("is_blocked"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tokens"),
    )


def dropped_by_word(spark: SparkSession, folder: str, seconds: int = BLOCKLIST_BATCH_SECONDS) -> DataFrame:
    """Per 10-second batch and blocked word, the occurrences dropped.

    The semi-join runs before the aggregate, so only blocked tokens reach the shuffle.
    """
    blocklist = bl.blocklist_set(blocked_words(spark, folder))
    tokens = explode_tokens(with_batch(socket_lines(spark, folder), seconds), keep=["batch_end"])
    return count_rows(bl.blocked(tokens, blocklist), ["batch_end", "word"], name="dropped")


def socket_word_counts(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Occurrences of each word per 5-second batch, never across batches."""
    return batch_word_counts(socket_lines(spark, folder), seconds)


def running_word_counts(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """After each batch, the running total of every word seen in that batch."""
    counts = batch_word_counts(socket_lines(spark, folder), seconds)
    return running_total(counts, "batch_end", "cnt", "total", keys=["word"]).select("batch_end", "word", "total")


def vocabulary_growth(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per batch: words seen for the first time, and the number of distinct words so far.

    The vocabulary is what per-word state (running totals) holds, so its growth sizes that
    state. First sightings come from one aggregate per word (partial before the shuffle); the
    running vocabulary is a global running total over the small per-batch table.
    """
    tokens = explode_tokens(with_batch(socket_lines(spark, folder), seconds), keep=["batch_end"])
    first = tokens.groupBy("word").agg(F.min("batch_end").alias("batch_end"))
    new = first.groupBy("batch_end").agg(F.count(F.lit(1)).alias("new_words"))
    return running_total(new, "batch_end", "new_words", "vocabulary").select("batch_end", "new_words", "vocabulary")


def batch_token_stats(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per batch: lines, tokens, empty tokens and distinct words, from one scan.

    ``posexplode_outer`` gives every line at least one row (a line without tokens gets a null
    position), and a line's first row carries position 0 or null, so lines can be counted after
    the rows are grouped by word. The first aggregate is per (batch, word) with a partial step
    before the shuffle; the second, per batch, is small.
    """
    lines = with_batch(socket_lines(spark, folder), seconds)
    rows = lines.select("batch_end", F.posexplode_outer(split_tokens(F.col("value"))).alias("pos", "word"))
    starts = F.col("pos").isNull() | (F.col("pos") == 0)
    per_word = rows.groupBy("batch_end", "word").agg(
        F.count("word").alias("cnt"), F.count(F.when(starts, True)).alias("line_starts")
    )
    return per_word.groupBy("batch_end").agg(
        F.sum("line_starts").cast("bigint").alias("lines"),
        F.sum("cnt").cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("cnt"))), F.lit(0)).cast("bigint").alias("empty_tokens"),
        F.count("word").alias("distinct_words"),
    )


def top_words_per_minute(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each one-minute window (count desc, then word)."""
    lines = socket_lines(spark, folder).withColumn("window_start", interval_start(F.col("ts"), MINUTE))
    counts = count_rows(explode_tokens(lines, keep=["window_start"]), ["window_start", "word"])
    ranked = top_k(counts, ["window_start"], [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "cnt")


def trending_words(spark: SparkSession, folder: str, k: int = 10, seconds: int = 10 * MINUTE, history: int = 6) -> DataFrame:
    """Per window, the ``k`` words that rose most above their own average of the ``history`` windows before.

    A word has one row per window once it is counted, so its history is a short range of its own rows.
    Rises are compared as whole numbers, ``history`` times as large.
    """
    lines = socket_lines(spark, folder).withColumn("window_start", interval_start(F.col("ts"), seconds))
    counts = count_rows(explode_tokens(lines, keep=["window_start"]), ["window_start", "word"])
    number = F.floor(F.unix_micros("window_start") / (seconds * 1_000_000))
    earlier = Window.partitionBy("word").orderBy("number").rangeBetween(-history, -1)
    compared = counts.withColumn("number", number).withColumn("before", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
    rising = compared.withColumn("rise", F.col("cnt") * history - F.col("before")).where("rise > 0")
    ranked = top_k(rising, ["window_start"], [F.col("rise").desc(), F.col("word").asc()], k)
    return ranked.select("window_start", "rank", "word", "cnt", "before")


def word_collocations(spark: SparkSession, folder: str, min_score: float = 10.83) -> DataFrame:
    """Pairs of neighbouring words that stand together more often than chance would have it.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table; 10.83 is passed by chance once in
    1,000 pairs. All four cells miss their expected number by the same amount, from which each
    logarithm is taken: the ratios themselves are too close to 1 in a long feed.
    """
    tokens = split_tokens(F.col("value"))
    pairs = F.arrays_zip(F.slice("tokens", 1, F.size("tokens") - 1).alias("first"), F.slice("tokens", 2, F.size("tokens") - 1).alias("second"))
    lines = socket_lines(spark, folder).select(tokens.alias("tokens")).where(F.size("tokens") > 1)
    counts = computed_once(count_rows(lines.select(F.inline(pairs)), ["first", "second"]))
    total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    rows, cols = (counts.groupBy(word).agg(F.sum("cnt").alias(name)) for word, name in (("first", "row"), ("second", "col")))
    table = join_totals(counts, [rows, cols], total)

    def exact(number):
        return number.cast("decimal(19, 0)")

    often = exact(F.col("cnt")) * exact(F.lit(total)) > exact(F.col("row")) * exact(F.col("col"))
    row, col, n = F.col("row").cast("double"), F.col("col").cast("double"), float(total or 1)
    excess = F.col("cnt") - row * col / n
    cells = [
        (F.col("cnt"), row * col / n, excess),
        (F.col("row") - F.col("cnt"), row * (n - col) / n, -excess),
        (F.col("col") - F.col("cnt"), (n - row) * col / n, -excess),
        (F.lit(total) - F.col("row") - F.col("col") + F.col("cnt"), (n - row) * (n - col) / n, excess),
    ]
    score = sum((F.when(seen > 0, seen * F.log1p(more / expected)).otherwise(0.0) for seen, expected, more in cells), F.lit(0.0))
    return table.where(often).select("first", "second", "cnt", (2 * score).alias("score")).where(F.col("score") >= min_score)


def host_lines_per_batch(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Lines and UTF-8 bytes each feeder host sent per batch."""
    lines = with_batch(socket_lines(spark, folder), seconds)
    return lines.groupBy("batch_end", "host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(utf8_length(F.col("value"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def approx_distinct_words_per_batch(
    spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS, lg_k: int = 12
) -> DataFrame:
    """Estimated distinct words per batch, from one HyperLogLog sketch per batch.

    ``explode_outer`` keeps batches whose lines hold no token; the sketch ignores their null.
    """
    lines = with_batch(socket_lines(spark, folder), seconds)
    tokens = lines.select("batch_end", F.explode_outer(split_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("batch_end").agg(
        approx_distinct(F.col("word"), lg_k).cast("bigint").alias("approx_distinct")
    )


def approx_heavy_words(spark: SparkSession, folder: str, phi: float = 0.005, eps: float = 0.0005) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with counts within ``eps * N``."""
    tokens = explode_tokens(socket_lines(spark, folder))
    return frequent_items(tokens, phi, eps).select("word", F.col("est").cast("bigint").alias("est"))


def sliding_word_counts(
    spark: SparkSession, folder: str, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Every ``slide`` seconds, word counts over the last ``length`` seconds."""
    counts = batch_word_counts(socket_lines(spark, folder), slide)
    return expand_to_windows(counts, length, slide, keys=["word"], values=["cnt"])


def sliding_word_rows(
    spark: SparkSession, folder: str, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Every token occurrence once per window holding its line, with ``n = 1``."""
    lines = socket_lines(spark, folder).select(
        F.explode(sliding_starts(F.col("ts"), length, slide)).alias("window_start"), "value"
    )
    tokens = explode_tokens(lines, keep=["window_start"])
    return tokens.select(
        "window_start", shift(F.col("window_start"), length).alias("window_end"), "word",
        F.lit(1).cast("int").alias("n"),
    )


WORD_COUNT_STATEMENT = "select word, count(*) from records group by word"
BATCHED_WORD_COUNT_STATEMENT = (
    "select batch_end, word, count(*) as cnt from records group by batch_end, word"
)


def sql_word_counts(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per-batch word counts through SQL over the view ``records(batch_end, word)``.

    Grouping by ``batch_end`` as well runs the per-batch statement on all batches at once;
    the streaming job runs ``WORD_COUNT_STATEMENT`` itself on each micro-batch.
    """
    tokens = explode_tokens(with_batch(socket_lines(spark, folder), seconds), keep=["batch_end"])
    tokens.createOrReplaceTempView("records")
    return spark.sql(BATCHED_WORD_COUNT_STATEMENT)


def batch_sql_query(
    spark: SparkSession, folder: str, statement: str = BATCHED_WORD_COUNT_STATEMENT, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Run a user-given SQL ``statement`` over the batches of words in the view ``records``.

    The view has columns ``batch_end`` and ``word`` (one row per token). A statement that keeps
    ``batch_end`` among its grouping keys is evaluated per batch, for all batches in one job;
    the streaming job instead runs a per-batch statement on each micro-batch.
    """
    tokens = explode_tokens(with_batch(socket_lines(spark, folder), seconds), keep=["batch_end"])
    tokens.createOrReplaceTempView("records")
    result = spark.sql(statement)
    if "batch_end" not in result.columns:
        raise ValueError("the statement must group by batch_end and return it; otherwise it adds up all batches")
    return result


def blocklist_kept_counts(spark: SparkSession, folder: str, seconds: int = BLOCKLIST_BATCH_SECONDS) -> DataFrame:
    """Per 10-second batch, counts of the words not on the blocklist."""
    blocklist = bl.blocklist_set(blocked_words(spark, folder))
    return kept_batch_counts(socket_lines(spark, folder), blocklist, seconds)


def blocklist_dropped_totals(
    spark: SparkSession, folder: str, seconds: int = BLOCKLIST_BATCH_SECONDS
) -> DataFrame:
    """Per 10-second batch, blocked occurrences dropped and their running total."""
    blocklist = bl.blocklist_set(blocked_words(spark, folder))
    return dropped_totals(batch_dropped(socket_lines(spark, folder), blocklist, seconds))


def dropped_total_messages(
    spark: SparkSession, folder: str, seconds: int = BLOCKLIST_BATCH_SECONDS
) -> DataFrame:
    """The status line ``Dropped N word(s) totally`` after each 10-second batch."""
    totals = blocklist_dropped_totals(spark, folder, seconds)
    return totals.select("batch_end", dropped_line(F.col("dropped_total")).alias("line"))


def event_time_word_counts(spark: SparkSession, folder: str, seconds: int = MINUTE) -> DataFrame:
    """Word counts per one-minute window of the send time; lines without one are left out."""
    lines = socket_lines(spark, folder).where(F.col("sent_at").isNotNull())
    lines = lines.withColumn("window_start", interval_start(F.col("sent_at"), seconds))
    return count_rows(explode_tokens(lines, keep=["window_start"]), ["window_start", "word"])


def late_line_counts(
    spark: SparkSession, folder: str, delay_seconds: float = 60.0, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Per arrival batch: lines, lines later than ``delay_seconds``, lines without a send time,
    and the largest lag in seconds."""
    lines = with_batch(socket_lines(spark, folder), seconds)
    lag = (F.unix_micros("ts") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return lines.groupBy("batch_end").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("sent_at").isNotNull() & (lag > delay_seconds), True)).alias("late"),
        F.count(F.when(F.col("sent_at").isNull(), True)).alias("unknown"),
        F.max(lag).alias("max_lag_seconds"),
    )


def batch_preview(spark: SparkSession, folder: str, rows: int = 10, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The first ``rows`` word counts of each batch, in binary order of the word."""
    counts = batch_word_counts(socket_lines(spark, folder), seconds)
    ranked = top_k(counts, ["batch_end"], [F.col("word").asc()], rows)
    return ranked.select("batch_end", F.col("rank").cast("int").alias("rank"), "word", "cnt")


def space_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with the line's ``seq`` and its 0-based position."""
    tokens = explode_tokens(socket_lines(spark, folder), keep=["seq"], with_pos=True)
    return tokens.select("seq", F.col("pos").cast("int").alias("pos"), "word")


def socket_line_archive(spark: SparkSession, folder: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every line unchanged, tagged with its 5-second ``batch_end`` for a partitioned archive."""
    lines = with_batch(socket_lines(spark, folder), seconds)
    return lines.select("seq", "batch_end", "ts", "sent_at", "host", "value")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) used by the tests
# ---------------------------------------------------------------------------------------

TOKENS_SQL_EXPR = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)


def _batch_end_sql(col: str, seconds: int) -> str:
    return f"to_timestamp(((epoch_us({col}) // {seconds * 1_000_000}) + 1) * {seconds})"


WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
GROUP BY word
"""

KEPT_WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
WHERE word NOT IN (SELECT word FROM blocked_words WHERE word IS NOT NULL)
GROUP BY word
"""

BLOCKED_WORD_TOTAL_SQL = f"""
WITH t AS (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
SELECT count(*) FILTER (WHERE word IN (SELECT word FROM blocked_words))::BIGINT AS dropped,
       count(*)::BIGINT AS tokens
FROM t
"""

SOCKET_WORD_COUNTS_SQL = f"""
SELECT {_batch_end_sql('ts', 5)} AS batch_end, word, count(*)::BIGINT AS cnt
FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
GROUP BY ALL
"""

BLOCKLIST_KEPT_COUNTS_SQL = f"""
SELECT {_batch_end_sql('ts', 10)} AS batch_end, word, count(*)::BIGINT AS cnt
FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
WHERE word NOT IN (SELECT word FROM blocked_words)
GROUP BY ALL
"""

BLOCKLIST_DROPPED_TOTALS_SQL = f"""
WITH lines AS (SELECT seq, {_batch_end_sql('ts', 10)} AS batch_end, {TOKENS_SQL_EXPR} AS tokens FROM socket_lines),
hits AS (SELECT batch_end, count(*) AS n
         FROM (SELECT batch_end, unnest(tokens) AS word FROM lines)
         WHERE word IN (SELECT word FROM blocked_words) GROUP BY batch_end),
per_batch AS (
  SELECT DISTINCT l.batch_end, coalesce(h.n, 0)::BIGINT AS dropped
  FROM lines l LEFT JOIN hits h USING (batch_end))
SELECT batch_end, dropped, (sum(dropped) OVER (ORDER BY batch_end))::BIGINT AS dropped_total
FROM per_batch
"""

DROPPED_BY_WORD_SQL = f"""
SELECT {_batch_end_sql('ts', 10)} AS batch_end, word, count(*)::BIGINT AS dropped
FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
WHERE word IN (SELECT word FROM blocked_words)
GROUP BY ALL
"""

BATCH_TOKEN_STATS_SQL = f"""
WITH lines AS (SELECT {_batch_end_sql('ts', 5)} AS batch_end, {TOKENS_SQL_EXPR} AS tokens FROM socket_lines),
stats AS (SELECT batch_end, count(*)::BIGINT AS lines, sum(len(tokens))::BIGINT AS tokens,
                 sum(len(list_filter(tokens, lambda t: t = '')))::BIGINT AS empty_tokens
          FROM lines GROUP BY batch_end),
dw AS (SELECT batch_end, count(DISTINCT word)::BIGINT AS distinct_words
       FROM (SELECT batch_end, unnest(tokens) AS word FROM lines) GROUP BY batch_end)
SELECT s.batch_end, lines, tokens, empty_tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM stats s LEFT JOIN dw USING (batch_end)
"""

HOST_LINES_PER_BATCH_SQL = f"""
SELECT {_batch_end_sql('ts', 5)} AS batch_end, host, count(*)::BIGINT AS lines,
       coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS bytes
FROM socket_lines GROUP BY ALL
"""

TRENDING_WORDS_SQL = f"""
WITH c AS (
  SELECT epoch_us(ts) // 600000000 AS k, word, count(*)::BIGINT AS cnt
  FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines) GROUP BY ALL),
r AS (
  SELECT a.k, a.word, a.cnt, coalesce(sum(b.cnt), 0)::BIGINT AS before
  FROM c a LEFT JOIN c b ON a.word = b.word AND b.k BETWEEN a.k - 6 AND a.k - 1 GROUP BY ALL)
SELECT to_timestamp(k * 600) AS window_start, row_number() OVER (PARTITION BY k ORDER BY 6 * cnt - before DESC, word)::INTEGER AS rank,
       word, cnt, before
FROM r WHERE 6 * cnt > before QUALIFY rank <= 10
"""

WORD_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT {TOKENS_SQL_EXPR} AS t FROM socket_lines),
p AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM t WHERE len(t) > 1),
c AS (SELECT first, second, count(*)::DOUBLE AS a FROM p GROUP BY ALL),
m AS (SELECT *, sum(a) OVER (PARTITION BY first) AS r, sum(a) OVER (PARTITION BY second) AS c, sum(a) OVER () AS n FROM c),
g AS (SELECT first, second, a, r, c, n, 2 * (a * ln(a * n / (r * c))
        + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / (r * (n - c))) ELSE 0 END
        + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / ((n - r) * c)) ELSE 0 END
        + CASE WHEN n - r - c + a > 0 THEN (n - r - c + a) * ln((n - r - c + a) * n / ((n - r) * (n - c))) ELSE 0 END) AS score FROM m)
SELECT first, second, a::BIGINT AS cnt, score FROM g WHERE a * n > r * c AND score >= 10.83
"""

TOP_WORDS_PER_MINUTE_SQL = f"""
WITH c AS (
  SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, word, count(*)::BIGINT AS cnt
  FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, encode(word) ASC) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, word, cnt FROM r WHERE rank <= 10
"""

SLIDING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT epoch_us(ts) // 5000000 AS b, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines)
SELECT to_timestamp((b + o.i - 1) * 5) AS window_start, to_timestamp((b + o.i + 1) * 5) AS window_end,
       word, count(*)::BIGINT AS cnt
FROM t, (VALUES (0), (1)) o(i) GROUP BY ALL
"""

LATE_LINE_COUNTS_SQL = f"""
SELECT {_batch_end_sql('ts', 5)} AS batch_end, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE sent_at IS NOT NULL AND (epoch_us(ts) - epoch_us(sent_at)) / 1e6 > 60)::BIGINT AS late,
       count(*) FILTER (WHERE sent_at IS NULL)::BIGINT AS unknown,
       max((epoch_us(ts) - epoch_us(sent_at)) / 1e6)::DOUBLE AS max_lag_seconds
FROM socket_lines GROUP BY ALL
"""

EVENT_TIME_WORD_COUNTS_SQL = f"""
SELECT to_timestamp((epoch_us(sent_at) // 60000000) * 60) AS window_start, word, count(*)::BIGINT AS cnt
FROM (SELECT sent_at, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines WHERE sent_at IS NOT NULL)
GROUP BY ALL
"""

SPACE_TOKENS_SQL = f"""
SELECT seq, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS word
FROM (SELECT seq, {TOKENS_SQL_EXPR} AS tokens FROM socket_lines)
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH c AS (SELECT {_batch_end_sql('ts', 5)} AS batch_end, word, count(*)::BIGINT AS cnt
           FROM (SELECT ts, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines) GROUP BY ALL)
SELECT batch_end, word, (sum(cnt) OVER (PARTITION BY word ORDER BY batch_end))::BIGINT AS total FROM c
"""

VOCABULARY_GROWTH_SQL = f"""
WITH t AS (SELECT {_batch_end_sql('ts', 5)} AS batch_end, unnest({TOKENS_SQL_EXPR}) AS word FROM socket_lines),
f AS (SELECT word, min(batch_end) AS batch_end FROM t GROUP BY word),
n AS (SELECT batch_end, count(*)::BIGINT AS new_words FROM f GROUP BY batch_end)
SELECT batch_end, new_words, (sum(new_words) OVER (ORDER BY batch_end))::BIGINT AS vocabulary FROM n
"""
