"""Jobs over a bounded text corpus (``documents``) and over text staged in numbered batches.

A document's text is split into lines at every line feed; a null text gives no lines. Lines
are tokenised with the JVM split rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import split_lines, split_tokens
from ..operators import blocklist as bl
from ..operators.counting import count_rows, explode_tokens
from ..operators.running import running_total
from ..sources.tables import read_table

# Words dropped from staged document batches.
DOCUMENT_BLOCKLIST = ["a", "b", "c", "the"]


def document_lines(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of each document's ``text`` (column ``value``)."""
    return documents.select(*keep, F.explode(split_lines(F.col("text"))).alias("value"))


def document_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated words over all lines of all documents."""
    return count_rows(explode_tokens(document_lines(read_table(spark, folder, "documents"))), ["word"])


def staged_token_counts(lines: DataFrame, batch: str = "batch", delimiter: str = "_") -> DataFrame:
    """``batch, word, cnt`` for lines staged in numbered batches."""
    return count_rows(explode_tokens(lines, delimiter=delimiter, keep=[batch]), [batch, "word"])


def staged_dropped_totals(lines: DataFrame, blocklist: DataFrame, batch: str = "batch") -> DataFrame:
    """``batch, dropped, dropped_total`` for lines staged in numbered batches.

    Every batch with a line appears; ``dropped`` counts blocked token occurrences.
    """
    tokens = lines.select(batch, F.explode_outer(split_tokens(F.col("value"))).alias("word"))
    per_batch = bl.flag_blocked(tokens, blocklist).groupBy(batch).agg(
        F.sum(F.col("is_blocked").cast("bigint")).alias("dropped")
    )
    return running_total(per_batch, batch, "dropped", "dropped_total", block_seconds=1 << 20).select(
        batch, "dropped", "dropped_total"
    )


DOCUMENT_WORD_COUNTS_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS value FROM documents)
SELECT word, count(*)::BIGINT AS cnt FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM l)
GROUP BY word
"""
