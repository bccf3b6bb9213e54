"""Blocklist filtering.

The blocklist is the set of distinct words, matched exactly (case, spaces and accents count).
Spark broadcasts it if its size in bytes allows that, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def blocklist_set(blocked: DataFrame, column: str = "word") -> DataFrame:
    """The distinct non-null words of a blocklist table, as a one-column ``word`` frame."""
    words = blocked.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    return words


def words_frame(spark: SparkSession, words: list[str]) -> DataFrame:
    """A blocklist given as a list of words."""
    return spark.createDataFrame([(w,) for w in sorted(set(words))], "word string")


def kept(counts: DataFrame, blocklist: DataFrame, word: str = "word") -> DataFrame:
    """Rows of ``counts`` whose word is not on the blocklist."""
    return counts.join(blocklist.withColumnRenamed("word", word), on=word, how="left_anti").select(*counts.columns)


def blocked(counts: DataFrame, blocklist: DataFrame, word: str = "word") -> DataFrame:
    """Rows of ``counts`` whose word is on the blocklist."""
    return counts.join(blocklist.withColumnRenamed("word", word), on=word, how="left_semi").select(*counts.columns)


def flag_blocked(tokens: DataFrame, blocklist: DataFrame, word: str = "word") -> DataFrame:
    """``tokens`` with a boolean ``is_blocked`` column, via a left join to the blocklist."""
    marks = blocklist.select(F.col("word").alias(word), F.lit(True).alias("is_blocked"))
    return tokens.join(marks, on=word, how="left").select(
        *tokens.columns, F.coalesce(F.col("is_blocked"), F.lit(False)).alias("is_blocked")
    )
