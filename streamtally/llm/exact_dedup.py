"""Exact de-duplication: a two-pass Bloom filter decides which hashes have to be shuffled.

The first pass hashes every text to two bits of a blocked Bloom filter and keeps the bits that
were hit more than once. The second pass looks every text up: a text of which either bit was hit
only once is certainly unique and passes straight through; only the hashes of the others are
grouped. False positives cost a little shuffle and never change the result.

Rules: a null text counts as empty; texts are equal when identical; of equal texts the row with
the largest id stays (a null id loses to any other), and of rows equal in id and text, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bit_filter import BitFilter
from streamtally.llm.tables import documents, saved


def with_repeat_flag(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` and ``maybe_repeated``: false only where no other row has the same ``column``."""
    bitmaps = BitFilter.of_repeats(rows, column)
    return bitmaps.flagged(rows, column, "maybe_repeated")


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    hashed = saved(
        with_repeat_flag(texts, "text").select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), "maybe_repeated", F.monotonically_increasing_id().alias("row")
        )
    )
    unique = hashed.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    candidates = hashed.where("maybe_repeated").select("doc_id", "sha", "row")
    groups = saved(
        candidates.groupBy("sha").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    )
    repeated = candidates.join(groups, "sha").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "sha",
    )
    return unique.unionByName(repeated).withColumn("text_sha256", F.lower(F.hex("sha"))).drop("sha")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that may be repeated are reduced to one per text before the shuffle; all others are
    not shuffled.
    """
    text = F.coalesce(F.col(f"row.{text_column}"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("text", text)
    flagged = with_repeat_flag(rows, "text")
    unique = flagged.where("not maybe_repeated").select("row")
    best = (
        flagged.where("maybe_repeated")
        .groupBy(F.sha2("text", 256).alias("sha"))
        .agg(F.max_by("row", F.coalesce(F.col(f"row.{id_column}").cast("long"), F.lit(-(2**63)))).alias("row"))
    )
    return unique.unionByName(best.select("row")).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-duplicate report over the whole ``documents`` table."""
    return duplicate_report(documents(spark, folder))
