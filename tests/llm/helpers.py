"""Rows that the tests of the corpus operators share. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, key int"


def documents(spark: SparkSession, texts: list, first_id: int = 0, source: str = "a") -> DataFrame:
    """A small corpus with extra columns whose names the operators use themselves."""
    rows = [(first_id + i, text, "en", source, len(text or ""), "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "a b c\td\r\n", "x " * 3000, "word" * 5000, "ΣΑΣ ½ 日本語 👍"]
