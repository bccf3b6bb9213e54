"""Small helpers for tests: writing tiny tables and brute-force reference functions."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def write_table(spark: SparkSession, folder: str, name: str, rows: list, schema) -> None:
    """Write ``rows`` as table ``name`` (``folder/name.parquet``)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def jvm_split(line: str, delimiter: str) -> list[str]:
    """The JVM ``String.split`` rule for a one-character delimiter, written out plainly."""
    if line == "":
        return [""]
    parts = line.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts
