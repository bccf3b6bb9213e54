"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import shared_folder

T = TypeVar("T")
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Where the tables that ``saved`` returned lie.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Within this context, Spark hands so many rows at once to Python.

    Its default of 10,000 whole texts takes hundreds of megabytes outside the heap of each executor.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared folder and read back.

    This cuts the lineage (a lost executor costs no recomputation), and later plans see a plain
    scan of known size: Spark broadcasts it only below its own threshold, and splits a skewed
    partition of its joins, as no earlier partitioning is carried over.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def delete_saved(*tables: DataFrame) -> None:
    """Deletes tables that ``saved`` returned, once nothing that is still to be computed reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def once_per_process(key: str, make: Callable[[], T]) -> T:
    """``make()``, called once in each Python worker and then shared by the tasks it runs.

    Functions reach the workers by value, so module globals start anew with every task.
    """
    kept = sys.modules.setdefault("streamtally_worker", types.ModuleType("streamtally_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def free_process_objects() -> None:
    """Drops what ``once_per_process`` keeps in this worker.

    Spark goes on using a worker after the stage that filled it. Steps that need much memory of their own
    call this first; a later step that wants the objects makes them again.
    """
    sys.modules.pop("streamtally_worker", None)


def text_groups(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in groups of about ``chars`` characters, to bound the memory of a step."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
