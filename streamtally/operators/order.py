"""Numbering rows in a global order without sorting them all in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def numbered(
    df: DataFrame, order: Sequence[Column], out: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """``df`` with ``out`` = 1, 2, 3... in ``order``; rows equal in ``order`` are numbered arbitrarily.

    Rows are dealt to partitions by ranges of ``order`` and sorted there. A row's number is its place
    in its partition plus the rows of the partitions before. ``keep`` must compute its argument once
    and for all, as ranges are drawn from a sample.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = keep(placed.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(2**33 - 1) + F.col("_offset") + 1
    return placed.withColumn("_part", F.shiftright("_place", 33)).join(offsets, "_part").select(*df.columns, place.alias(out))
