"""Running totals over an ordered sequence of batches.

Inputs are already aggregated to one row per batch (and key), so their size grows with the
time span covered, not with the data volume.

* Keyed totals (per word, per operating system) use one window partitioned by the key: a key
  holds one row per batch in which it occurs, however many raw rows it had, and the window
  spills to disk if a key's history is long.
* A global total (no key) would put every batch in a single partition. There the sequence is
  cut into blocks (a day of batches by default): each block's total is computed in parallel, a
  window over the few block totals gives every block its starting offset, and a window
  partitioned by block adds the running sum inside it. The input is materialised once first,
  so the two passes over it do not recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import computed_once

DAY_SECONDS = 86_400


def running_total(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    keys: Sequence[str] = (),
    block_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over rows of the same ``keys`` up to ``order``.

    ``order`` is a timestamp column (blocks of ``block_seconds``) or an integer column (blocks
    of ``block_seconds`` consecutive values); rows with equal ``order`` share their total.
    """
    keys = list(keys)
    if keys:
        w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(w).cast("bigint"))
    return _blocked_running_total(computed_once(df), order, value, out, block_seconds)


def _blocked_running_total(df: DataFrame, order: str, value: str, out: str, block_seconds: int) -> DataFrame:
    blk = "_block"
    kind = dict(df.dtypes)[order]
    position = F.unix_seconds(F.col(order)) if kind.startswith("timestamp") else F.col(order)
    with_block = df.withColumn(blk, F.floor(position / F.lit(block_seconds)))
    block_sums = with_block.groupBy(blk).agg(F.sum(value).alias("_block_sum"))
    before = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select(blk, F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(blk).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = with_block.withColumn("_within", F.sum(value).over(within))
    return (
        summed.join(offsets, on=blk, how="inner")
        .withColumn(out, (F.col("_within") + F.col("_offset")).cast("bigint"))
        .drop(blk, "_within", "_offset")
    )
