"""Comparing each row with its predecessor in a long ordered sequence.

``lag`` over ``Window.partitionBy(group).orderBy(position)`` sends a whole group to one task;
a hot group (one partition of a log holding a third of all records) would then be sorted by a
single task. Here positions are cut into buckets of fixed width: ``lag`` runs per
``(group, bucket)``, and the first row of each bucket takes the last row of the nearest earlier
non-empty bucket, found on a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    groups: Sequence[str],
    position: str,
    value: str,
    out: str,
    bucket_width: int = 1_000_000,
    bucket_source: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``out`` = ``value`` of the row with the next-lower ``position`` in its group.

    ``position`` must be an integer column, unique within a group. The first row of a group
    gets null. ``bucket_source`` may give the same positions and values with repeats allowed
    (for example the raw rows ``df`` was de-duplicated from); the per-bucket last rows are then
    taken from it with a partial aggregate instead of recomputing ``df``.
    """
    groups = list(groups)
    b = "_bucket"
    rows = df.withColumn(b, F.floor(F.col(position) / F.lit(bucket_width)))
    source = rows if bucket_source is None else bucket_source.withColumn(
        b, F.floor(F.col(position) / F.lit(bucket_width))
    )
    in_bucket = Window.partitionBy(*groups, b).orderBy(position)
    rows = rows.withColumn("_lag", F.lag(value).over(in_bucket)).withColumn(
        "_first", F.lag(position).over(in_bucket).isNull()
    )
    last = source.groupBy(*groups, b).agg(
        F.max_by(F.col(value), F.col(position)).alias("_last")
    )
    buckets = Window.partitionBy(*groups).orderBy(b)
    carry = last.select(*groups, b, F.lag("_last").over(buckets).alias("_carry"))
    return (
        rows.join(carry, on=[*groups, b], how="inner")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
        .drop(b, "_lag", "_first", "_carry")
    )
