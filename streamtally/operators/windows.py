"""Sliding windows built from per-slide partial aggregates.

A window of ``length`` seconds sliding by ``slide`` seconds is the union of ``length / slide``
consecutive slide-long batches. Additive measures are therefore aggregated once per batch and
key, and each partial row is then copied into the windows that hold its batch and summed again.
The raw rows are read and shuffled once; only the (much smaller) partial rows are duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timebox import shift


def expand_to_windows(
    partials: DataFrame,
    length: int,
    slide: int,
    keys: Sequence[str],
    values: Sequence[str],
    batch_end: str = "batch_end",
) -> DataFrame:
    """Sum slide-long partials (``batch_end, *keys, *values``) into sliding windows.

    Returns ``window_start, window_end, *keys, *values``.
    """
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    n = length // slide
    starts = F.array(*[shift(F.col(batch_end), -slide * (i + 1)) for i in range(n)])
    expanded = partials.select(F.explode(starts).alias("window_start"), *keys, *values)
    summed = expanded.groupBy("window_start", *keys).agg(*[F.sum(v).alias(v) for v in values])
    return summed.select(
        "window_start", shift(F.col("window_start"), length).alias("window_end"), *keys,
        *[F.col(v).cast("bigint").alias(v) for v in values],
    )
