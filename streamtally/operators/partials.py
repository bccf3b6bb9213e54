"""Per-partition partial sums for iterative fits, in one stage per step.

An iterative fit needs a few global sums per step (a gradient, a loss, per-cluster totals).
A DataFrame aggregate plans a partial and a final aggregation with an exchange between them:
two stages per step. Here each task reduces its cached partition to a short vector with NumPy
on Arrow batches, and only those vectors (one per partition) reach the driver, which adds
them up. The data is never moved; a step costs one single-stage job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PartialFn = Callable[[dict[str, np.ndarray]], np.ndarray]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    col = batch.column(name)
    if pa.types.is_list(col.type) or pa.types.is_large_list(col.type):
        if len(col) == 0:
            return np.zeros((0, 0))
        width = len(col[0]) if col[0].is_valid else 0
        return col.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(col), width)
    return col.to_numpy(zero_copy_only=False).astype(float)


def _runner(columns: Sequence[str], fn: PartialFn, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += np.asarray(fn({c: _column(batch, c) for c in columns}), dtype=float)
        yield pa.RecordBatch.from_pydict({"partial": pa.array([total.tolist()], type=pa.list_(pa.float64()))})

    return run


def partition_sums(df: DataFrame, columns: Sequence[str], fn: PartialFn, size: int) -> np.ndarray:
    """Sum over all rows of ``fn`` applied batch by batch; ``fn`` returns ``size`` numbers.

    ``fn`` receives a dict of NumPy arrays (list columns as 2-D arrays) for one Arrow batch
    and must return the batch's contribution to the sums.
    """
    rows = df.select(*columns).mapInArrow(_runner(list(columns), fn, size), "partial array<double>").collect()
    total = np.zeros(size)
    for r in rows:
        total += np.asarray(r["partial"], dtype=float)
    return total
