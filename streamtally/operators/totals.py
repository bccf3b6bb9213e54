"""Totals per key, joined to many rows.

A join shuffles all rows by their key, and those of a hot key to one task. Keys that hold a fair share
of everything are few at any data size, though: at most ``FREQUENT`` have a ``FREQUENT``-th of it each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 100_000


def join_totals(rows: DataFrame, totals: Sequence[DataFrame], whole: int) -> DataFrame:
    """``rows`` with the total of each key, from tables of a key and its total that add up to ``whole``.

    The totals of frequent keys are broadcast, so rows with frequent keys only are not shuffled.
    """
    looked_up = rows
    for table in totals:
        key, total = table.columns
        looked_up = looked_up.join(F.broadcast(table.where(F.col(total) >= whole / FREQUENT)), key, "left")
    complete = reduce(and_, (F.col(table.columns[1]).isNotNull() for table in totals))
    others = looked_up.where(~complete).select(*rows.columns)
    for table in totals:
        others = others.join(table, table.columns[0])
    return looked_up.where(complete).unionByName(others)
