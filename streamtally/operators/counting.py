"""Token expansion and counting.

Counting is always a ``groupBy(...).agg(count)``: Spark plans a partial (map-side) aggregate
before the shuffle, so a word that makes up a third of all tokens is already collapsed to one
row per input partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import split_tokens


def explode_tokens(
    df: DataFrame,
    line: str | Column = "value",
    delimiter: str = " ",
    keep: Sequence[str | Column] = (),
    with_pos: bool = False,
    word: str = "word",
) -> DataFrame:
    """One row per token of ``line``: the ``keep`` columns, optionally ``pos``, and ``word``."""
    line_col = F.col(line) if isinstance(line, str) else line
    tokens = split_tokens(line_col, delimiter)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", word))
    return df.select(*keep, F.explode(tokens).alias(word))


def count_rows(df: DataFrame, keys: Sequence[str | Column], name: str = "cnt") -> DataFrame:
    """Number of rows per distinct ``keys`` as a bigint column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
