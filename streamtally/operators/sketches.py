"""Bounded-memory estimates: distinct counts and frequent items.

* Distinct counts use Spark's HyperLogLog sketch aggregate (``hll_sketch_agg``). Each group
  keeps a sketch of 2^lg_k registers whatever its size; partial sketches are merged after the
  shuffle. While a sketch holds few values it stores them as a list, so small counts are exact.
* Frequent items use two passes. Pass one summarises every input partition on its own: a word
  is kept as a candidate when it makes up at least ``phi`` of that partition's tokens. A word
  with ``phi`` of all tokens must reach ``phi`` in at least one partition (otherwise its total
  would fall short), so no heavy word is missed, and each partition contributes at most
  ``1 / phi`` candidates. Pass two counts the candidates exactly with a semi-join (broadcast
  when the candidate set is small, as it is in practice), so the reported counts carry no
  error; they satisfy any error bound ``eps``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import computed_once

DEFAULT_LG_K = 12


def approx_distinct(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``col`` in a group (relative error
    about ``1.04 / sqrt(2^lg_k)``: 1.6 % for the default).

    The sketch skips empty strings, so every value gets the same one-character prefix first;
    the prefix keeps distinct values distinct and makes the empty string count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), col.cast("string")), lg_k))


def _local_frequent(threshold: float):
    """Per input partition: the words making up at least ``threshold`` of its tokens, and one
    row with a null word carrying the partition's token total."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        total = 0
        for batch in batches:
            words = batch.column(0)
            total += len(words)
            vc = pc.value_counts(words)
            partials.append(pa.table({"word": vc.field("values"), "n": vc.field("counts")}))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([None], pa.string()), "local": pa.array([total], pa.int64())}
        )
        if not partials or total == 0:
            return
        counts = pa.concat_tables(partials).group_by("word").aggregate([("n", "sum")])
        keep = counts.filter(pc.greater_equal(counts["n_sum"], threshold * total))
        yield from keep.select(["word", "n_sum"]).rename_columns(["word", "local"]).to_batches()

    return summarise


def frequent_items(tokens: DataFrame, phi: float, eps: float, word: str = "word") -> DataFrame:
    """Words that make up at least ``phi`` of all rows of ``tokens``, with their exact counts.

    Returns ``word, est``. Every word with count ``>= phi * N`` is reported and no other, and
    ``est`` is exact, so it lies within any allowed error ``eps``. Memory per task is bounded
    by the distinct words of one input partition. The summaries (candidates plus one total row
    per partition) are materialised once, so the tokens are read twice in all: once to
    summarise, once to recount the candidates.
    """
    if not 0 <= eps < phi <= 1:
        raise ValueError("need 0 <= eps < phi <= 1")
    words = tokens.select(F.col(word).alias("word")).where(F.col("word").isNotNull())
    summaries = computed_once(words.mapInArrow(_local_frequent(phi), "word string, local long"))
    total = summaries.where(F.col("word").isNull()).agg(F.sum("local")).first()[0] or 0
    candidates = summaries.where(F.col("word").isNotNull()).select("word").distinct()
    exact = (
        words.join(candidates, on="word", how="left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("est"))
    )
    return exact.where(F.col("est") >= F.lit(phi * total))
