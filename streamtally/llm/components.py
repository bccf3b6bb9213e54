"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (alternating star contraction).

    The large star links the larger neighbours of a node, the small one the smaller ones and itself.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    sides = down.union(down.select("b", "a")) if large else down
    low = saved(sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
    joined = sides.join(low, "a")
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
    return saved(linked.where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` (``a``, ``b``) that are not the smallest
    of their component. The number of rounds grows with the logarithm of the longest chain."""
    edges, before = saved(edges.where("a <> b").distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = _star(_star(edges, large=True), large=False), now
