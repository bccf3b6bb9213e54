"""Near duplicates by b-bit MinHash: banded candidates, packed signatures, exact confirmation.

A set's minima under ``HASHES`` hash functions agree with another set's as often as the sets are
similar. Groups of ``ROWS`` minima are band keys; at a similarity of 0.85, a pair shares none of the
``BANDS`` keys once in two million times. Of each minimum only ``2`` bits are kept, packed into bit
planes, so a pair's similarity can be estimated with a few bit counts. Minima that differ agree in
these bits by chance once in four times, and the estimate is corrected for that. Pairs whose estimate is
more than ``SPREAD`` standard deviations too low are ruled out. So are those whose sets differ too much by a
512-bit parity sketch, which never overstates the difference: it settles the many copies of one text that
are nearly, but not quite, similar enough. The others are decided by their full sets.

A frequent key never leads to all pairs of its group at once. Equal sets are one node. In the first
rounds a node is compared with one random member of its group, and links join components, so that a
group of near copies becomes one; then the pairs that are left between components follow.

Rules: words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text with fewer
words than a shingle is one shingle. A null text, or one without words, is linked to nothing. Rows with
equal ids count as one document; a null id is never the smallest of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bit_filter import BitFilter
from streamtally.llm.components import components
from streamtally.llm.jaccard_join import SKETCH, parity
from streamtally.llm.shingles import byte_groups, mixed, shingle_sets
from streamtally.llm.tables import documents, free_process_objects, saved

HASHES, BANDS, ROWS = 128, 25, 5
SPREAD = 5
SHINGLE_WORDS, PERCENT = 5, 85
PIVOT_ROUNDS = 2

#: Two planes of 128 bits: the lowest bit of each minimum, and the one above it.
PLANES = ["low0", "low1", "high0", "high1"]
SIGNATURE = [*PLANES, *SKETCH]
_FACTORS = (mixed(np.arange(1, HASHES + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mixed(np.arange(HASHES + 1, 2 * HASHES + 1)) >> np.uint64(32)).astype(np.uint32)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each set (none is empty), its smallest value under each hash function."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.column_stack([np.minimum.reduceat(values * f + o, starts) for f, o in zip(_FACTORS, _OFFSETS)])


def packed(found: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, as the four numbers of ``PLANES``."""
    bits = mixed(found)
    planes = [np.packbits((bits >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1) for p in (0, 1)]
    return np.hstack(planes).view(np.int64)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each group of ``ROWS`` minima."""
    rows = mixed(found[:, : BANDS * ROWS].astype(np.uint64) + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
    return mixed(rows.reshape(len(found), BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of shingles, the ``node`` of its set, the packed signature and band keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_process_objects()
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1)):
                sets = list(shingle_sets(texts, words))
                sizes = np.array([len(s) for s in sets])
                has = np.flatnonzero(sizes)
                nodes, planes = np.zeros(len(sets), np.int64), np.zeros((len(sets), len(PLANES)), np.int64)
                keys, sketches = np.empty((0, BANDS), np.int64), np.array([parity(s) for s in sets])
                if len(has):
                    full = [sets[i] for i in has]
                    nodes[has] = mixed(np.array([mixed(s).sum(dtype=np.uint64) for s in full])).view(np.int64)
                    found = minima(full)
                    planes[has], keys = packed(found), band_keys(found)
                ends = np.cumsum(np.append(0, np.where(sizes > 0, BANDS, 0)))
                columns = [batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()), pa.array(nodes, mask=sizes == 0)]
                columns += [pa.array(np.ascontiguousarray(part)) for part in np.hstack([planes, sketches]).T]
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", *SIGNATURE, "keys"])
                start += len(texts)

    signature = ", ".join(f"{part} long" for part in SIGNATURE)
    return docs.mapInArrow(profile, f"doc_id long, n_shingles long, node long, {signature}, keys array<long>")


def estimate(x: str, y: str) -> Column:
    """The similarity of two signatures, corrected for minima whose low bits agree by chance."""
    low, high = ([F.col(f"{x}.{p}{i}").bitwiseXOR(F.col(f"{y}.{p}{i}")) for i in (0, 1)] for p in ("low", "high"))
    differ = sum(F.bit_count(a.bitwiseOR(b)) for a, b in zip(low, high))
    return 1 - differ / F.lit(HASHES * 0.75)


def likely(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and signatures of two nodes leave a link possible."""
    agree = 0.25 + 0.75 * percent / 100
    lowest = percent / 100 - SPREAD * (agree * (1 - agree) / HASHES) ** 0.5 / 0.75
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differ = sum(F.bit_count(F.col(f"{x}.{part}").bitwiseXOR(F.col(f"{y}.{part}"))) for part in SKETCH)
    fits = (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differ <= (100 - percent) * (a + b))
    return fits & (estimate(x, y) >= lowest)


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full sets are similar enough."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1)):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), sets], ["doc_id", "shingles"])
                start += len(texts)

    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node"))
    texts = BitFilter.of(ends, "doc_id").possible(docs, "doc_id").select("doc_id", "text")
    sets = texts.mapInArrow(read, "doc_id long, shingles array<long>").join(ends, "doc_id")
    sets = saved(sets.select("node", "shingles").dropDuplicates(["node"]))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``component``) after ``links`` have joined components."""
    ends = [labels.select(F.col("node").alias(n), F.col("component").alias(f"{n}_in")) for n in ("a", "b")]
    joined = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
    moved = components(joined).select(F.col("node").alias("component"), F.col("component").alias("new"))
    return saved(labels.join(moved, "component", "left").select("node", F.coalesce("new", "component").alias("component")))


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that a document reaches by links, its own included; the
    document with that id is kept.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = saved(profiles(docs, words))
    nodes = saved(found.where("node is not null").groupBy("node", "n_shingles", *SIGNATURE).agg(F.min("doc_id").alias("doc_id")))
    keyed = found.where("node is not null").select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    # Only keys that several nodes have are shuffled again.
    members = saved(BitFilter.of(saved(shared.select("key")), "key").possible(keyed, "key").distinct())
    labels = nodes.select("node", F.col("node").alias("component"))
    facts = nodes.drop("doc_id")
    for turn in range(PIVOT_ROUNDS + 1):
        order = F.xxhash64("node", "key", F.lit(turn))
        groups = saved(
            members.join(labels, "node").groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("node", order).alias("pivot"))
            .where("low < high").select("key", "pivot")
        )
        if not groups.head(1):
            break  # every group lies within one component
        members = saved(members.join(groups.select("key"), "key"))
        placed = labels.join(facts, "node")
        apart = F.col("x.component") != F.col("y.component")
        if turn < PIVOT_ROUNDS:
            met = members.join(groups, "key").where("node <> pivot").select("node", "pivot").distinct()
            pairs = met.join(placed.alias("x"), "node").join(placed.withColumnRenamed("node", "pivot").alias("y"), "pivot")
            pairs = pairs.where(apart & likely("x", "y", percent)).select("node", "pivot")
            # A node that meets several pivots needs no more than two of them in a round.
            pairs = pairs.groupBy("node").agg(F.array(F.min("pivot"), F.max("pivot")).alias("pivots"))
            pairs = pairs.select(F.col("node").alias("a"), F.explode("pivots").alias("b"))
        else:
            full = saved(members.join(placed, "node"))
            same = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
            pairs = full.alias("x").join(full.alias("y"), same & apart & likely("x", "y", percent))
            pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        labels = merged(labels, confirmed(pairs, nodes, docs, words, percent))
    smallest = labels.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = saved(labels.join(smallest, "component").select("node", "component_id"))
    component = F.coalesce("component_id", "doc_id")
    return found.join(ids, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")
    )


def document_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of ``documents``: five-word shingles, a similarity of 85 % or more."""
    return near_duplicates(documents(spark, folder))
