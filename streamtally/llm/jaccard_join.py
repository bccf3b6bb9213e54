"""Similarity join on word shingles with partition signatures (PartEnum), and its components.

The texts' shingle sets are put into bands of similar size. Two linked sets of a band differ in at
most ``k`` shingles. With the hash domain of shingles cut into ``k + s`` partitions, they therefore
agree on at least ``s`` partitions. Each partition that isn't empty gives a signature, and so do the
empty ones of a set that has more than ``s - 2``. So linked sets share two signatures or more. As ``s``
grows with ``k``, long sets rarely sign empty partitions, which unrelated texts have in common. A set
also signs the next band, as its partner may be a little larger.

Signatures only find candidates. Few of the pairs in a large group are compared:

* sets that are equal are one node, whatever the number of copies;
* signatures that the same nodes share are one group, as near copies have most of theirs in common;
* in each of the first rounds, a node meets a random member of each of its larger groups. Of those
  outside its component, the most similar one and another are compared, and true links join
  components. Groups of near copies become one;
* then all pairs that are left between components and share two signatures are compared.

A 512-bit parity sketch of each set bounds the difference of a pair from below, so most pairs are
ruled out within the join. For long texts, the numbers of shingles in 128 bins give a sharper bound.
The pairs that are left are decided by their exact sets.

Rules: words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text with
fewer words than a shingle is one shingle. A null text, or one without words, is linked to nothing.
Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bit_filter import BitFilter
from streamtally.llm.components import components
from streamtally.llm.shingles import byte_groups, mixed, shingle_sets
from streamtally.llm.tables import delete_saved, documents, free_process_objects, saved

SKETCH = [f"s{i}" for i in range(8)]
PIVOT_ROUNDS = 3
#: Groups of so many nodes take part in the first rounds.
LARGE_GROUP = 10
SHINGLE_WORDS, PERCENT = 4, 85
#: Bytes of text that a task turns into sets at once.
GROUP_BYTES = 1_000_000


class Signer:
    """Signatures of shingle sets for a Jaccard similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0, 1]

    def band(self, size: int) -> int:
        """The band of a set: linked sets are in one band or in neighbouring ones."""
        while self.tops[-1] < size:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        own, found = self.band(len(shingles)), [np.empty(0, np.uint64)]
        self.band(self.tops[own] + 1)
        for band in (own, own + 1):
            # 100 * (a + b - d) >= percent * (a + b + d), for sizes a and b and difference d
            most = (100 - self.percent) * 2 * self.tops[band] // (100 + self.percent)
            if not most:
                continue  # linked sets are equal, and so one node
            spare = 3 + most // 8
            parts = np.uint64(most + spare)
            part = (shingles % parts).astype(np.int64)
            order = np.argsort(part, kind="stable")
            filled, starts = np.unique(part[order], return_index=True)
            sums = np.add.reduceat(mixed(shingles[order]), starts)
            found.append(mixed(sums + mixed(filled + band * 1_000_003)))
            empty = np.setdiff1d(np.arange(int(parts)), filled)
            if len(empty) > spare - 2:
                found.append(mixed(mixed(empty + band * 1_000_003) + np.uint64(1)))
        return np.concatenate(found)


def parity(shingles: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of shingles falls on each."""
    bits = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % 512, minlength=512) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def bin_sizes(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of 128 bins."""
    bins = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % 128, minlength=128)
    return np.minimum(bins, 32767).astype(np.int16)


def profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its number of shingles, the ``node`` of its set, sketch and signatures."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_process_objects()
        signer = Signer(percent)
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1), GROUP_BYTES):
                sizes, nodes, sketches, bins, signatures = [], [], [], [], []
                for found in shingle_sets(texts, words):
                    sizes.append(len(found))
                    nodes.append(int(mixed(np.array([mixed(found).sum(dtype=np.uint64)])).view(np.int64)[0]) if len(found) else None)
                    sketches.append(parity(found))
                    bins.append(bin_sizes(found))
                    signatures.append(signer.signatures(found).view(np.int64) if len(found) else np.empty(0, np.int64))
                ends = np.cumsum([0, *map(len, signatures)])
                columns = [batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
                columns += [pa.array(column) for column in np.ascontiguousarray(np.array(sketches).T)]
                columns.append(pa.array(bins, pa.list_(pa.int16())))
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signatures))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", *SKETCH, "bins", "signatures"])
                start += len(texts)

    sketch = ", ".join(f"{s} long" for s in SKETCH)
    return docs.mapInArrow(profile, f"doc_id long, n_shingles long, node long, {sketch}, bins array<short>, signatures array<long>")


def distinct_groups(members: DataFrame) -> DataFrame:
    """``members`` (``node``, ``signature``) with one signature for each group of two nodes or more.

    ``weight`` is the number of signatures that exactly these nodes share.
    """
    nodes = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"nodes{i}") for i in range(2)]
    groups = members.groupBy("signature").agg(*nodes, F.count("*").alias("size")).where("size > 1")
    groups = groups.groupBy("nodes0", "nodes1", "size").agg(F.min("signature").alias("signature"), F.count("*").alias("weight"))
    return members.join(groups.select("signature", "weight"), "signature")


def _difference() -> Column:
    """In how many bits the sketches of the nodes ``x`` and ``y`` differ."""
    return sum(F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH)


def _near(percent: int) -> Column:
    """Whether sizes and sketches of the nodes ``x`` and ``y`` leave a link possible."""
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    least, most = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (100 * least >= percent * most) & ((100 + percent) * _difference() <= (100 - percent) * both)


def _true_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose exact sets are similar enough."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1), GROUP_BYTES):
                sets = pa.array([found.view(np.int64) for found in shingle_sets(texts, words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), sets], ["doc_id", "shingles"])
                start += len(texts)

    x, y = (nodes.select(F.col("node").alias(n), F.struct("n_shingles", "bins").alias(f"of_{n}")) for n in ("a", "b"))
    differ = F.expr("aggregate(zip_with(of_a.bins, of_b.bins, (p, q) -> abs(int(p) - int(q))), 0, (total, n) -> total + n)")
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("of_a.n_shingles") + F.col("of_b.n_shingles"))
    pairs = saved(pairs.join(x, "a").join(y, "b").where(possible).select("a", "b"))
    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node"))
    # Only texts that may be needed are shuffled, and of these only the sets.
    possible = BitFilter.of(ends, "doc_id").possible(docs, "doc_id")
    by_id = possible.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles array<long>")
    sets = saved(by_id.join(ends, "doc_id").select("node", "shingles").dropDuplicates(["node"]))
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(
    docs: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that a document reaches by links, its own included.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = saved(profiles(docs, words, percent))
    nodes = saved(
        found.where("node is not null").groupBy("node", "n_shingles", *SKETCH, "bins").agg(F.min("doc_id").alias("doc_id"))
    )
    signed = found.select("node", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = saved(shared.select("signature"))
    # The filter spares the shuffle the signatures that one node alone has: nearly all of them.
    every = saved(BitFilter.of(shared, "signature").possible(signed, "signature").distinct())
    members = saved(distinct_groups(every))
    delete_saved(every)
    labels = nodes.select("node", F.col("node").alias("component"))
    for turn in range(PIVOT_ROUNDS + 1):
        placed = members.join(labels, "node") if turn else members.withColumn("component", F.col("node"))
        # A random order for each signature and round; the smallest member is the pivot.
        salt = F.xxhash64("signature", F.lit(turn))
        groups = saved(
            placed.groupBy("signature")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.col("node").bitwiseXOR(salt)).alias("pivot"), F.count("*").alias("size"))
            .where("low < high")
            .select("signature", F.col("pivot").bitwiseXOR(salt).alias("pivot"), "size")
        )
        if not groups.head(1):
            break  # every group lies within one component
        members = saved(members.join(groups.select("signature"), "signature"))
        info = labels.join(nodes.drop("bins", "doc_id"), "node")
        if turn < PIVOT_ROUNDS:
            large = groups.where(F.col("size") >= LARGE_GROUP)
            met = members.join(large, "signature").select("node", "pivot").where("node <> pivot").distinct()
            pairs = (
                met.join(info.alias("x"), "node").join(info.withColumnRenamed("node", "pivot").alias("y"), "pivot")
                .where(_near(percent) & (F.col("x.component") != F.col("y.component")))
                .groupBy("node").agg(F.min_by("pivot", _difference()).alias("nearest"), F.max("pivot").alias("other"))
                .select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array("nearest", "other"))).alias("b"))
            )
        else:
            full = saved(members.join(info, "node"))
            same = (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") < F.col("y.component"))
            pairs = full.alias("x").join(full.alias("y"), same & _near(percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), "x.weight")
            pairs = pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared")).where("shared > 1")
        pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = _true_links(pairs, nodes, docs, words, percent)
        ends = labels.withColumnRenamed("component", "end")
        joined = (
            links.join(ends.withColumnRenamed("node", "a").withColumnRenamed("end", "from"), "a")
            .join(ends.withColumnRenamed("node", "b").withColumnRenamed("end", "to"), "b")
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
        )
        moved = components(joined).select(F.col("node").alias("component"), F.col("component").alias("new"))
        labels = saved(
            labels.join(moved, "component", "left").select("node", F.coalesce("new", "component").alias("component"))
        )
    smallest = labels.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = saved(labels.join(smallest, "component").select("node", "component_id"))
    return found.join(ids, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those linked to a document with a smaller ``doc_id``."""
    dropped = near_duplicates(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(saved(dropped), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents: four-word shingles, a similarity of 85 % or more."""
    return near_duplicates(documents(spark, folder), SHINGLE_WORDS, PERCENT)
