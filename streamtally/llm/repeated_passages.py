"""Remove passages that an earlier document holds already, by distributed prefix doubling.

Every byte position gets a rank: equal ranks mean equal strings from there on. The rank of a string of
twice the length comes from a pair of ranks, ``offset`` bytes apart. Spark compares ranks across
documents three times, and each time drops the positions whose string no other document holds:

* at ``FIRST`` bytes, for one position in each window of a passage's length: the one with the smallest
  rank. Equal passages pick the same one, so none is missed, and about one position in 14 is shuffled;
* at ``SECOND`` bytes, in the same way. Neighbouring positions with the same first pick form a segment.
  Equal segments are one from here on, and go on only if others with the same pick differ from them;
* at the full length, for each position that is left.

Of equal texts only the one with the smallest id takes part; the others, if long enough, go whole.

Rules: a null text counts as empty. Matches never cross texts. Rows with equal ids count as one
document, so they don't repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bit_filter import BitFilter
from streamtally.llm.shingles import BYTE_VALUE, byte_groups, mixed
from streamtally.llm.tables import delete_saved, documents, saved

LENGTH = 50
#: Bytes of the strings that are compared first.
FIRST = 24
#: Bytes of those compared next.
SECOND = 40


def longer_ranks(ranks: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Ranks for strings of ``wanted`` bytes, from those for ``size`` bytes, by doubling."""
    while size < wanted:
        offset = min(size, wanted - size)
        factor = mixed(np.array([size])) | np.uint64(1)
        ranks = ranks[: max(0, len(ranks) - offset)] * factor + ranks[offset:]
        size += offset
    return mixed(ranks)


def text_ranks(text: bytes, size: int) -> np.ndarray:
    """A rank for the ``size`` bytes from each position on."""
    return longer_ranks(BYTE_VALUE[np.frombuffer(text, np.uint8)], 1, size)


def smallest_ranks(ranks: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` neighbouring ranks."""
    size = 1
    while size < window and len(ranks):
        offset = min(size, window - size)
        ranks = np.minimum(ranks[: max(0, len(ranks) - offset)], ranks[offset:])
        size += offset
    return ranks


def first_picks(text: bytes, length: int) -> np.ndarray:
    """The picks of the text's segments, without those that repeat the one before."""
    size = min(FIRST, length)
    picks = smallest_ranks(text_ranks(text, size), length - size + 1)
    return picks[np.flatnonzero(np.append(True, picks[1:] != picks[:-1])[: len(picks)])].view(np.int64)


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The text's positions in segments: start, number of positions, pick, and a hash of its strings."""
    size = min(FIRST, length)
    ranks = text_ranks(text, size)
    picks = smallest_ranks(ranks, length - size + 1)
    if not len(picks):
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.append(True, picks[1:] != picks[:-1]))
    sizes = np.diff(np.append(starts, len(picks)))
    if sizes.max() > length:
        # A long run of one character has the same pick throughout; it is cut at every ``length`` positions.
        place = np.arange(len(picks)) - np.repeat(starts, sizes)
        starts = np.flatnonzero(place % length == 0)
        sizes = np.diff(np.append(starts, len(picks)))
    # The first and the last string of a segment cover all of its bytes.
    strings = sizes.astype(np.uint64)
    for n, offset in enumerate([*range(0, length - size, size), length - size]):
        for end, at in enumerate((starts, starts + sizes - 1)):
            strings = strings + mixed(ranks[at + offset] + np.uint64(2 * n + end))
    return starts.astype(np.int32), sizes.astype(np.int32), picks[starts].view(np.int64), mixed(strings).view(np.int64)


def _picked(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, pick)`` for all segments of all texts."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in byte_groups(batch.column(1), 1_000_000):
                found = [first_picks(text.as_buffer().to_pybytes(), length) for text in group]
                ids = np.repeat(batch.column(0).slice(start, len(group)).to_numpy(), [len(picks) for picks in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(found))], ["doc_id", "pick"])
                start += len(group)

    return texts.select("doc_id", "text").mapInArrow(pick, "doc_id long, pick long")


def _segmented(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, at, size, pick, segment)`` for all segments of all texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in byte_groups(batch.column(1), 1_000_000):
                found = [segments(text.as_buffer().to_pybytes(), length) for text in group]
                ids = np.repeat(batch.column(0).slice(start, len(group)).to_numpy(), [len(part[0]) for part in found])
                columns = [pa.array(ids, pa.int64()), *(pa.array(np.concatenate(column)) for column in zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "size", "pick", "segment"])
                start += len(group)

    return texts.select("doc_id", "text").mapInArrow(cut, "doc_id long, at int, size int, pick long, segment long")


def _position_ranks(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``(doc_id, segment, nth, pick, ranks)`` for the ``wanted`` segments, cut where the pick changes.

    ``ranks`` are those of the neighbouring positions from the segment's ``nth`` on.
    """
    size = min(SECOND, length)

    def rank(text: bytes, parts: pa.StructArray) -> list[np.ndarray]:
        starts, sizes, names = (parts.field(i).to_numpy() for i in range(3))
        first = np.cumsum(sizes) - sizes
        nth = np.arange(sizes.sum()) - np.repeat(first, sizes)
        ranks, at = text_ranks(text, size), np.repeat(starts, sizes) + nth
        picks, ranks = smallest_ranks(ranks, length - size + 1)[at], longer_ranks(ranks, size, length)[at]
        cuts = np.flatnonzero((nth == 0) | np.append(True, picks[1:] != picks[:-1]))
        names = np.repeat(names, sizes)[cuts]
        return [names, nth[cuts].astype(np.int32), picks[cuts].view(np.int64), np.diff(np.append(cuts, len(nth))), ranks.view(np.int64)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in byte_groups(batch.column(1), 1_000_000):
                parts = batch.column(2).slice(start, len(group))
                found = [rank(text.as_buffer().to_pybytes(), part.values) for text, part in zip(group, parts)]
                ids = np.repeat(batch.column(0).slice(start, len(group)).to_numpy(), [len(part[0]) for part in found])
                names, nth, picks, sizes, ranks = (np.concatenate(column) for column in zip(*found))
                ends = pa.array(np.cumsum(np.append(0, sizes)), pa.int32())
                columns = [*map(pa.array, (ids, names, nth, picks)), pa.ListArray.from_arrays(ends, pa.array(ranks))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "segment", "nth", "pick", "ranks"])
                start += len(group)

    parts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size", "segment")).alias("parts"))
    rows = texts.join(parts, "doc_id").select("doc_id", "text", "parts")
    return rows.mapInArrow(read, "doc_id long, segment long, nth int, pick long, ranks array<long>")


def _shared(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that two or more documents hold, with the ``first`` that does."""
    groups = rows.groupBy(column).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return saved(groups.where("first < last").select(column, "first"))


def repeated_positions(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, starts)``: ``size`` positions from each ``at`` on start a string of an earlier document."""
    texts = saved(texts)
    every = _segmented(texts, length)
    found = saved(BitFilter.of(_shared(_picked(texts, length), "pick"), "pick").possible(every, "pick"))
    # Each different segment, where it stands first.
    kinds = saved(found.groupBy("segment", "pick", "size").agg(F.min(F.struct("doc_id", "at")).alias("place")))
    differ = kinds.groupBy("pick").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).where("low < high")
    wanted = saved(kinds.join(differ.select("pick"), "pick").select("place.*", "size", "segment"))
    ranked = saved(_position_ranks(texts, wanted, length))
    delete_saved(texts, wanted)
    # Most of these strings stand in one document alone; the filters spare them the shuffle.
    left = BitFilter.of(_shared(ranked, "pick"), "pick").possible(ranked, "pick")
    left = left.select("doc_id", "segment", "nth", F.posexplode("ranks").alias("more", "rank"))
    left = left.select("doc_id", "segment", (F.col("nth") + F.col("more")).alias("nth"), "rank")
    ranks = _shared(left, "rank")
    single = BitFilter.of(ranks, "rank").possible(left, "rank").join(ranks, "rank").where("first < doc_id").select("doc_id", "segment", "nth")
    single = found.join(single, ["doc_id", "segment"]).select("doc_id", (F.col("at") + F.col("nth")).alias("at"), F.lit(1).alias("size"))
    whole = found.join(kinds.select("segment", F.col("place.doc_id").alias("first")), "segment").where("first < doc_id")
    starts = whole.select("doc_id", "at", "size").unionByName(single)
    starts = saved(starts.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("starts")))
    delete_saved(found, kinds, ranked)
    return starts


def covered_runs(at: np.ndarray, sizes: np.ndarray, length: int) -> list[int]:
    """Starts and ends of the maximal runs of bytes covered by strings from ``sizes`` positions at each ``at`` on."""
    if not len(at):
        return []
    order = np.argsort(at)
    at, ends = at[order], np.maximum.accumulate((at + sizes)[order] - 1 + length)
    new = np.append(True, at[1:] > ends[:-1])
    return np.column_stack([at[new], ends[np.append(new[1:], True)]]).ravel().tolist()


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    named = docs.withColumn("sha", F.unhex(F.sha2("text", 256)))
    groups = saved(named.groupBy("sha").agg(F.min("doc_id").alias("first")))
    one_each = groups.groupBy("first").agg(F.min("sha").alias("sha"))
    texts = named.join(one_each, "sha").where("doc_id = first").select("doc_id", "text")
    # Ids and positions meet first, so that whole texts are shuffled once.
    placed = named.select("doc_id", "sha").distinct().join(groups, "sha").join(repeated_positions(texts, length), "doc_id", "left")
    placed = saved(placed.where("first < doc_id or starts is not null"))
    every = F.array(F.struct(F.lit(0).alias("at"), (F.octet_length("text") - length + 1).alias("size")))
    whole = F.when((F.col("first") < F.col("doc_id")) & (F.octet_length("text") >= length), every)
    found = named.join(placed, ["doc_id", "sha"], "left").select("doc_id", "text", F.coalesce(whole, "starts", F.slice(every, 1, 0)).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                runs = covered_runs(*(starts.values.field(i).to_numpy() for i in range(2)), length)
                ends = [0, *runs, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), len(runs) // 2, kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])], names)

    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each whole text of ``documents`` without passages of 50 bytes seen earlier."""
    rest = without_repeats(documents(spark, folder))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
