"""Choose documents whose words look like those of a target table (importance resampling).

Every run of up to ``max_words`` words is a feature, and its CRC-32 picks one of ``buckets`` buckets.
A document's weight is the mean, over its features, of the log ratio between a bucket's share in the
target and in the corpus. Documents are drawn without replacement by their weight plus Gumbel noise.

Texts are scanned with Aho-Corasick dictionaries. Each holds the distinct words of a group of texts,
bounded by delimiters on both sides, so a match is a whole word. A match emits the word's CRC and
length, from which the CRC of a run follows: ``crc(a + b)`` is the CRC of ``a``, moved on by the length
of ``b``, combined with the CRC of ``b``. Neither texts nor runs are hashed again.

Rules: words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. A null
text has no words; its weight is 0, and documents below ``min_words`` words are never drawn. A null id
counts as empty in the noise. Rows equal in id and text get ranks of their own.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.shingles import byte_groups
from streamtally.llm.tables import documents, saved
from streamtally.operators.order import numbered

MAX_WORDS, BUCKETS = 1, 10_000
PERCENT, MIN_WORDS, SEED = 10, 20, 2024

#: Bytes as words see them: lower case, and a space for every delimiter.
_FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def _moved_on() -> list[np.ndarray]:
    """For each power of two, what so many zero bytes after a text do to its CRC-32, by byte of the CRC."""
    low = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        low = (low >> 1) ^ np.where(low & 1, np.uint32(0xEDB88320), np.uint32(0))
    steps = [np.array([low, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])]
    while len(steps) < 32:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_STEPS = _moved_on()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts in a row, from the CRC of each and the length of the right one."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> bit & 1, _apply(_STEPS[bit], left), left)
    return left ^ right


@dataclass
class Features:
    """CRCs of all features of a group of texts, the text of each, and the words per text."""

    crc: np.ndarray
    text: np.ndarray
    n_words: np.ndarray


def features(texts: list[bytes], max_words: int) -> Features:
    """Scans ``texts`` with a dictionary of their words."""
    joined = (b" " + b" ".join(texts) + b" ").translate(_FOLDED)
    words = list(set(joined.split()))
    if not words:
        return Features(np.empty(0, np.uint32), np.empty(0, np.int64), np.zeros(len(texts), np.int64))
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", number)
    dictionary.make_automaton()
    matches = dictionary.iter(joined.decode("latin-1"))
    last, number = np.fromiter(itertools.chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])[:-1]
    text = np.searchsorted(starts, last - 1, "right") - 1
    crc = np.array([zlib.crc32(word) for word in words], np.uint32)[number]
    further = np.array([zlib.crc32(b" " + word) for word in words], np.uint32)[number]
    length = np.array([len(word) + 1 for word in words])[number]
    runs, places = [crc], [text]
    for more in range(1, max_words):
        crc = joined_crc(crc[:-1], further[more:], length[more:])
        whole = text[more:] == text[: len(text) - more]
        runs.append(crc[whole])
        places.append(text[more:][whole])
    return Features(np.concatenate(runs), np.concatenate(places), np.bincount(text, minlength=len(texts)))


def bucketed(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of all features of each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in byte_groups(batch.column(1), 4_000_000):
                found = features(group.cast(pa.binary()).to_pylist(), max_words)
                order = np.argsort(found.text, kind="stable")
                ends = np.cumsum(np.append(0, np.bincount(found.text, minlength=len(group))))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((found.crc[order] % buckets).astype(np.int32)))
                columns = [batch.column(0).slice(start, len(group)), pa.array(found.n_words), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "buckets"])
                start += len(group)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, buckets array<int>")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row per bucket at most
        totals[bucket] = n
    return totals


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in the target and the corpus."""
    t, s, size = target.astype(float), corpus.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weighted(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each row: the mean gain of its buckets."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(0, np.cumsum(gains[batch.column(2).flatten()]))
            n = batch.column(2).value_lengths().to_numpy()
            ends = np.cumsum(n)
            weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n, pa.int64()), pa.array(weight)], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    return found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(
    docs: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS, percent: int = PERCENT,
    min_words: int = MIN_WORDS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    The ``percent`` of the documents of ``min_words`` words or more that have the highest scores are
    drawn and ranked; ties go to the smaller id. All others have no rank.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    target = target.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Texts are scanned once; their buckets take less room than they do.
    found = saved(bucketed(docs, max_words, buckets))
    aims = bucketed(target.withColumn("doc_id", F.lit(0).cast("long")), max_words, buckets)
    gains = bucket_gains(bucket_counts(aims, buckets), bucket_counts(found, buckets))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296)
    noise = F.floor(F.lit(-1000) * F.log(-F.log(uniform)))
    scored = saved(weighted(found, gains).withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight").desc()]
    ranked = numbered(able, order, "rank", saved).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("n_words")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of ``documents``, drawn for likeness to the texts of ``benchmark``."""
    return resampled(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
