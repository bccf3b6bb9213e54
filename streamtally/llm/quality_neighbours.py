"""Quality scores by a vote of the nearest labelled documents in a latent space.

Terms are triples of neighbouring character classes (letters by case, digits, white space and each
frequent punctuation mark by itself), and repeated words. They describe how a text is built in any
language. A truncated singular value decomposition of the labelled texts' weighted terms gives the
latent space. The labelled vectors are broadcast, and each document's cosines with all of them are
computed in blocks; the nearest vote with their similarity as weight.

Rules: a null text counts as empty. Texts without terms get the share of good labels as score. Every row
is scored, repeated ones too. Which of equally near labelled documents vote is arbitrary but fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.shingles import byte_groups, word_hashes
from streamtally.llm.tables import documents

#: Labelled documents to learn from, at most; they are drawn by a hash of their id.
MAX_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3

#: Punctuation marks that are classes of their own.
MARKS = "!#$%&*|.,"
CLASSES = 16
_CLASS = np.full(256, 15, np.int32)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[ord(" ")], _CLASS[ord("\n")] = 3, 4
_CLASS[[ord(mark) for mark in MARKS]] = range(5, 5 + len(MARKS))
TERMS = CLASSES**3 + 2
#: Texts that a task weighs at once; each takes a row of ``TERMS`` numbers.
GROUP_ROWS = 500


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row per text: the square roots of its relative term frequencies."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets, kinds = offsets - offsets[0], _CLASS[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    triples = kinds[:-2] * CLASSES**2 + kinds[1:-1] * CLASSES + kinds[2:] if len(kinds) > 2 else kinds[:0]
    inside = owner[:-2] == owner[2:] if len(kinds) > 2 else owner[:0].astype(bool)
    places = owner[: len(triples)][inside] * TERMS + triples[inside]
    counts = np.bincount(places, minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)
    counts /= np.maximum(1, counts.sum(axis=1, keepdims=True))
    words, first = word_hashes(texts)
    same = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    repeats = (same[first[1:]] - same[first[:-1]]) / np.maximum(1, np.diff(first))
    counts[:, -2], counts[:, -1] = repeats, (repeats > 0.2) * 0.1
    return np.sqrt(counts)


class Voters:
    """The labelled documents in their latent space."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray):
        used = (weights > 0).sum(axis=0)
        self.rarity = np.log((1 + len(weights)) / (1 + used)).astype(np.float32) + 1
        self.labels, self.prior = labels.astype(np.float32), float(labels.mean()) if len(labels) else 0.5
        scaled = self._scaled(weights)
        kept = np.flatnonzero(used > 1)
        values, vectors = np.linalg.eigh(scaled[:, kept].T @ scaled[:, kept])
        space = np.zeros((weights.shape[1], min(DIMENSIONS, len(kept))), np.float32)
        space[kept] = vectors[:, np.argsort(-values)[: space.shape[1]]]
        self.space = space
        self.vectors = self._latent(weights)

    def _scaled(self, weights: np.ndarray) -> np.ndarray:
        scaled = weights * self.rarity
        return scaled / np.maximum(1e-9, np.linalg.norm(scaled, axis=1, keepdims=True))

    def _latent(self, weights: np.ndarray) -> np.ndarray:
        latent = self._scaled(weights) @ self.space
        return latent / np.maximum(1e-9, np.linalg.norm(latent, axis=1, keepdims=True))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good labels among the nearest labelled documents."""
        if not len(self.labels) or not self.space.shape[1]:
            return np.full(len(weights), self.prior)
        cosines, count = self._latent(weights) @ self.vectors.T, min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 8
        total = votes.sum(axis=1)
        score = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 1e-9, score, self.prior), 0, 1)


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from at most ``MAX_LABELLED`` rows of ``labels`` (``doc_id``, ``quality``)."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1), rows=GROUP_ROWS):
                weights = term_weights(texts)
                terms = [np.flatnonzero(row) for row in weights]
                values = [row[places] for row, places in zip(weights, terms)]
                columns = [batch.column(0).slice(start, len(texts)), pa.array(terms, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, ["quality", "terms", "weights"])
                start += len(texts)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    rows = texts.mapInArrow(read, "quality int, terms array<int>, weights array<float>").toArrow()
    weights = np.zeros((len(rows), TERMS), np.float32)
    for i, (terms, values) in enumerate(zip(rows["terms"], rows["weights"])):
        weights[i, terms.values.to_numpy()] = values.values.to_numpy()
    return Voters(weights, rows["quality"].to_numpy())


def quality_scores(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)  # bounded by MAX_LABELLED

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(term_weights(texts)) for texts in byte_groups(batch.column(1), rows=GROUP_ROWS)]
            scores = np.concatenate(found).astype(np.float64) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every whole text of ``documents``; a fifth of the ids is never learned from."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    voters = learn(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = quality_scores(docs, voters)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
