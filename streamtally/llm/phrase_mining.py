"""Find each language's strongest word phrases by best-first branch-and-bound growth.

A phrase of ``a`` occurrences is cut into a first part (``l`` occurrences) and the rest (``r``); its
score is ``2 * a / (l + r)`` in millionths, at the cut where that is lowest. So a phrase that begins with
prefix ``p`` scores at most ``2 * f(p) / (f(first word) + f(p))``, and likewise for a suffix and the
last word: the counts of shorter phrases bound the scores of all that can be grown from them.

Words and pairs are counted first. Then each language's frontier is expanded from the best bound
down to a floor: only phrases that may reach it are counted, with the phrases that hold one of them,
as those can displace it. Once ``limit`` phrases of a language score at least its floor, nothing outside the
frontier can be among the first ``limit``, ties included. Otherwise the floor sinks and growth goes on.

Tasks know the counted phrases from a table of flags by hash, of at most ``MAX_SLOTS`` bytes. Phrases that
share a slot may be counted needlessly; none is missed, and all counts are exact.

Rules: a null text counts as empty, a null language as ``und``. A-Z are lower-cased. Phrases don't go
beyond the characters in ``BREAKS``. Every row counts, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.shingles import BYTE_VALUE, byte_groups, mixed
from streamtally.llm.tables import documents, saved

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LIMIT, MIN_COUNT, MAX_WORDS = 2000, 30, 4
#: A phrase goes if a longer one has so many hundredths of its occurrences.
COVERED = 80
MAX_SLOTS = 2**24
FREQUENT, GROWS_ON, GROWS_BACK = 1, 2, 4

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)], _KIND[list(BREAKS)] = 1, 2


class Words:
    """The lower-cased words of a group of texts, with their hashes and the piece that each is in."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kind = _KIND[data]
        inside = kind == 0
        first = np.ones(len(data), bool)
        first[1:] = ~inside[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        first &= inside
        starts, heads = np.flatnonzero(first), np.flatnonzero(first[inside])
        letters = _LOWER[data[inside]]
        ends = np.append(heads, len(letters))
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.piece = np.cumsum(kind == 2)[starts] + self.text
        self.words = pa.Array.from_buffers(pa.large_string(), len(heads), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters.tobytes())])
        lengths = np.diff(ends)
        place = np.arange(len(letters)) - np.repeat(heads, lengths)
        values = BYTE_VALUE[letters] * (mixed(np.arange(1000, 1000 + lengths.max(initial=0))) | np.uint64(1))[place]
        self.hashes = mixed(np.add.reduceat(values, heads) + lengths.astype(np.uint64)) if len(heads) else np.empty(0, np.uint64)

    def phrase_hashes(self, words: int, salts: np.ndarray) -> np.ndarray:
        """A hash of the ``words`` words from each word on, and of ``salts``, one for each word."""
        count = max(0, len(self.hashes) - words + 1)
        total = salts[:count].copy()
        for i in range(words):
            total += mixed(self.hashes[i : i + count] * np.uint64(2 * i + 3))
        return mixed(total)


def _salts(langs: pa.Array) -> np.ndarray:
    """A hash for each language in ``langs``."""
    coded = langs.dictionary_encode()
    own = [int(mixed(np.array([int.from_bytes(lang.encode(), "little") % (2**61 - 1)]))[0]) for lang in coded.dictionary.to_pylist()]
    return np.array(own, np.uint64)[coded.indices.to_numpy()]


def flag_table(phrases: DataFrame, words: int) -> np.ndarray:
    """The column ``flags`` of ``phrases`` of ``words`` words, by the low bits of their hashes."""
    slots = 1 << int(min(MAX_SLOTS, 16 * phrases.count() + 1024)).bit_length() - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = Words(batch.column(1))
                firsts = np.searchsorted(found.text, np.arange(batch.num_rows))
                hashes = found.phrase_hashes(words, _salts(batch.column(0))[found.text])[firsts]
                yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(slots)).astype(np.int32)), batch.column(2)], ["slot", "flags"])

    placed = phrases.select("lang", "phrase", F.col("flags").cast("tinyint")).mapInArrow(place, "slot int, flags byte")
    rows = placed.groupBy("slot").agg(F.bit_or("flags").alias("flags")).toArrow()  # MAX_SLOTS rows at most
    table = np.zeros(slots, np.uint8)
    table[rows["slot"].to_numpy()] = rows["flags"].to_numpy()
    return table


def _allowed(found: Words, salts: np.ndarray, words: int, tables: list[np.ndarray]) -> np.ndarray:
    """Where phrases of ``words`` words start that the ``tables`` (of words, of pairs, ...) let grow."""
    count = max(0, len(found.hashes) - words + 1)
    fits = found.piece[:count] == found.piece[words - 1 :]
    for size, table in enumerate(tables, 1):
        flags = table[(found.phrase_hashes(size, salts) % np.uint64(len(table))).astype(np.int64)]
        parts = [flags[i : i + count] for i in range(words - size + 1)]
        if size <= 2:
            fits &= reduce(np.bitwise_and, parts) & FREQUENT > 0
        if 1 < size == words - 1:
            fits &= (parts[0] & GROWS_ON) | (parts[1] & GROWS_BACK) > 0
    return np.flatnonzero(fits)


def counted(docs: DataFrame, words: int, tables: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, a``: the phrases of ``words`` words that occur ``MIN_COUNT`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_groups(batch.column(1), 4_000_000):
                langs = batch.column(0).slice(start, len(texts))
                start += len(texts)
                found = Words(texts)
                salts = _salts(langs)[found.text] if len(texts) else np.empty(0, np.uint64)
                at = _allowed(found, salts, words, tables)
                _, first, n = np.unique(found.phrase_hashes(words, salts)[at], return_index=True, return_counts=True)
                at = at[first]
                parts = [found.words.take(pa.array(at + i)) for i in range(words)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if words > 1 else parts[0]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(found.text[at])), phrase.cast(pa.string()), pa.array(n)], ["lang", "phrase", "a"])

    found = docs.mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _part(phrase: str, start: int, length: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _with_counts(rows: DataFrame, counts: DataFrame, **parts: str) -> DataFrame:
    """``rows`` with a column for each of ``parts``: the count of the phrase in the column that it names."""
    for n, part in parts.items():
        rows = rows.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(n)), ["lang", part])
    return rows


def _millionths(a: str, b: str, c: str) -> Column:
    return F.expr(f"cast({a} as decimal(20, 0)) * 2000000 div (cast({b} as decimal(20, 0)) + {c})")


def scored(phrases: DataFrame, counts: DataFrame, words: int) -> DataFrame:
    """``phrases`` of ``words`` words with ``l``, ``r`` and ``score`` of their lowest cut.

    Phrases with a part that ``counts`` lacks are left out: they can't reach the floor.
    """
    cuts = [F.struct(F.lit(k).alias("k"), _part("phrase", 1, k).alias("first"), _part("phrase", k + 1, words - k).alias("rest")) for k in range(1, words)]
    cut = phrases.select("lang", "phrase", "a", F.explode(F.array(*cuts)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = F.min(F.struct(_millionths("a", "l", "r").alias("score"), "k", "l", "r")).alias("best")
    found = _with_counts(cut, counts, l="first", r="rest").groupBy("lang", "phrase", "a").agg(best, F.count("*").alias("cuts"))
    return found.where(F.col("cuts") == words - 1).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def flagged(phrases: DataFrame, counts: DataFrame, floors: DataFrame) -> DataFrame:
    """``phrases`` of the languages in ``floors``, with ``flags`` for how they may grow."""
    ends = phrases.select("lang", "phrase", "a", F.substring_index("phrase", " ", 1).alias("first"), F.substring_index("phrase", " ", -1).alias("last"))
    bounded = _with_counts(ends, counts, of_first="first", of_last="last").join(floors, "lang")
    on, back = (F.when(_millionths("a", end, "a") >= F.col("floor"), flag).otherwise(0) for end, flag in (("of_first", GROWS_ON), ("of_last", GROWS_BACK)))
    return bounded.select("lang", "phrase", (on + back + FREQUENT).alias("flags"))


def _best(rows: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` of ``rows`` in each language, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def top_phrases(docs: DataFrame, limit: int = LIMIT, min_count: int = MIN_COUNT, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's first ``limit`` phrases.

    ``n`` is the number of words of the language.
    """
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    enough = F.col("a") >= min_count
    words = saved(counted(docs, 1, []))
    totals = saved(words.groupBy("lang").agg(F.sum("a").alias("n")))
    words = saved(words.where(enough))
    word_flags = flag_table(words.withColumn("flags", F.lit(FREQUENT)), 1)
    pairs = saved(counted(docs, 2, [word_flags]).where(enough))
    pair_scores = saved(scored(pairs, words, 2))
    found, open_, depth = [], totals.select("lang"), 2 * limit
    while open_.head(1):
        lowest = _best(pair_scores, depth).where(F.col("rank") == depth).select("lang", F.col("score").alias("floor"))
        floors = saved(open_.join(lowest, "lang", "left").select("lang", F.coalesce("floor", F.lit(0)).alias("floor")))
        here = docs.join(floors, "lang", "left_semi").select("lang", "text")
        tables, grown = [word_flags, flag_table(flagged(pairs, words, floors), 2)], [pairs.join(floors, "lang", "left_semi")]
        scores = [pair_scores]
        for size in range(3, MAX_WORDS + 1):
            grown.append(saved(counted(here, size, tables).where(enough)))
            tables.append(flag_table(flagged(grown[-1], words, floors), size) if size < MAX_WORDS else None)
            scores.append(scored(grown[-1], reduce(DataFrame.unionByName, [words, *grown]), size))
        longer = reduce(DataFrame.unionByName, grown[1:]).withColumn("size", F.size(F.split("phrase", " ")))
        inner = F.explode(F.array(*[F.array_join(F.slice(F.split("phrase", " "), F.lit(at), F.col("size") - 1), " ") for at in (1, 2)]))
        cover = longer.select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        rest = reduce(DataFrame.unionByName, scores).join(floors, "lang").where("score >= floor").join(cover, ["lang", "phrase"], "left")
        rest = rest.where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
        best = saved(_best(rest, limit))
        settled = best.groupBy("lang").agg(F.count("*").alias("size")).where(F.col("size") >= limit)
        settled = saved(settled.select("lang").union(floors.where("floor = 0").select("lang")).distinct())
        found.append(best.join(settled, "lang", "left_semi"))
        open_, depth = saved(open_.join(settled, "lang", "left_anti")), 4 * depth
    columns = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    if not found:
        found = [_best(pair_scores, limit)]
    return reduce(DataFrame.unionByName, [f.select("lang", "rank", "phrase", "a", "l", "r", "score") for f in found]).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", *columns
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of ``documents``."""
    return top_phrases(documents(spark, folder))
