"""Byte-pair encoding and decoding with an index of pair occurrences.

All new words of a group of texts are laid out in one list of symbols. An index maps each pair of
neighbours that can merge to all its positions. The pairs are then applied in ascending rank, each
at all its positions at once, and only the entries of the neighbours change. Workers keep the
encodings of words they have met, up to ``MAX_WORDS``.

Rules: a null text counts as empty and has no tokens. Special strings inside a text are one token
each. White space is dropped, so decoding gives the token strings joined by spaces.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.byte_pairs import Merges, byte_letters, tokenizer_file
from streamtally.llm.tables import documents, once_per_process, text_groups

VOCABULARY = "word_bpe_49k.json"
#: Encodings of distinct words that a worker keeps, about 200 MB.
MAX_WORDS = 600_000
WORD_END = "</w>"
EDGE, MERGED = -1, -2

#: Letters, numbers and white space among the first 256 characters.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
WORDS_LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")


class Codec:
    """Encodes and decodes texts, given the text of a tokenizer file with word ends."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        merges = Merges(spec)
        library = Tokenizer.from_str(spec)
        self.normalised, self.split_any = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pairs, self.special = merges.pairs, merges.special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")")
        self.inner = [merges.vocab[letter] for letter in byte_letters()]
        self.final = [merges.vocab[letter + WORD_END] for letter in byte_letters()]
        self.token = {i: t for t, i in (merges.vocab | merges.special).items()}
        self.words: dict[str, tuple[int, ...]] = {s: (i,) for s, i in merges.special.items()}

    def split(self, text: str) -> list[str]:
        """The words of a text, normalised; special strings stay as they are."""
        if "<|" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            text = self.normalised(text)
            return [text[a:b] for _, (a, b) in self.split_any(text)]
        return WORDS_LATIN.findall(text.lower())

    def learn(self, words: set[str]) -> None:
        """Encode the new ones of ``words`` together."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > MAX_WORDS:
            self.words = {s: (i,) for s, i in self.special.items()}
            new = [w for w in words if w not in self.words]
        symbols, starts, inner, final = [EDGE], [], self.inner, self.final
        for word in new:
            data = word.encode()
            starts.append(len(symbols))
            symbols += [inner[byte] for byte in data]
            symbols[-1] = final[data[-1]]
            symbols.append(EDGE)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, pair in enumerate(zip(symbols, symbols[1:])):
            places[pair].append(place)
        find = self.pairs.get
        active = [(*find(pair), pair) for pair in places if pair in self.pairs]
        heapq.heapify(active)
        while active:
            _, merged, (left, right) = heapq.heappop(active)
            at = places.pop((left, right))
            if left == right:
                at.sort()  # of overlapping pairs the first merges
            for place in at:
                second = after[place]
                if symbols[place] != left or symbols[second] != right:
                    continue  # one of the two has merged elsewhere
                third, previous = after[second], before[place]
                symbols[place], symbols[second] = merged, MERGED
                after[place], before[third] = third, place
                for pair, start in (((symbols[previous], merged), previous), ((merged, symbols[third]), place)):
                    found = find(pair)
                    if found:
                        if pair not in places:
                            heapq.heappush(active, (*found, pair))
                        places[pair].append(start)
        for word, place in zip(new, starts):
            ids = []
            while symbols[place] != EDGE:
                ids.append(symbols[place])
                place = after[place]
            self.words[word] = tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text."""
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split))
        for words in split:
            yield [i for ids in map(self.words.__getitem__, words) for i in ids]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.token.__getitem__, ids))


def encoded(docs: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (array of token ids) and ``decoded``."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_process(f"codec {hash(shared.value)}", lambda: Codec(shared.value))
        for batch in batches:
            start = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                ids = list(codec.encode(texts))
                columns = [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                start += len(texts)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids (joined by spaces) and of the decoded text."""
    return encoded(docs, spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoding and its decoded form for every whole text of ``documents``."""
    return encoding_digests(documents(spark, folder), tokenizer_file(VOCABULARY))
