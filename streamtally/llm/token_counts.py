"""Exact token counts at every prefix of a text, by dynamic programming.

A byte-pair encoding ends with token ``t`` exactly when the text before ``t`` is encoded to some
last token ``s`` and ``s`` and ``t`` stay apart when encoded together. So one pass over a piece of
text finds the last token and the count of each of its prefixes. The tables answer how many tokens
a cut text has, and how much of it fits a budget, without encoding again.

Pieces repeat a lot; each worker keeps the tables of those it has met, up to ``MAX_PIECES``.

Rules: a null text counts as empty. Special strings inside a text are one token each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.byte_pairs import Merges, byte_letters, tokenizer_file
from streamtally.llm.tables import documents, once_per_process, text_groups

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Tables of distinct pieces that a worker keeps, about 150 MB.
MAX_PIECES = 800_000

MAX_PAIRS = 1_000_000

#: Letters, numbers and white space among the first 256 characters.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
SPLIT_LATIN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


class PrefixCounter:
    """Counts tokens of the prefixes of texts, given the text of a byte-level tokenizer file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        merges = Merges(spec)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.pairs = merges.pairs
        self.tokens = {bytes(map(byte_of.__getitem__, t)): i for t, i in merges.vocab.items() if t not in merges.special}
        self.bytes_of = {i: t for t, i in self.tokens.items()}
        self.longest = max(map(len, self.tokens))
        self.special_ids = merges.special
        self.special = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")") if merges.special else None
        self.split_any = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        made_of = {}  # token: rank and parts of the merge that makes it
        for (left, right), (rank, token) in self.pairs.items():
            made_of.setdefault(token, (rank, left, right))
        self.last_parts = {t: self._edge(made_of, t, 2) for t in self.bytes_of}
        self.first_parts = {t: self._edge(made_of, t, 1) for t in self.bytes_of}
        for token, data in self.bytes_of.items():  # a token that its own bytes don't give is never used
            if token in made_of and not self._stay_joined(made_of[token]):
                del self.tokens[data]
        self.tables: dict[str, Sequence[int]] = {}
        self.apart: dict[int, bool] = {}

    @staticmethod
    def _edge(made_of: dict, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that stand at one end of a token while it is put together.

        Each comes with the rank of the merge that ends it; nothing ends the token itself.
        """
        parts, ends = [], float("inf")
        while True:
            parts.append((token, ends))
            if token not in made_of:
                return parts
            ends, token = made_of[token][0], made_of[token][side]

    def _stay_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether two tokens, joined, are still encoded as these two (until rank ``before``).

        They are, unless a part at the end of the left one merges with a part at the start of the
        right one before either is merged with its own neighbour; the left of two equal pairs is first.
        """
        find = self.pairs.get
        for a, a_ends in self.last_parts[left]:
            for b, b_ends in self.first_parts[right]:
                found = find((a, b))
                if found and found[0] < before and found[0] < a_ends and found[0] <= b_ends:
                    return False
        return True

    def _stay_joined(self, merge: tuple[int, int, int]) -> bool:
        rank, left, right = merge
        return self._stay_apart(left, right, rank)

    def learn(self, pieces: set[str]) -> None:
        """Fill the tables of new pieces, each from what it shares with the one before it."""
        new = {piece for piece in pieces if piece not in self.tables}
        if len(self.tables) + len(new) > MAX_PIECES:
            self.tables.clear()
            new = pieces
        find, fits, known = self.tokens.get, self._stay_apart, self.apart
        before, last, counts = b"", [0], [0]
        for data in sorted(piece.encode() for piece in new):
            shared = next((i for i, (x, y) in enumerate(zip(before, data)) if x != y), min(len(before), len(data)))
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = find(data[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << 32 | token
                        if pair not in known:
                            known[pair] = fits(last[start], token)
                        if not known[pair]:
                            continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            # A longer prefix can have fewer tokens, so the last count need not be the highest.
            self.tables[data.decode()] = bytes(counts) if max(counts) < 256 else tuple(counts)
            before = data
        if len(known) > MAX_PAIRS:
            known.clear()

    def piece_counts(self, piece: str) -> Sequence[int]:
        """The token count of each byte prefix of a piece, the empty one included."""
        if piece not in self.tables:
            self.learn({piece})
        return self.tables[piece]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text that are encoded by themselves; special strings stay whole."""
        if self.special and "<|" in text and self.special.search(text):
            parts = self.special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part))]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [text[a:b] for _, (a, b) in self.split_any(text)]
        return SPLIT_LATIN.findall(text)

    def read(self, texts: list[str]) -> list[PrefixCounts]:
        """The prefix counts of each text."""
        split = [self.pieces(text) for text in texts]
        self.learn(set().union(*split) - self.special_ids.keys())
        return [PrefixCounts(self, pieces) for pieces in split]

    def total(self, piece: str) -> int:
        return 1 if piece in self.special_ids else self.tables[piece][-1]


class PrefixCounts:
    """The counts of every prefix of one text."""

    def __init__(self, counter: PrefixCounter, pieces: list[str]):
        self.counter, self.pieces = counter, pieces
        self.ends = [0, *accumulate(map(len, self.pieces))]
        self.totals = [0, *accumulate(map(counter.total, self.pieces))]

    def at(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters, as if the text ended there.

        A special string that is cut is plain text, which may join the piece before it.
        """
        i = bisect_right(self.ends, chars) - 1
        before, inside = self.totals[i], chars - self.ends[i]
        if not inside:
            i, inside = i - 1, chars - self.ends[i - 1] if i else 0
        if i < 0 or not inside:
            return before
        piece, start, count = self.pieces[i], self.totals[i], self.counter.piece_counts
        if piece in self.counter.special_ids and inside < len(piece):
            before = max(0, i - 1)
            plain = self.counter.pieces("".join(self.pieces[before:i]) + piece[:inside])
            return self.totals[before] + sum(1 if p in self.counter.special_ids else count(p)[-1] for p in plain)
        if piece in self.counter.special_ids:
            return start + 1
        # Without what follows, white space is one piece, and an apostrophe starts no ending.
        if inside == 1 and piece[0].isspace() and i and self.pieces[i - 1].isspace():
            return self.totals[i - 1] + count(self.pieces[i - 1] + piece[0])[-1]
        if inside == 2 and piece in ("'re", "'ve", "'ll"):
            return start + count("'")[-1] + count(piece[1])[-1]
        return start + count(piece)[len(piece[:inside].encode())]

    def fit(self, limit: int) -> int:
        """Characters of the longest prefix, up to the piece that passes the limit, within it."""
        i = bisect_right(self.totals, limit) - 1
        if i == len(self.pieces):
            return self.ends[-1]
        piece, start = self.pieces[i], self.ends[i]
        # The first characters of a piece, and special strings, have rules of their own.
        by_rule = len(piece) if piece in self.counter.special_ids else min(3, len(piece))
        fits = [n for n in range(start, start + by_rule) if self.at(n) <= limit]
        if by_rule < len(piece):
            counts, sizes = self.counter.piece_counts(piece), accumulate(len(char.encode()) for char in piece[:-1])
            fits += [start + n for n, size in enumerate(sizes, 1) if n >= by_rule and self.totals[i] + counts[size] <= limit]
        return max(fits, default=start)


def token_counts(docs: DataFrame, spec: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fit_chars``.

    ``fit_chars`` is the number of leading characters that fit into ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_process(f"prefix counter {hash(shared.value)}", lambda: PrefixCounter(shared.value))
        for batch in batches:
            totals, fits = [], []
            for texts in text_groups(batch.column(1).to_pylist()):
                for table in counter.read(texts):
                    totals.append(table.totals[-1])
                    fits.append(table.fit(limit))
            columns = [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(totals, pa.int64())]
            columns += [pc.greater(columns[2], limit), pa.array(fits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every whole text of ``documents``, against a budget of 512 tokens."""
    return token_counts(documents(spark, folder), tokenizer_file(VOCABULARY), TOKEN_LIMIT)
