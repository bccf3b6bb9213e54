"""Token counts and the pair-index codec give what the tokenizers library gives."""

import hashlib
import os

import pytest
from tests.llm.helpers import ODD_TEXTS, documents
from tokenizers import Tokenizer

from streamtally.llm import bpe_codec, token_counts
from streamtally.llm.byte_pairs import tokenizer_file

TEXTS = [
    "don't we're   here\n\n b  c", "'re 're'll x'", "it's'sss '", "\x1c\x1d a\x85b", "naïve ’quotes’ — dash    x",
    "!!!!!!'re aaaaaaaaaaaa", "abababab MMMMM\t\tx\r\n", "12345 6 7²",
]
SPECIAL = ["a<|endoftext|>b  <|startoftext|> <|endoftext|><|endoftext|>"]


@pytest.fixture(scope="module")
def byte_spec():
    return tokenizer_file(token_counts.VOCABULARY, os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def word_spec():
    return tokenizer_file(bpe_codec.VOCABULARY, os.environ["TOKENIZER_DIR"])


def test_every_prefix_has_the_count_of_the_cut_text(byte_spec):
    library, counter = Tokenizer.from_str(byte_spec), token_counts.PrefixCounter(byte_spec)
    for text, table in zip(TEXTS + SPECIAL, counter.read(TEXTS + SPECIAL)):
        counts = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert [table.at(n) for n in range(len(text) + 1)] == counts
        assert counts[table.fit(5)] <= 5


def test_budget_within_one_very_long_piece(byte_spec):
    library, counter = Tokenizer.from_str(byte_spec), token_counts.PrefixCounter(byte_spec)
    text = "abcé" * 75_000
    fits = counter.read([text])[0].fit(512)
    sizes = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in (fits, fits + 1)]
    assert sizes[0] <= 512 < sizes[1]


def test_counts_that_fall_as_a_run_grows(byte_spec):
    library, counter = Tokenizer.from_str(byte_spec), token_counts.PrefixCounter(byte_spec)
    for text in ("=" * 16192, "*" * 8128):
        counts = counter.read([text])[0]
        highest = max(range(len(text) + 1), key=counts.at)
        assert counts.at(highest) > 255 > counts.at(len(text))
        for n in (highest, len(text)):
            assert counts.at(n) == len(library.encode(text[:n], add_special_tokens=False).ids)


def test_token_counts_of_documents(spark, byte_spec):
    texts = TEXTS + SPECIAL + ODD_TEXTS
    rows = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts), byte_spec, 5).collect()}
    library = Tokenizer.from_str(byte_spec)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 5)
    assert token_counts.token_counts(documents(spark, []), byte_spec, 5).count() == 0


def test_codec_of_documents(spark, word_spec):
    texts = TEXTS + SPECIAL + ODD_TEXTS
    rows = {r.doc_id: r for r in bpe_codec.encoding_digests(documents(spark, texts), word_spec).collect()}
    library = Tokenizer.from_str(word_spec)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (len(ids), *digests)
