"""Ids against the tiktoken library, exact round trips and character offsets."""

import hashlib
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Row

from patronage.llm import byte_pairs
from patronage.llm import tokens as encoding
from patronage.llm.tokens import WordEncoder, vocabulary_file

TEXTS = ["", " ", "  a", "a  b ", " a\n b", "it's  'll we've", "<|endoftext|> x", "a \t\t b", "日本 語 x", "a\x85 b", "\x1c x",
         "🙂 🙂a é", "x, y.. z 5%. \n q'", "a\xa0 b", "a b's. c'. ... .", "Straße 12 №5 ½", "word " * 3000, "x" * 5000,
         "ÀÉ!?%$ <b>|</b>", "\r\n\r\n    end", "á b‍ c"]


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_those_of_tiktoken(name):
    tokens = byte_pairs.read_ranks(vocabulary_file(name))
    own = WordEncoder(byte_pairs.tokenizer_definition(tokens))
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for _ in range(2):  # the second time from remembered words
        for text, ids in zip(TEXTS, own.encode(TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text[:40]


def test_round_trip_of_odd_rows(spark):
    rows = [Row(doc_id=i, text=t, ids="clash") for i, t in enumerate([*TEXTS, None])] + [Row(doc_id=1, text=" ", ids="x")]
    got = byte_pairs.round_trip(spark.createDataFrame([*rows, Row(doc_id=None, text="a", ids=None)])).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate([*TEXTS, ""]):
        assert by_id[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert by_id[len(TEXTS)].n_tokens == 0


def test_offsets_point_at_the_characters(tokens):
    definition = byte_pairs.tokenizer_definition(tokens)
    text = "Én 日本🙂 ab"
    ids = WordEncoder(definition).encode([text])[0]
    offsets = byte_pairs.character_offsets(ids, tokens).tolist()
    for i, at in zip(np.frombuffer(ids, "<u4").tolist(), offsets):
        assert text[at:].encode().find(tokens[i]) >= 0
    assert offsets == sorted(offsets) and offsets[0] == 0 and offsets[-1] < len(text)


def test_empty_table(spark):
    assert byte_pairs.round_trip(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_that_leave_the_memory_are_encoded_alike(monkeypatch):
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    encoder = encoding.WordEncoder(definition)
    texts = [" ".join(f"word{i * k % 37}, again" for i in range(40)) for k in range(12)]
    for _ in range(3):
        for text in texts:
            assert encoder.encode([text]) == encoder._ids([text])
            assert len(encoder.words) <= 20 + 3 * 40 and len(encoder.earlier) <= 20 + 3 * 40


def test_words_are_encoded_once_whatever_follows_them():
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    words = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"]
    text = " ".join(f"{a}.\n{b}" for a in words for b in words)  # every word closes a line before every other
    assert encoder.encode([text]) == encoder._ids([text])
    assert len(encoder.words) <= 2 * len(words) + 2


def test_places_to_cut_do_not_change_ids(tokens):
    """Short texts made up for the test, of characters whose neighbours matter to the split pattern."""
    encoder = WordEncoder(byte_pairs.tokenizer_definition(tokens))
    parts = ["a", "é", "中", "1", "²", " ", "\n", "\xa0", "　", "\x85", "\x1c", "'s", "'", ".", "🙂"]
    texts = ["".join(p) for n in (1, 2, 3, 4) for p in product(parts, repeat=n)]
    assert encoder.encode(texts) == encoder._ids(texts)
