"""Huffman codes against the optimum, and exact round trips through token files."""

import heapq
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from patronage.llm import token_files
from patronage.llm.tokens import WordEncoder, vocabulary_file


def huffman_cost(counts):
    heap = [c for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=2, max_size=200).filter(lambda c: sum(x > 0 for x in c) > 1))
def test_lengths_are_optimal_when_the_limit_does_not_bind(counts):
    lengths = token_files.code_lengths(np.array(counts)).astype(int)
    assert sum(c * n for c, n in zip(counts, lengths)) == huffman_cost(counts)


def test_lengths_keep_the_limit_and_fill_the_code_space():
    counts = np.array([1, 1] + [2 ** i for i in range(1, 40)])
    lengths = token_files.code_lengths(counts).astype(int)
    assert lengths.max() <= token_files.LONGEST_CODE
    assert sum(2.0 ** -n for n in lengths) == 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 1500), min_size=1, max_size=6), st.integers(1, 3000), st.integers(0, 99))
def test_bits_round_trip(sizes, vocabulary, seed):
    draw = np.random.default_rng(seed)
    ids = [(draw.zipf(1.3, n) % vocabulary).astype("u4") for n in sizes]
    whole = np.concatenate(ids)
    lengths = token_files.code_lengths(np.bincount(whole, minlength=vocabulary))
    packed = token_files.pack_bits(whole, np.array(sizes), token_files.canonical_codes(lengths), lengths) if len(whole) else \
        [(b"", b"")] * len(sizes)
    got = token_files.unpack_bits(*map(list, zip(*packed)), np.array(sizes), token_files.decoding_table(lengths))
    assert all((a == b).all() for a, b in zip(got, ids))


def test_files_hold_every_document_in_order(spark):
    texts = {7: "some words, some more words", 3: None, 5: "", -2: "é 🙂 " * 700, 11: "word " * 9000, 12: "word"}
    rows = [Row(doc_id=i, text=t, bits=1) for i, t in texts.items()] + [Row(doc_id=12, text="word", bits=2)]
    got = token_files.stored_ids(spark.createDataFrame(rows)).orderBy("start").collect()
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    start = 0
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in rows)
    for row in got:
        ids = encoder.encode([texts[row.doc_id] or ""])[0] + b"\x02\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_large_ids_keep_their_order_beside_a_missing_one(spark):
    ids = [None, *((1 << 60) + 7 * i % 41 for i in range(41))]
    documents = spark.createDataFrame([(i, "word") for i in ids], "doc_id long, text string")
    got = token_files.stored_ids(documents).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(ids[1:])]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_tables(spark, rows):
    got = token_files.stored_ids(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.start, r.n_tokens) for r in got] == [(0, 1)] * len(rows)
