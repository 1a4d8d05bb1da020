"""Packing: windows against every possible choice of lengths, and whole documents in gapless sequences."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm import near_copies, packing
from patronage.llm.tokens import vocabulary_file


def best_sum(lengths, capacity):
    """The largest sum up to ``capacity`` of any choice of ``lengths`` that has the longest one in it."""
    longest = max(lengths)
    rest = sorted(lengths, reverse=True)[1:]
    sums = (longest + sum(c) for n in range(len(rest) + 1) for c in itertools.combinations(rest, n))
    return max(s for s in sums if s <= capacity)


def test_a_window_is_filled_as_far_as_possible():
    rng = random.Random(3)
    for _ in range(150):
        lengths = rng.choices(range(1, 31), k=rng.randrange(1, 11))
        chosen = packing.fullest_window({n: lengths.count(n) for n in lengths}, 30)
        assert all(n <= lengths.count(length) for length, n in chosen.items()) and max(lengths) in chosen
        assert sum(length * n for length, n in chosen.items()) == best_sum(lengths, 30)


def sequences(packed):
    """Rows by sequence, in the order of their offsets, which must have no gap."""
    found = {}
    for row in sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset)):
        rows = found.setdefault(row.sequence_id, [])
        assert row.offset == sum(r.length for r in rows)
        rows.append(row)
    return found


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    lengths = [64] * 20 + rng.choices(range(1, 65), k=600) + [1] * 300
    pieces = spark.createDataFrame([(i, n, -1, "x") for i, n in enumerate(lengths)], "id int, length long, offset int, piece string").repartition(7)
    packed = packing.pack_pieces(pieces, capacity=64)
    assert packed.columns == ["id", "length", "piece", "sequence_id", "offset"]
    found = sequences(packed)
    assert all(sum(r.length for r in rows) <= 64 for rows in found.values())
    assert sorted((r.id, r.length) for rows in found.values() for r in rows) == list(enumerate(lengths))
    assert sorted(found) == list(range(-(-sum(lengths) // 64)))  # no sequence more than needed
    assert packing.padding_share(packed, 64) < 1 / len(found)


def test_documents_come_back_whole(spark):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    texts = [None, "", "one two", "one two", "word " * 5000, "é " * 2047, "x"]
    documents = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, sequence_id int")
    parts = {}
    for row in packing.pack_table(documents).collect():
        parts.setdefault(row.doc_id, []).append(row)
    assert len(parts) == len(texts)
    for i, text in enumerate(texts):
        pieces = sorted(parts[i if i else None], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert packing.pack_table(documents.where("false")).count() == 0


def test_kept_documents_may_have_any_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    documents = spark.createDataFrame([("a", 2, text), ("b", 1, text), ("c", None, text), ("d", 3, "other words")],
                                      "dropped_id string, doc_id long, text string")
    kept = near_copies.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.dropped_id for r in kept.collect()) == ["b", "c", "d"]
