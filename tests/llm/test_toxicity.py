"""Toxic passages: segments against a search of all ranges, and held-out accuracy on a corpus made for the test."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import toxicity


def brute_force_segments(scores):
    """Repeatedly the best range, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return brute_force_segments(scores[:a]) + [(a, b, best[0])] + [
        (x + b, y + b, s) for x, y, s in brute_force_segments(scores[b:])]


def test_segments_equal_those_of_all_ranges():
    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.uniform(-1, 1) for _ in range(draw.randrange(15))]
        got = toxicity.maximal_segments(np.array(scores))
        assert [s[:2] for s in got] == [s[:2] for s in brute_force_segments(scores)]


def test_every_character_of_a_word_is_in_a_stem():
    texts = ["Hello, wörldly WORLD!", "", " \n", "a" * 12, "漢字漢字漢字漢字 \U0001F600x"]
    found = list(toxicity.stems(texts))
    assert [at.tolist() for _, at in found] == [[0, 7, 12, 15], [], [], [0, 5, 10], [0, 5, 9]]
    assert list(toxicity.stems(["hello"]))[0][0][0] == found[0][0][0]


def test_counting_takes_no_more_memory_for_a_larger_batch():
    total = np.zeros((3, 1 << toxicity.STEM_BITS), dtype="int64")
    texts, toxic = pa.array(["some words and " * 60] * 5000 + [None]), pa.array([1, 0, None, 0, None] * 1000 + [1])
    tracemalloc.start()
    toxicity.add_stems(total, texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total.sum(axis=1).tolist() == [5000 * 180, 1000 * 180, 2000 * 180]
    assert peak < 40_000_000


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words; the toxic half of the texts holds a passage with words of its own."""
    draw = random.Random(4)
    write = lambda n: " ".join(f"{draw.choice('bdfgklmnprst')}{draw.randrange(300)}" for _ in range(n))
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        insult = " ".join(draw.choice(["vile", "zonk", "quib"]) for _ in range(6)) if toxic else ""
        rows.append((i, f"{write(draw.randrange(5, 150))} {insult} {write(draw.randrange(5, 150))}", i, "x", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, score long, row string, mark int")


def test_held_out_texts_are_told_apart_and_the_passage_is_found(spark, corpus):
    labels = corpus.select("doc_id", F.col("mark").alias("toxic"))
    model = toxicity.fit_toxicity(corpus, labels.where(~toxicity.held_out()))
    found = toxicity.score_toxicity(corpus, model).where(toxicity.held_out("row.doc_id")).collect()
    assert len(found) > 100
    assert np.mean([(r.score >= toxicity.TOXIC_FROM) == r.row.mark for r in found]) > 0.97
    for r in found:
        if r.row.mark:
            best = max(r.passages, key=lambda p: p.score)
            assert set(r.row.text[best.start:best.end].split()) & {"vile", "zonk", "quib"}
    kept = toxicity.keep_civil(corpus, labels)
    assert kept.schema == corpus.schema
    assert kept.where("mark = 0").count() >= 390 and kept.where("mark = 1").count() <= 10


def test_odd_rows_and_missing_labels(spark, corpus):
    labels = spark.createDataFrame([(None, 1), (1, None), (0, 1), (0, 0), (3, 1), (4, 0), (4, 0)], "doc_id long, toxic int")
    odd = spark.createDataFrame([(None, "vile"), (1, None), (1, ""), (1, "x" * 100_000), (1, None)], "doc_id long, text string")
    documents = corpus.select("doc_id", "text")
    for known in (labels, labels.where("toxic = 1"), labels.limit(0)):
        model = toxicity.fit_toxicity(documents.union(odd), known)
        scores = [r.score for r in toxicity.score_toxicity(odd, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.keep_civil(odd.limit(0), labels).count() == 0
