"""Periodic runs against a search of every period at every place, and the texts left when repetitions go."""

import random

import numpy as np
import pytest

from patronage.llm import periodic_runs


def every_run(words, least=periodic_runs.MIN_WORDS):
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((start, end, q) for (start, end), q in found.items())


def repetitive(rng, letters, length):
    """Random words with loops of random length in them, loops within loops among them."""
    words = []
    draw = lambda n: [rng.randrange(letters) for _ in range(n)]
    while len(words) < length:
        unit = draw(rng.randrange(1, 6)) * 60
        unit = unit[:rng.randrange(1, 130)] if rng.random() < 0.5 else draw(rng.randrange(1, 150))
        words += draw(rng.randrange(20)) + (unit * 4)[:rng.randrange(2 * len(unit), 3 * len(unit) + 2)]
        if rng.random() < 0.2:
            words += words[-rng.randrange(1, len(words) + 1):]
    return words[:2 * length]


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_no_run_is_missed_or_made_up(letters):
    rng = random.Random(letters)
    for length in [5, 30, 100, 400, 900] * 4:
        words = repetitive(rng, letters, length)
        assert [tuple(r) for r in periodic_runs.periodic_runs(np.array(words, "i4")).tolist()] == every_run(words)


def test_documents(spark):
    rng = random.Random(7)
    looped = ["w%d" % w for w in repetitive(rng, 3, 300)]
    menu = "home news shop ".split() * 5
    texts = ["", None, "one two", " \n".join(looped), "a " * 12, "x " + " ".join(menu) + " é end", "b " * 11,
             " ".join(f"w{i}" for i in range(3000)) + " " + " ".join(f"w{i}" for i in range(3000))]
    rows = [(i, t, "x") for i, t in enumerate(texts + texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(documents.repartition(3)).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = [(r.start, r.start + r.length, r.period) for r in found[doc_id].runs]
        assert runs == (every_run(words) if len(words) < 6000 else [(0, 6000, 3000)])
        dropped = {i for start, end, q in runs for i in range(start + q, end)}
        assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary(spark):
    texts = [("plain words",), (" ".join(["a b c"] * 5 + ["x"] * 15 + ["y"] * 12),), (None,)]
    documents = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string")
    plain, looped, none = periodic_runs.run_summary(periodic_runs.find_runs(documents)).orderBy("doc_id").collect()
    assert plain.n_runs == 0 and plain.start is plain.length is plain.period is plain.exponent_milli is None
    assert (looped.n_runs, looped.start, looped.length, looped.period, looped.exponent_milli) == (3, 0, 15, 3, 5000)
    assert none.runs_sha256 == plain.runs_sha256 != looped.runs_sha256
    assert periodic_runs.run_summary(periodic_runs.find_runs(documents.where("false"))).count() == 0
