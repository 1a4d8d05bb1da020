"""Spelling variants against all pairs of a small vocabulary."""

import random

import pytest

from patronage.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character leads from ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= spelling.DOMINANCE * counts[w]}
    rows = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return rows


def found(documents):
    return {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}


@pytest.mark.parametrize("letters", ["ab", "abcé", "aü÷"])
def test_variants_of_random_words(spark, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randrange(7, 14))) for _ in range(60)]
    for word in words[:40]:  # made-up misspellings of made-up words, some twice removed
        for _ in range(4):
            i = rng.randrange(len(word))
            words.append(word := rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1:]]))
    counts = {w: rng.choice([2, 3, 25, 300]) for w in words if len(w) >= spelling.MIN_CHARACTERS}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    assert found(documents) == plain_variants(counts)


def test_forms_lead_to_a_root(spark):
    counts = {"spelling": 2000, "speling": 200, "spelin": 5, "spelinx": 20, "spelinxy": 2}
    documents = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    variants = found(documents)
    assert "spelin" not in variants  # too short
    assert variants["spelinxy"] == ("spelinx", "spelling", 2, 1, 20)
    assert variants["spelinx"][:2] == ("speling", "spelling")
    assert variants["spelling"][:2] == (None, "spelling")


def test_odd_texts(spark):
    texts = [None, "", "1234567 short", "Étienne étienne ÉTIENNE", "Weather-WEATHER weather2weather", "x" * 30_000 + " " + "x" * 30_000]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    variants = found(documents)
    assert {w: v[2] for w, v in variants.items() if len(w) < 100} == {"weather": 4, "Étienne": 2}  # É stays as it is
    assert variants["x" * 30_000] == (None, "x" * 30_000, 2, 0, None)
    assert found(documents.where("false")) == {}
