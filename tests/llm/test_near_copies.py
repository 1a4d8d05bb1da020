"""Near copies against a comparison of all pairs, on small tables made for the test."""

import random
import re

import pytest

from patronage.llm import near_copies
from patronage.llm.components import connected_components

SCHEMA = "doc_id long, text string, node long, component string"


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited(draw, text, share):
    return " ".join(f"new{draw.random()}" if draw.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    write = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    passage = write(80)  # in very many documents that are otherwise their own
    original = write(300)
    texts = [original, *(edited(draw, original, 0.02) for _ in range(120))]  # linked mostly through the original
    texts += [f"{write(60)} {passage} {write(60)}" for _ in range(100)]
    for _ in range(40):
        text = f"{write(draw.randrange(6, 200))} {passage}"
        texts += [text, edited(draw, text, 0.02), text.upper()]
    texts += [None, "", " \t\n", "one", "One", "one two three four", "one two three four five", "é É", "É É", "x" * 100_000] * 2
    draw.shuffle(texts)
    return dict(enumerate(texts, 10))


@pytest.fixture(scope="module")
def revisions():
    """Chains of revisions, each linked with its neighbours only, and copies of an original that is not there."""
    draw = random.Random(8)
    write = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    texts = []
    for _ in range(2):
        text = write(300)
        for _ in range(300):
            texts.append(text := edited(draw, text, 0.02))
    original = write(300)
    texts += [edited(draw, original, 0.015) for _ in range(150)]
    draw.shuffle(texts)
    return dict(enumerate(texts, 10))


@pytest.mark.parametrize("name", ["corpus", "revisions"])
def test_components_equal_those_of_all_pairs(spark, name, request):
    corpus = request.getfixturevalue(name)
    sets = {i: shingles(t) for i, t in corpus.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    got = near_copies.near_copies(spark.createDataFrame([(i, t, 1, "x") for i, t in corpus.items()], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(sets[i]), expected[i], expected[i] == i) for i in corpus}


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "one two three four five six"
    rows = spark.createDataFrame([(1, text, 1, ""), (1, text, 2, ""), (2, text, 3, None), (None, text, 4, ""), (None, None, 5, "")], SCHEMA)
    kept = near_copies.keep_one_of_each(rows)
    assert kept.schema == rows.schema
    assert sorted(r.node for r in kept.collect()) == [1, 2, 4, 5]
    assert near_copies.near_copies(rows.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)] + [(300, 300)]
    links += [(draw.randrange(400, 600), draw.randrange(400, 600)) for _ in range(90)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)
