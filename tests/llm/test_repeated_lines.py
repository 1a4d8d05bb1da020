"""Repeated passages of lines against a comparison of all runs, on texts made for the test."""

import random

from patronage.llm import repeated_lines


def brute_force(texts, words):
    """Texts without the runs of whole lines that some earlier place has as well."""
    lines = [[line for line in t.split("\n") if line.split()] for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for d, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(line.split()) for line in own[a:b]) >= words:
                    run = tuple(own[a:b])
                    if run in seen:
                        gone[d] |= set(range(a, b))
                    seen.add(run)
    return ["\n".join(line for i, line in enumerate(own) if i not in gone[d]) for d, own in enumerate(lines)]


def test_later_copies_of_every_run_go(spark):
    draw = random.Random(3)
    line = lambda: " ".join(f"w{draw.randrange(5)}" for _ in range(draw.randrange(1, 4)))
    pool = [line() for _ in range(12)]
    texts = []
    for _ in range(60):
        own = [draw.choice(pool) if draw.random() < 0.8 else f"own{draw.random()}" for _ in range(draw.randrange(25))]
        if texts and draw.random() < 0.4:
            other = draw.choice(texts).split("\n")
            own += other[draw.randrange(len(other)):]
        texts.append("\n".join(own))
    texts += ["\n".join(["again"] * 70), texts[5]]
    rows = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, row string, at long")
    for words in (1, 7, 20):
        expected = brute_force(texts, words)
        got = repeated_lines.without_repeated_lines(rows, words).collect()
        cleaned = {r.row.doc_id: "\n".join(line for line in r.text.split("\n") if line.split()) for r in got}
        assert cleaned == dict(enumerate(expected))
        assert all(r.removed_lines == len([x for x in r.row.text.split("\n") if x.split()])
                   - len([x for x in r.text.split("\n") if x.split()]) for r in got)
    kept = repeated_lines.drop_repeated_lines(rows, 7)
    assert kept.schema == rows.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(brute_force(texts, 7)) if t or not texts[i].split()}


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    odd = [(None, passage), (1, f"\n\n{passage}\nend"), (1, f"\n\n{passage}\nend"), (2, None), (3, ""), (4, " \n "), (5, "x" * 100_000)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.text or "", r.removed_lines) for r in repeated_lines.without_repeated_lines(rows).collect())
    assert got == [(0, passage, 0), (1, "\n\nend", 1), (1, "\n\nend", 1), (2, "", 0), (3, "", 0), (4, " \n ", 0), (5, "x" * 100_000, 0)]
    assert repeated_lines.drop_repeated_lines(rows.limit(0)).count() == 0
