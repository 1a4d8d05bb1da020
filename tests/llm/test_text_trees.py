"""Text trees: equality, where edits are, and likeness against a plain comparison of phrases."""

import re

import pytest
from pyspark.sql import functions as F

from patronage.llm import text_trees

LONG = " ".join(f"word{i}" for i in range(60))


def compare(spark, pairs):
    sides = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").repartition(3)
    trees = sides.select("i", text_trees.fingerprint(F.col("a")).alias("a"), text_trees.fingerprint(F.col("b")).alias("b"))
    return trees.select("i", "a", "b", text_trees.likeness(F.col("a"), F.col("b")).alias("likeness"),
                        text_trees.edited_paragraphs(F.col("a"), F.col("b")).alias("edited")).orderBy("i").collect()


def test_fingerprints_are_equal_exactly_if_texts_are(spark):
    texts = ["", "\n", " ", "a b", "a  b", "a b ", "a\nb", "a\n\nb", "a\n\n\nb", LONG, LONG + " ", "é", "e"]
    rows = compare(spark, [(t, t) for t in texts] + [(None, "")])
    assert all(r.a == r.b and r.likeness == 1 and r.edited == [] for r in rows)
    assert len({r.a for r in rows}) == len(texts)


def test_edits_are_located(spark):
    text = f"one two\n{LONG}\n\nthree four\nfive"
    edits = {0: text.replace("two", "2"), 1: text.replace("word30", "x"), 2: text.replace("four", "4"), 3: text + " six"}
    rows = compare(spark, [(text, e) for e in edits.values()])
    assert [r.edited for r in rows] == [[i] for i in edits]
    assert all(0.5 < r.likeness < 1 for r in rows)


def plain_likeness(a, b):
    """Shared phrases of two texts whose paragraphs and phrases are all distinct."""
    def phrases(text):
        for p in text.split("\n"):
            size = 1 if len(p) < text_trees.SHORT_PARAGRAPH else text_trees.PHRASE_WORDS
            words = re.findall(r"\S+\s*", p)
            yield from ("".join(words[i:i + size]) for i in range(0, len(words), size))
    a, b = set(phrases(a)), set(phrases(b))
    return 2 * len(a & b) / (len(a) + len(b))


@pytest.mark.parametrize("cut", [0, 7, 100, 300])
def test_likeness_is_the_share_of_common_phrases(spark, cut):
    first = LONG + "\n" + LONG.replace("word", "term") + "\nlast line"
    second = first[:cut] + " ".join(f"other{i}" for i in range(80))
    [row] = compare(spark, [(first, second)])
    assert row.likeness == pytest.approx(plain_likeness(first, second))


def test_documents_keep_their_columns(spark):
    documents = spark.createDataFrame([(1, None, "x"), (None, "a", "y")], "doc_id int, text string, fingerprint string")
    found = text_trees.fingerprints(documents)
    assert found.columns == documents.columns and found.count() == 2
    assert text_trees.fingerprints(documents.where("false")).count() == 0
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
