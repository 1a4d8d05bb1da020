"""Exact copies, quality counts and shards against plain Python on small tables with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from patronage.llm import exact_copies, quality, sharding

LONG = "A sentence about Ähren and more. " * 400
TEXTS = [None, "", "Ab É", "ab É", "AB é", LONG, LONG.upper().replace("Ä", "ä"), LONG.lower(), LONG + ".", "x" * 30000,
         "x" * 30001, "a b c a b c a b c d", "one two three\n\none two three\n \n one two three\n### $ done",
         "a\x0bb\x0cc\rd e\x1cf\xa0g", "w " * 60 + "<|>", " ".join(f"word{i}" for i in range(80))]
SCHEMA = "doc_id long, text string, lang string, source string, row string, counts long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", "clash", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [*enumerate(TEXTS), (3, "ab É"), (None, "w"), (None, None)]).union(
        spark.createDataFrame([(99, "z", None, None, None, None)], SCHEMA))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_equal_grouping_by_text(odd):
    rows = odd.select("doc_id", "text").collect()
    classes = {}
    for r in rows:
        classes.setdefault(lower(r.text), []).append(r.doc_id)
    expected = Counter()
    for r in rows:
        ids = classes[lower(r.text)]
        keep = max((i for i in ids if i is not None), default=None)
        expected[r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256(lower(r.text).encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies.exact_copies(odd).collect())) == expected


def plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_python(odd):
    got = quality.add_text_counts(odd).select("row.text", "counts").collect()
    assert len(got) == odd.count()
    for r in got:
        assert tuple(r.counts) == plain_counts(r.text), (r.text or "")[:40]


def test_a_failing_host_takes_its_documents_and_a_small_one_does_not(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [Row(doc_id=i, text=good if i % 50 == 0 else "short", source="bad") for i in range(1000)]
    rows += [Row(doc_id=i, text=good, source="fine") for i in range(1000, 2000)]
    rows += [Row(doc_id=i, text=good, source=None) for i in range(2000, 2010)]
    rows += [Row(doc_id=3000, text="short", source="new"), Row(doc_id=3001, text=good, source="new")]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows)).collect()}
    assert kept == {*range(1000, 2010), 3001}


def test_columns_are_unchanged_and_empty_tables_work(spark, odd):
    assert quality.keep_good(odd).schema == odd.schema
    empty = odd.limit(0)
    assert quality.keep_good(empty).count() == exact_copies.exact_copies(empty).count() == 0
    assert sharding.document_shards(empty).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    order = np.argsort(at := sharding.hilbert_index(cells, bits))
    assert sorted(at) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_slots_have_no_gaps(odd):
    got = sharding.document_shards(odd, shards=4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == odd.count() and max(sizes) - min(sizes) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_the_rows(spark, odd, tmp_path):
    sharding.write_shards(sharding.shard_rows(odd, ["lang", "doc_id"], "doc_id", 3), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").select(odd.columns).exceptAll(odd).isEmpty()
