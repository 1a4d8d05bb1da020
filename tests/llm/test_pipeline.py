"""All stages in a row on the smallest stored tables, and on rows with gaps."""

import os

import corpus_pipeline
import numpy as np
from patronage.llm.tokens import vocabulary_file
from tokenizers import Tokenizer


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow(), first.schema)
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[1] > left[-1] > 0
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_run_on_odd_rows(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert packed.where("offset + length > 2048").isEmpty()


def test_sequences_hold_the_tokens_of_the_texts(spark):
    texts = {1: "Two words and a number, 42.", 2: "word " * 3000, 3: ""}
    rows = corpus_pipeline.packing(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    assert all(len(r.ids) == 4 * r.length for r in rows)
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
