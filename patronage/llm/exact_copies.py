"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text is cut where its content says so, at the first line or sentence end
after ``CHUNK_CHARACTERS``, so equal passages of different documents tend to
give equal chunks. Every chunk has a 128-bit identifier. Each distinct chunk
moves once, to verify that no two of them share an identifier; from then on a
document is the ordered list of its identifiers, and copies are documents with
the same list. Long texts themselves are never sorted, joined or grouped.

Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.scratch import scratch_table

CHUNK_CHARACTERS = 1024
LONGEST_CHUNK = 8192
CHUNK = rf"(?s).{{{CHUNK_CHARACTERS},{LONGEST_CHUNK}}}?[\n.;|]|.{{1,{LONGEST_CHUNK}}}"

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def identifier(chunk: Column, salt: int) -> Column:
    """The two halves of a chunk's identifier."""
    return F.array(F.xxhash64(F.lit(salt), chunk), F.xxhash64(chunk, F.lit(salt)))


def free_salt(chunked: DataFrame) -> int:
    """The first salt under which all distinct ``chunks`` have identifiers of their own."""
    chunks = chunked.select(F.explode("chunks").alias("chunk"))
    salt = 0
    while not chunks.select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct() \
            .groupBy("id").count().where("count > 1").isEmpty():
        salt += 1
    return salt


def exact_copies(documents: DataFrame) -> DataFrame:
    """For every row its class of equal texts, compared after lower-casing A to Z only.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty. Returns
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the class), ``group_size``
    (its rows), ``kept`` and ``text_sha256`` of the lower-cased text. Rows that
    repeat both ``doc_id`` and text share their verdict; a class without any
    ``doc_id`` has no ``keep_id`` and keeps its rows.
    """
    text = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    lowered = documents.select("doc_id", text.alias("text"))
    chunked = scratch_table(lowered.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                                           F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks")))
    salt = free_salt(chunked)
    recipes = chunked.select("doc_id", "text_sha256",
                             F.flatten(F.transform("chunks", lambda c: identifier(c, salt))).alias("recipe"))
    classes = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(classes, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents with the copy that stays of each."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
