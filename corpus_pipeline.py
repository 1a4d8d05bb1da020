"""From raw documents to packed training sequences: filter, deduplicate, pack.

Every stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm.near_copies import keep_one_of_each
from patronage.llm.packing import pack_table
from patronage.llm.quality import keep_good
from patronage.llm.repeated_lines import drop_repeated_lines
from patronage.llm.toxicity import keep_civil
from patronage.sources.scratch import scratch_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail a quality rule, or whose host nearly always does, go."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go; what is toxic is learned from the ``labels`` table."""
    return keep_civil(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of whole lines stay in the first document that has them."""
    return drop_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("repeated_lines", repeated_lines),
    ("near_copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
