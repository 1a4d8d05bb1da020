"""Passages of whole lines that repeat earlier ones, found with a suffix array over line identifiers.

Documents become sequences of line identifiers, lines without a word left out.
The suffixes are ordered by their first line, then by their first 2, 4, 8, ...
lines: the rank of a suffix and of the one that starts where its block ends
give the rank at twice the length. A suffix that shares its block with no other
leaves at once, so after the first step only repeated lines are left.

A run of lines counts from ``PASSAGE_WORDS`` words on. The suffixes that share
their first lines up to that number form an interval of the array in which the
common prefix is long enough. The earliest of them stays and the others are later
copies; where their lines overlap or touch they add up to the maximal repeated
run. Every line has a word, so ``PASSAGE_WORDS`` also bounds the doublings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.ranking import running_total
from patronage.sources.scratch import scratch_table

PASSAGE_WORDS = 50


def line_sequences(documents: DataFrame, passage_words: int) -> DataFrame:
    """One row per line with a word: ``document``, ``doc_id``, ``at`` (its number), ``line`` and ``runs``.

    ``runs`` has the lengths of the runs from this line on that hold ``passage_words``
    words and would not without their last or without their first line. Every
    longer run is covered by such ones.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                lines = [(line, n) for line in (text or "").split("\n") if (n := len(line.split()))]
                through = np.cumsum([0, *(n for _, n in lines)])
                runs: list[set[int]] = [set() for _ in lines]
                shortest_end = np.searchsorted(through, through[:-1] + passage_words)
                latest_start = np.searchsorted(through, through - passage_words, side="right") - 1
                for start, end in [*enumerate(shortest_end.tolist()), *zip(latest_start.tolist(), range(len(through)))]:
                    if start >= 0 and end < len(through):
                        runs[start].add(end - start)
                rows.append([{"line": int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), signed=True), "runs": list(r)}
                             for (line, _), r in zip(lines, runs)])
            yield pa.RecordBatch.from_arrays([*batch.select(["document", "doc_id"]).columns, pa.array(rows, kind)],
                                             ["document", "doc_id", "lines"])

    kind = pa.list_(pa.struct([("line", pa.int64()), ("runs", pa.list_(pa.int32()))]))
    return documents.select("document", F.col("doc_id").cast("long"), "text").mapInArrow(
        parsed, "document long, doc_id long, lines array<struct<line:long,runs:array<int>>>") \
        .select("document", "doc_id", F.posexplode("lines").alias("at", "entry")).select("document", "doc_id", "at", "entry.*")


def later_copies(lines: DataFrame, passage_words: int) -> DataFrame:
    """``document``, ``at`` and ``length`` of every shortest run that holds enough words and occurs earlier as well."""
    stored = scratch_table(lines)
    often = stored.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    ranked = scratch_table(stored.join(often, "line").withColumnRenamed("line", "rank").dropDuplicates(["document", "at"]))
    blocks = []
    for level in range(passage_words.bit_length()):
        size = 1 << level
        ends = ranked.select("document", F.col("at").alias("second_at"), F.col("rank").alias("second"))
        decided = ranked.withColumn("length", F.explode("runs")).where(F.col("length").between(size, 2 * size - 1)) \
            .withColumn("second_at", F.col("at") + F.col("length") - size)
        blocks.append(decided.join(ends, ["document", "second_at"]))
        longer = ranked.withColumn("second_at", F.col("at") + size).join(ends, ["document", "second_at"])
        if ranked.where(F.array_max("runs") >= 2 * size).isEmpty():
            break
        pairs = longer.groupBy("rank", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        order, _ = running_total(pairs, [("rank", True), ("second", True)], weight="n", out="through")
        ranked = scratch_table(longer.join(order, ["rank", "second"])
                               .select("document", "doc_id", "at", "runs", F.col("through").alias("rank")))
    runs = blocks[0]
    for more in blocks[1:]:
        runs = runs.unionByName(more)
    runs = scratch_table(runs.select("document", "at", "length", F.struct("doc_id", "document", "at").alias("place"),
                                     F.xxhash64("length", "rank", "second").alias("interval")))
    earliest = runs.groupBy("interval").agg(F.min("place").alias("earliest"))
    return runs.join(earliest, "interval").where("place > earliest").select("document", "at", "length")


def without_repeated_lines(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` as a struct ``row`` with the ``text`` that stays and the number of ``removed_lines``.

    Of a run of whole lines with ``passage_words`` words or more, the copy with the
    smallest ``doc_id`` stays (within a text the first); later copies go, wherever
    they lie. Rows without a ``doc_id`` come first. Rows that repeat both ``doc_id``
    and text count as one document and change alike. Lines without a word stay;
    a NULL text stays NULL.
    """
    known = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    lines = line_sequences(known.select("document", "row.doc_id", "row.text"), passage_words)
    gone = later_copies(lines, passage_words).groupBy("document").agg(
        F.collect_list(F.struct("at", "length")).alias("gone"))  # at most two for each line of a text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(pc.struct_field(batch.column("row"), "text").to_pylist(), batch.column("gone").to_pylist()):
                if not runs:
                    texts.append(text)
                    removed.append(0)
                    continue
                lines = text.split("\n")
                worded = [i for i, line in enumerate(lines) if line.split()]
                drop = {worded[i] for run in runs for i in range(run["at"], run["at"] + run["length"])}
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in drop))
                removed.append(len(drop))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                             ["row", "text", "removed_lines"])

    schema = T.StructType([known.schema["row"], T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType())])
    return known.join(gone, "document", "left").select("row", "gone").mapInArrow(cut, schema)


def drop_repeated_lines(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` with later copies of passages cut out of ``text``; rows of which no word is left go."""
    cut = without_repeated_lines(documents, passage_words).where(r"removed_lines = 0 OR text RLIKE '\\S'")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text that stays of every stored document once repeated passages of lines are cut out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents).select("row.doc_id", "text", "removed_lines")
