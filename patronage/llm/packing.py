"""Packing tokenized documents into fixed-length training sequences with next to no padding.

Full windows are cut off each document first. What remains of every document
is shorter than a window, so the lengths form a table of counts no longer than
the window, whatever the size of the corpus. The minimum-bin-slack search runs
on that table: starting from the longest length left, a bitset of reachable
sums finds the multiset of lengths that fills a window closest to its capacity,
and the same multiset is used for as many windows as the counts allow.

Documents never meet in one task: a piece finds its window by its number
among the pieces of equal length, and that number is counted within the part
of the data that holds the piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.llm.tokens import vocabulary_file, word_encoder
from patronage.sources.scratch import scratch_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def cut_documents(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document with ``end_id`` after it, cut into pieces of at most ``capacity`` ids.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty, so every row
    gives at least one piece. Returns ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``. ``definition`` is the tokenizer's JSON.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for at in range(0, len(ids), width):
                    piece = ids[at:at + width]
                    rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest one in it, whose sum comes closest to ``capacity`` from below.

    Bit ``s`` of the set ``reachable`` says that some choice among the lengths
    seen so far sums to ``s``. Copies of a length are offered in blocks of 1, 2,
    4, ... so that every number of copies can be formed. The search ends as soon
    as the capacity itself is reachable; the choice is read off backwards.
    """
    longest = max(counts)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reachable, history = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        block = 1
        while left > 0 and not reachable >> room & 1:
            copies = min(block, left)
            history.append((length, copies, reachable))
            reachable |= (reachable << copies * length) & within
            left -= copies
            block *= 2
        if reachable >> room & 1:
            break
    total = reachable.bit_length() - 1
    chosen = {longest: 1}
    for length, copies, before in reversed(history):
        if not before >> total & 1:
            total -= copies * length
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Windows for all pieces, as runs of equal windows.

    One row per run and length: pieces of ``length`` numbered from ``first`` on
    go to the windows from ``sequence`` on, ``copies`` in each, side by side
    from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fullest_window(left, capacity)
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], sequence, copies, offset))
            offset += length * copies
            used[length] += times * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, in place of columns of these names; others stay as they are.

    ``pieces`` has ``length`` between 1 and ``capacity``. Offsets in a sequence
    have no gaps from 0. The table of counts and the plan made from it are
    bounded by ``capacity``. Equal pieces are interchangeable; an empty input
    gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored = scratch_table(pieces.select(F.struct(*pieces.columns).alias("piece"),
                                         F.monotonically_increasing_id().alias("place")))
    length = F.col("piece.length")
    part = F.shiftright("place", 33)  # the task that wrote the piece
    sizes = stored.groupBy(length.alias("size"), part.alias("part")).agg(F.count(F.lit(1)).alias("pieces"))
    counts = {r["size"]: r["n"] for r in sizes.groupBy("size").agg(F.sum("pieces").alias("n")).collect()}
    plan = plan_windows(counts, capacity)
    runs = {size: rows.to_numpy() for size, rows in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(size), 2), dtype="int64")
        for value, rows in size.groupby(size).groups.items():
            run, nth = runs[value], number[rows].to_numpy()
            found = run[np.searchsorted(run[:, 1], nth, side="right") - 1]
            _, first, sequence, copies, offset = found.T
            at = size.index.get_indexer(rows)
            out[at, 0] = sequence + (nth - first) // copies
            out[at, 1] = offset + (nth - first) % copies * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("size", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("size", "part").orderBy("place")
    numbered = stored.select("piece", "place", length.alias("size"), part.alias("part")) \
        .withColumn("nth", F.row_number().over(within) - 1).join(starts, ["size", "part"])
    return numbered.withColumn("placed", place("size", F.col("earlier") + F.col("nth"))) \
        .select("piece.*", "placed.sequence_id", "placed.offset")


def padding_share(packed: DataFrame, capacity: int = SEQUENCE_TOKENS) -> float:
    """Share of padding when every sequence is filled up to ``capacity``; 0 for an empty input."""
    row = packed.agg(F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("ids")).first()
    return 1 - row["ids"] / (row["n"] * capacity) if row["n"] else 0.0


def pack_table(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of ``documents`` with its token ``ids`` and its place in the training sequences."""
    with open(tokenizer_file or vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return pack_pieces(cut_documents(documents, definition))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens, with a checksum in place of the ids."""
    packed = pack_table(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
