"""Token-id files: canonical Huffman codes, one bit stream per document, readable from many points.

Writing counts every id of the corpus once, derives code lengths of at most
``LONGEST_CODE`` bits (package-merge, bounded by the vocabulary) and stores each
document's codes as one row of a Parquet table in document order. Every
``BLOCK`` ids the bit offset is noted, so the blocks of a document decode
independently; a reader steps through all blocks of a batch side by side with
one table lookup per id.

A folder holds ``code`` (the code length of every id) and ``ids`` (one row per
document, in folders ``part=0``, ``part=1``, ... of ascending ``doc_id``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from patronage.llm.byte_pairs import encode_texts
from patronage.llm.tokens import runs_up_to, vocabulary_file
from patronage.sources.scratch import scratch_folder, scratch_table

LONGEST_CODE = 20
BLOCK = 256
END_OF_DOCUMENT = 2

#: Ids coded or decoded at a time, which bounds a task's memory.
IDS_AT_ONCE = 250_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits; 0 for ids that never occur.

    Package-merge: each round joins neighbours of the sorted list into packages
    and merges them with the single ids; how often an id is among the cheapest
    ``2n - 2`` entries, over all rounds, is its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype="u1")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype("int64")
    merged, singles_before = single, np.arange(1, len(single) + 1)
    rounds = []
    for _ in range(longest - 1):
        rounds.append(singles_before)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, packages])
        by_weight = np.argsort(both, kind="stable")
        merged, singles_before = both[by_weight], np.cumsum(by_weight < len(single))
    take = 2 * len(single) - 2
    for singles in [singles_before, *reversed(rounds)]:
        own = singles[take - 1] if take else 0
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ascending by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = 1 << (LONGEST_CODE - lengths[order].astype("int64"))  # share of the code space
    first = np.cumsum(width) - width
    codes = np.zeros(len(lengths), dtype="u4")
    codes[order] = first >> (LONGEST_CODE - lengths[order].astype("int64"))
    return codes


def pack_bits(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> list[tuple[bytes, bytes]]:
    """For documents of ``sizes`` ids, in a row in ``ids``: their bits, and the bit offsets of their later blocks."""
    bits = lengths[ids].astype("int64")
    ends = np.concatenate([[0], np.cumsum(bits)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    size_bits = ends[bounds[1:]] - ends[bounds[:-1]]
    byte_bounds = np.concatenate([[0], np.cumsum(-(-size_bits // 8))])
    within = ends[:-1] - np.repeat(ends[bounds[:-1]], sizes)  # bits before each id in its document
    at = within + np.repeat(8 * byte_bounds[:-1], sizes)
    shifted = codes[ids] << (32 - bits - (at & 7)).astype("u4")
    byte = at >> 3
    first = np.flatnonzero(np.diff(byte, prepend=-1))
    value, byte = np.bitwise_or.reduceat(shifted, first), byte[first]
    out = np.zeros(byte_bounds[-1] + 4, dtype="u1")
    for k in range(4):
        out[byte + k] |= (value >> np.uint32(24 - 8 * k)).astype("u1")
    return [(out[byte_bounds[i]:byte_bounds[i + 1]].tobytes(),
             within[bounds[i]:bounds[i + 1]][BLOCK::BLOCK].astype("<u8").tobytes()) for i in range(len(sizes))]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible ``LONGEST_CODE`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0].astype("u4")
    width = 1 << (LONGEST_CODE - lengths[order].astype("int64"))
    ids = np.zeros(1 << LONGEST_CODE, dtype="u4")
    ids[: width.sum()] = np.repeat(order, width)
    return ids, lengths[ids]


def unpack_bits(streams: list[bytes], checkpoints: list[bytes], sizes: np.ndarray,
                table: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The ids of every stream. All blocks advance together, one id at a step."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in streams])[:-1]]).astype("int64") * 8
    blocks = -(-sizes // BLOCK)
    at = np.repeat(starts, blocks)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at[nth > 0] += np.frombuffer(b"".join(checkpoints), "<u8").astype("int64")
    left = np.minimum(BLOCK, np.repeat(sizes, blocks) - nth * BLOCK)
    order = np.argsort(-left, kind="stable")
    at, left = at[order], left[order]
    data = b"".join(streams) + bytes(8)
    words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))  # eight bytes from every byte on
    ids, lengths = table
    out = np.zeros((len(at), BLOCK), dtype="<u4")
    for step in range(BLOCK):
        alive = len(left) - np.searchsorted(left[::-1], step, side="right")
        if not alive:
            break
        now = at[:alive]
        key = words[now >> 3].astype("u8") << (now & 7).astype("u8") >> np.uint64(64 - LONGEST_CODE)
        out[:alive, step] = ids[key]
        now += lengths[key]
    in_order = np.empty_like(out)
    in_order[order] = out
    whole = in_order.reshape(-1)
    first = (np.cumsum(blocks) - blocks) * BLOCK
    return [whole[f:f + n] for f, n in zip(first.tolist(), sizes.tolist())]


def count_ids(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id below ``vocabulary`` occurs in the ``ids`` of all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype="int64")
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, dtype="int64")
    for row in encoded.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(encoded: DataFrame, path: str, vocabulary: int) -> None:
    """Write the ``ids`` (little-endian unsigned 32-bit) of every ``doc_id`` to the new folder ``path``.

    Documents lie in ascending order of ``doc_id``, a NULL one first, in as many
    parts as Spark has shuffle partitions. Rows that repeat a ``doc_id`` stay
    apart, side by side. ``encoded`` is read several times and should be stored.
    """
    spark = encoded.sparkSession
    lengths = code_lengths(count_ids(encoded, vocabulary))
    codes = canonical_codes(lengths)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = np.unique(np.array(encoded.agg(F.percentile_approx("doc_id", shares or [1.0])).first()[0] or [], dtype="int64"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = batch.column("ids").to_pylist()
            sizes = np.array([len(s) // 4 for s in streams], dtype="int64")
            places = np.searchsorted(cuts, batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()).astype("i4")
            for part in runs_up_to(sizes.tolist(), IDS_AT_ONCE):
                packed = pack_bits(np.frombuffer(b"".join(streams[part]), "<u4"), sizes[part], codes, lengths)
                bits, checkpoints = zip(*packed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(sizes[part]), pa.array(bits, pa.binary()),
                     pa.array(checkpoints, pa.binary()), pa.array(places[part])], ["doc_id", "n_tokens", "bits", "checkpoints", "part"])

    before = Window.partitionBy("part").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    encoded.mapInArrow(coded, "doc_id long, n_tokens long, bits binary, checkpoints binary, part int") \
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))) \
        .write.partitionBy("part").parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids`` from a written folder."""
    table = decoding_table(np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], "u1"))
    stored = spark.read.schema("doc_id long, n_tokens long, bits binary, checkpoints binary, start long, part int") \
        .parquet(f"{path}/ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total")) \
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            streams, checkpoints = batch.column("bits").to_pylist(), batch.column("checkpoints").to_pylist()
            for part in runs_up_to(sizes.tolist(), IDS_AT_ONCE):
                ids = unpack_bits(streams[part], checkpoints[part], sizes[part], table)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[part] for c in ("doc_id", "start", "n_tokens")),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return stored.join(parts, "part").withColumn("start", F.col("start") + F.col("earlier")) \
        .select("doc_id", "start", "n_tokens", "bits", "checkpoints") \
        .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def stored_ids(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Ids of all ``documents``, each with an end id, written to token files and read back; with their checksum.

    A NULL text counts as empty. The files live as long as the program.
    """
    with open(tokenizer_file or vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    ids = encode_texts(documents, definition).withColumn("ids", F.concat("ids", F.lit(end)))
    path = scratch_folder(documents.sparkSession)
    write_token_files(scratch_table(ids), path, Tokenizer.from_str(definition).get_vocab_size())
    return read_token_files(documents.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents' ids through token files."""
    return stored_ids(spark.read.parquet(f"{data_dir}/documents.parquet"))
