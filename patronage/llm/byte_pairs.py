"""Byte-level BPE from a rank file: encoding to ids with character offsets, and decoding to bytes.

The ``tokenizers`` library works on characters, so every byte has a character
of its own: printable Latin-1 characters stand for themselves, the other bytes
for the characters from U+0100 on. Decoding goes back through the same table.
One character of the text can lie in several ids; decoded ids are therefore
joined as bytes first and only then read as text.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from patronage.llm.tokens import CHARACTERS_AT_ONCE, byte_characters, runs_up_to, vocabulary_file, word_encoder

#: Contractions, words, numbers and other runs, each with one space before it, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every id, from lines of base64 text and rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for text, rank in pairs:
        tokens[int(rank)] = base64.b64decode(text)
    return tokens


def tokenizer_definition(tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> str:
    """The ``tokenizers`` definition (JSON) of the vocabulary ``tokens``, each at the index that is its id.

    A token's merge is the pair that the lower-ranked merges leave of its bytes.
    """
    ranks = {t: i for i, t in enumerate(tokens)}
    table = byte_characters()
    spell = lambda token: "".join(table[b] for b in token)
    merges = []
    for token in tokens:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, len(tokens)) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((spell(parts[0]), spell(parts[1])))
    tokenizer = Tokenizer(models.BPE({spell(t): i for t, i in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every id of a definition, through the reversed byte table."""
    values = {character: b for b, character in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for spelling, i in vocabulary.items():
        tokens[i] = bytes(values[c] for c in spelling)
    return tokens


def character_offsets(ids: bytes, tokens: Sequence[bytes]) -> np.ndarray:
    """For each id the number of characters that begin before it; ids inside one character share its position."""
    pieces = [tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]
    text = np.frombuffer(b"".join(pieces), "u1")
    begun = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])[:-1]]).astype("int64") if pieces else []
    inside = np.array([len(p) > 0 and p[0] & 0xC0 == 0x80 for p in pieces], dtype="int64")
    return (begun[starts] - inside).astype("<u4") if len(pieces) else np.array([], "<u4")


def decoded_bytes(ids: bytes | None, tokens: Sequence[bytes]) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(documents: DataFrame, definition: str, offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) with, if asked for, ``offsets`` and ``decoded``.

    ``offsets`` are those of the ids' characters; ``decoded`` are the bytes read
    back from the ids in the same step, to check them. One row per row of
    ``documents``; a NULL text counts as empty and has no ids.
    """
    names = ["doc_id", "ids"] + ["offsets"] * offsets + ["decoded"] * decoded

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        tokens = token_bytes(definition) if offsets or decoded else []
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            for part in runs_up_to(sizes, CHARACTERS_AT_ONCE):  # a batch of long texts is large, and so are its ids
                ids = encoder.encode([t or "" for t in batch.column("text")[part].to_pylist()])
                columns = [batch.column("doc_id")[part], pa.array(ids, pa.binary())]
                if offsets:
                    columns.append(pa.array([character_offsets(i, tokens).tobytes() for i in ids], pa.binary()))
                if decoded:
                    columns.append(pa.array([decoded_bytes(i, tokens) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, ids binary" + ", offsets binary" * offsets + ", decoded binary" * decoded)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; other columns stay as they are.

    A column ``decoded`` that is there already is replaced.
    Cast the bytes to a string to read them: ids cut inside a character decode to part of it.
    """
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(definition)
        for batch in batches:
            texts = [decoded_bytes(i, tokens) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema)


def round_trip(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Every document's number of ids, and the SHA-256 of its ids and of the text decoded from them."""
    definition = tokenizer_definition(read_ranks(ranks_file or vocabulary_file("byte_bpe_50k.tiktoken")))
    return encode_texts(documents, definition, decoded=True).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
