"""Shards along a Hilbert curve, so that files hold narrow ranges of several columns at once.

Every dimension is cut into cells that hold about equally many rows. The cells'
coordinates give a position on the Hilbert curve, which visits neighbours one
after the other, and the rows in curve order are cut into runs of equal length.
A reader that filters by any of the dimensions can skip most files by their
minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.operators.ranking import running_total
from patronage.sources.scratch import scratch_table

CELL_BITS = 5
SHARDS = 40
PLACE_BITS = 33  # of a row's number within its partition


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with ``bits``-bit coordinates, one array per dimension.

    The coordinates are turned into the frame of each level's sub-cube, then
    Gray-coded, and their bits are interleaved.
    """
    x = [np.array(c, dtype="int64") for c in cells]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            if axis:
                x[axis] = x[axis] ^ swap
    for axis in range(1, len(x)):
        x[axis] = x[axis] ^ x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ flip) >> level & 1
    return index


def cell_starts(rows: DataFrame, column: str, cells: int) -> list:
    """The smallest value of every cell but the first, for cells of about equally many rows."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).where("value IS NOT NULL")
    through, total = running_total(counts, [("value", True)], weight="n", out="through")
    middle = (2 * F.col("through") - F.col("n")) / F.lit(2.0 * max(total, 1))
    starts = through.groupBy(F.floor(middle * cells).alias("cell")).agg(F.min("value").alias("start"))
    return sorted(r["start"] for r in starts.collect())[1:]


def shard_rows(rows: DataFrame, dimensions: Sequence[str], unique: str, shards: int = SHARDS,
               bits: int = CELL_BITS) -> DataFrame:
    """``rows`` as a struct ``row`` with its ``shard`` (from 0) and its ``slot`` there (gapless from 0).

    Shard sizes differ by one row at most. Rows of one cell are ordered by
    ``unique``, so a crowded cell spreads over many tasks. NULLs lie in a
    dimension's first cell. Repeated rows take a slot each.
    """
    starts = {d: cell_starts(rows, d, 1 << bits) for d in dimensions}

    @F.pandas_udf("long")
    def position(values: pd.DataFrame) -> pd.Series:
        cells = []
        for name, cuts in starts.items():
            known = values[name].notna()
            cell = np.zeros(len(values), dtype="int64")
            cell[known] = np.searchsorted(np.array(cuts, dtype=object), values[name][known].to_numpy(object), side="right")
            cells.append(cell)
        return pd.Series(hilbert_index(cells, bits))

    ordered = rows.select(F.struct(*rows.columns).alias("row"), position(F.struct(*dimensions)).alias("curve")) \
        .repartitionByRange("curve", f"row.{unique}").sortWithinPartitions("curve", f"row.{unique}")
    placed = scratch_table(ordered.withColumn("place", F.monotonically_increasing_id())) \
        .withColumn("part", F.shiftright("place", PLACE_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 1
    earlier = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return placed.join(earlier, "part") \
        .withColumn("number", F.col("earlier") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)) \
        .withColumn("shard", F.expr(f"CAST(number * {shards} DIV {total} AS INT)")) \
        .select("row", "shard", (F.col("number") - F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows to the new folder ``path``, one folder ``shard=N`` each, in slot order."""
    sharded.select("row.*", "shard", "slot").repartition("shard").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard by source, language and size; the size is its UTF-8 bytes plus 16."""
    text = F.coalesce("text", F.lit(""))
    described = documents.select("doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(described, ["source", "lang", "size"], "doc_id", shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents in 40 shards."""
    return document_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
