"""Global order without a single partition: running totals, percentile ranks and top-k.

A window with no ``partitionBy`` moves every row into one task. Instead:

1. ``repartitionByRange`` on a total order (ties broken by a unique key) so
   Spark samples the boundaries and even heavily tied scores spread out;
2. a running sum inside each sorted partition (one pass, Arrow batches),
   with the partition's number stored in the rows;
3. that result is checkpointed once: Spark draws new range boundaries for
   every job, so the totals and the final join must read the same files;
4. the per-partition totals, one row per partition, give each partition's
   offset, which is broadcast back.

The result is exact whatever the boundaries are; they only affect balance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from patronage.session import workspace


#: Rows that one task may sort at the end of a top-k; also the longest list that Spark prunes before a window's shuffle.
SHORT_LIST = 1000


def sort_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions for ``(column, ascending)`` pairs, NULLs last either way."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def running_total(df: DataFrame, order: Sequence[tuple[str, bool]], weight: str | None = None,
                  out: str = "running_total", partitions: int | None = None) -> tuple[DataFrame, float]:
    """Add ``out``, the inclusive running sum of ``weight`` (or the 1-based row number) in ``order``.

    ``order`` must be a total order. Returns the frame and the grand total.
    """
    result, totals = running_totals(df, order, {out: weight}, partitions)
    return result, totals[out]


def running_totals(df: DataFrame, order: Sequence[tuple[str, bool]], sums: dict[str, str | None],
                   partitions: int | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Add one inclusive running sum per entry of ``sums`` (output name to weight column, or None to count).

    NULL weights count as 0. Returns the frame and the grand totals.
    """
    spark = df.sparkSession
    keys = sort_columns(order)
    # without a number, adaptive execution merges small neighbouring ranges
    ranged = (df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    outs = list(sums)

    def integral(w):
        return w is None or isinstance(df.schema[w].dataType, T.IntegralType)

    types = {o: (T.LongType() if integral(w) else T.DoubleType()) for o, w in sums.items()}
    schema = T.StructType(df.schema.fields + [T.StructField("_part", T.IntegerType())]
                          + [T.StructField(f"_local_{i}", types[o]) for i, o in enumerate(outs)])

    def local_sums(batches):
        part = TaskContext.get().partitionId()
        carried = [0] * len(outs)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            extra = {"_part": np.int32(part)}
            for i, o in enumerate(outs):
                w = sums[o]
                step = pdf[w].fillna(0).to_numpy() if w else np.ones(len(pdf), dtype=np.int64)
                acc = np.cumsum(step) + carried[i]
                carried[i] = acc[-1]
                extra[f"_local_{i}"] = pd.Series(acc, index=pdf.index)
            yield pdf.assign(**extra)

    workspace(spark)  # makes sure a reliable checkpoint folder is set
    local = ranged.mapInPandas(local_sums, schema).checkpoint(eager=True)
    contributions = [
        (F.count(F.lit(1)) if sums[o] is None else F.sum(F.coalesce(F.col(sums[o]), F.lit(0)))).alias(f"_t{i}")
        for i, o in enumerate(outs)]
    part_totals = sorted(local.groupBy("_part").agg(*contributions).collect(), key=lambda r: r["_part"])
    offsets, acc = [], [0] * len(outs)
    for row in part_totals:
        offsets.append((int(row["_part"]), *acc))
        acc = [a + (row[f"_t{i}"] or 0) for i, a in enumerate(acc)]
    off_schema = "_part int, " + ", ".join(
        f"_off_{i} {'long' if types[o] == T.LongType() else 'double'}" for i, o in enumerate(outs))
    offset_df = spark.createDataFrame(offsets or [(0, *([0] * len(outs)))], off_schema)
    result = local.join(F.broadcast(offset_df), "_part", "left")
    for i, o in enumerate(outs):
        result = result.withColumn(o, F.col(f"_local_{i}") + F.coalesce(F.col(f"_off_{i}"), F.lit(0)))
    drop = ["_part"] + [f"_local_{i}" for i in range(len(outs))] + [f"_off_{i}" for i in range(len(outs))]
    return result.drop(*drop), {o: acc[i] for i, o in enumerate(outs)}


def percentile_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Ascending rank averaged over ties, divided by the non-NULL count; NULL stays NULL.

    Distinct values are ranked with their counts, so a heavily repeated value
    is one row; the ranks join back on the value, and adaptive execution
    splits a skewed join partition.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked, n = running_total(counts, [(value, True)], weight="_ties", out="_through")
    ranks = ranked.select(
        value,
        ((F.col("_through") - F.col("_ties") + (F.col("_ties") + 1) / 2.0) / F.lit(float(n) if n else 1.0)).alias(out),
    )
    return df.join(ranks, value, "left")


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, rank_col: str = "target_rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1 in ``rank_col``.

    For a short list every task keeps its own first ``k`` rows and only those
    move; a longer one is numbered across sorted ranges.
    """
    if k <= SHORT_LIST:
        keys = sort_columns(order)
        return df.orderBy(*keys).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("long"))
    numbered, _ = running_total(df, order, out=rank_col)
    return numbered.where(F.col(rank_col) <= k)


def exact_median(long: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when the count is even).

    Each group's distinct values are ranked with their counts by a global
    running total, and only the one or two rows holding the middle positions
    are kept, so no group is ever gathered in one task. The group table (one
    row per group) is small and broadcast.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked, _ = running_total(counts, [(group, True), (value, True)], weight="_n", out="_through")
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_size"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    located = ranked.join(F.broadcast(sizes), group).withColumns({
        "_hi": F.col("_through") - F.col("_start"),
        "_lo": F.col("_through") - F.col("_start") - F.col("_n") + 1,
    })
    r1 = F.floor((F.col("_size") + 1) / 2)
    r2 = F.floor(F.col("_size") / 2) + 1
    holds1 = (F.col("_lo") <= r1) & (r1 <= F.col("_hi"))
    holds2 = (F.col("_lo") <= r2) & (r2 <= F.col("_hi"))
    return (
        located.where(holds1 | holds2)
        .groupBy(group)
        .agg(F.max_by(value, holds1.cast("int")).alias("_v1"), F.max_by(value, holds2.cast("int")).alias("_v2"))
        .select(group, ((F.col("_v1") + F.col("_v2")) / 2.0).alias(out))
    )
