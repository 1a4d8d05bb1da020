"""How far variables have moved from a baseline: the greatest distance of two cumulative distributions.

All variables and cutoffs are compared in one pass over their distinct values.
Running totals across range partitions give every distribution at once, so no
task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import finite_or_null
from patronage.operators.ranking import running_total
from patronage.sources.scratch import scratch_table

#: Values are compared after rounding, so that the order in which sums were formed does not matter.
DECIMALS = 6


def stacked(rows: DataFrame, variables: list[str]) -> DataFrame:
    """``cutoff_date``, ``variable`` and ``value`` (NULL if missing, NaN or infinite), one row per row and variable."""
    values = F.array(*[F.struct(F.lit(v).alias("variable"), finite_or_null(v).alias("value")) for v in variables])
    return rows.select("cutoff_date", F.explode(values).alias("v")).select("cutoff_date", "v.*")


def drift(values: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each variable's distribution per cutoff against that of all ``baseline`` cutoffs together.

    ``values`` is a ``stacked`` table and ``baseline`` has a ``cutoff_date`` per
    row. ``drift`` is the greatest difference, over all x, between the shares of
    present values up to x; NULL when either side has none. A cutoff's share
    jumps at its own values only, so the difference is greatest at one of them
    or just before it.
    """
    marks = baseline.select("cutoff_date", F.lit(1).alias("base"))
    counts = scratch_table(values.groupBy("variable", "cutoff_date", (F.round("value", DECIMALS) + F.lit(0.0)).alias("value"))
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
                           .join(F.broadcast(marks), "cutoff_date", "left").withColumn("base", F.coalesce("base", F.lit(0))))
    present = counts.where("value IS NOT NULL")

    base = present.groupBy("variable", "value").agg(F.sum(F.col("n") * F.col("base")).alias("base_n"))
    own, _ = running_total(present.select("variable", "cutoff_date", "value", "n"), [("variable", True), ("cutoff_date", True), ("value", True)], "n", "own_through")
    base, _ = running_total(base, [("variable", True), ("value", True)], "base_n", "base_through")
    # totals run through all variables and cutoffs; each starts where the one before it ended
    own_sizes = own.groupBy("variable", "cutoff_date").agg(F.min(F.col("own_through") - F.col("n")).alias("own_start"), F.sum("n").alias("own_size"))
    base_sizes = base.groupBy("variable").agg(F.min(F.col("base_through") - F.col("base_n")).alias("base_start"), F.sum("base_n").alias("base_size"))
    both = own.join(base, ["variable", "value"]).join(F.broadcast(own_sizes), ["variable", "cutoff_date"]).join(F.broadcast(base_sizes), "variable")
    share = lambda through, side: F.try_divide(through - F.col(f"{side}_start"), f"{side}_size")
    at = share(F.col("own_through"), "own") - share(F.col("base_through"), "base")
    before = share(F.col("base_through") - F.col("base_n"), "base") - share(F.col("own_through") - F.col("n"), "own")
    distances = both.groupBy("variable", "cutoff_date").agg(F.max(F.greatest(at, before)).alias("drift"))

    size = F.when(F.col("value").isNotNull(), F.col("n"))
    means = counts.groupBy("variable").agg(F.try_divide(F.sum(F.col("total") * F.col("base")), F.sum(size * F.col("base"))).alias("baseline_mean"))
    rows = counts.groupBy("cutoff_date", "variable").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing_count"),
        F.try_divide(F.sum("total"), F.sum(size)).alias("mean_value"))
    return rows.join(F.broadcast(means), "variable").join(distances, ["variable", "cutoff_date"], "left") \
        .select("cutoff_date", "variable", "row_count", "missing_count", "mean_value", "baseline_mean", "drift")
