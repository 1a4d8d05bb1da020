"""What a month's delivery of invoice lines changes in the customer panel.

Lines arrive late, so a delivery reaches back over many cutoffs. Everything
that is gathered here is counted by month, calendar day and cutoff, and does
not grow with the number of lines.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.config import WindowParams
from patronage.operators import windows as win
from patronage.sources.store import RESULTS_VERSION

CHANGE_COLUMNS = ["added_rows", "removed_rows", "feature_revisions", "label_revisions"]


@dataclass(frozen=True)
class Delivery:
    """One month's lines: the cutoffs before and after it, and a digest of everything delivered so far."""

    month: dt.date
    state: str
    before: frozenset[dt.date]
    grid: win.CutoffGrid

    @property
    def after(self) -> frozenset[dt.date]:
        return frozenset(self.grid.cutoffs)


def with_delivery_month(fact: DataFrame) -> DataFrame:
    """Add ``delivery_month``, the first day of the month in which a line was ingested."""
    return fact.withColumn("delivery_month", F.trunc(F.to_date("ingested_at"), "month"))


def delivered_days(fact: DataFrame) -> DataFrame:
    """Number and checksum of the dated clean lines of every (``delivery_month``, ``day``)."""
    line = F.xxhash64("CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice").cast("decimal(38,0)")
    return with_delivery_month(fact).where("InvoiceDate IS NOT NULL") \
        .groupBy("delivery_month", F.to_date("InvoiceDate").alias("day")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line).alias("checksum"))


def deliveries(days: DataFrame, params: WindowParams = WindowParams()) -> list[Delivery]:
    """All deliveries in month order. Two states are equal only if the same lines came in the same months."""
    months = days.groupBy("delivery_month").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("lines").alias("lines"), F.sum("checksum").alias("checksum"))
    found, first, last, before, state = [], dt.date.max, dt.date.min, frozenset(), f"{params} {RESULTS_VERSION}"
    for row in months.orderBy("delivery_month").collect():
        first, last = min(first, row["first"]), max(last, row["last"])
        state = hashlib.sha256(f"{state} {row['delivery_month']} {row['lines']} {row['checksum']}".encode()).hexdigest()[:16]
        found.append(Delivery(row["delivery_month"], state, before, win.rolling_grid(first, last, params)))
        before = found[-1].after
    return found


def in_observation(day: Column, cutoff: Column, params: WindowParams) -> Column:
    return (day >= F.date_sub(cutoff, params.observation_days)) & (day < cutoff)


def in_prediction(day: Column, cutoff: Column, params: WindowParams) -> Column:
    return (day >= F.date_add(cutoff, params.gap_days)) & (day < F.date_add(cutoff, params.horizon_days))


def changed_cutoffs(spark: SparkSession, days: DataFrame, pending: list[Delivery],
                    params: WindowParams = WindowParams()) -> dict[dt.date, set[dt.date]]:
    """Per delivery month the cutoffs that enter or leave the grid, or have a delivered line in a window."""
    changed = {d.month: set(d.before ^ d.after) for d in pending}
    staying = [(d.month, c) for d in pending for c in d.before & d.after]
    if staying:
        kept = spark.createDataFrame(staying, "delivery_month date, cutoff_date date").alias("k")
        day, cutoff = F.col("d.day"), F.col("k.cutoff_date")
        touches = (F.col("k.delivery_month") == F.col("d.delivery_month")) \
            & (in_observation(day, cutoff, params) | in_prediction(day, cutoff, params))
        for row in kept.join(days.alias("d"), touches, "left_semi").collect():
            changed[row["delivery_month"]].add(row["cutoff_date"])
    return changed


def panel_changes(spark: SparkSession, activity: DataFrame, pending: list[Delivery], changed: dict[dt.date, set[dt.date]],
                  params: WindowParams = WindowParams()) -> DataFrame:
    """Customers gained, lost and revised by every pending delivery, per changed cutoff.

    ``activity`` holds the daily activity of all deliveries so far in the
    windows of the changed cutoffs, with its ``delivery_month``. A customer is
    in a cutoff's panel from the first delivery with a line in its observation
    window; what later deliveries bring for them is a revision.
    """
    steps = [(d.month, d.state, c, c in d.before, c in d.after) for d in pending for c in changed[d.month]]
    grid = spark.createDataFrame(steps, "delivery_month date, state string, cutoff_date date, before boolean, after boolean")
    cutoff = F.col("cutoff_date")
    window_days = grid.select("cutoff_date").distinct().select("cutoff_date", F.explode(F.sequence(
        F.date_sub(cutoff, params.observation_days), F.date_add(cutoff, params.horizon_days - 1))).alias("day"))
    observed, predicted = (F.max(inside(F.col("day"), cutoff, params)) for inside in (in_observation, in_prediction))
    seen = activity.select("delivery_month", "CustomerID", "day").join(window_days, "day") \
        .groupBy("cutoff_date", "CustomerID", "delivery_month").agg(observed.alias("observed"), predicted.alias("predicted"))
    entered = F.min(F.when(F.col("observed"), F.col("delivery_month"))).over(Window.partitionBy("cutoff_date", "CustomerID"))
    known = F.col("delivery_month") > F.col("entered")
    counts = seen.withColumn("entered", entered).groupBy("cutoff_date", "delivery_month").agg(
        F.count_if(F.col("delivery_month") == F.col("entered")).alias("gained"),
        F.count_if(known & F.col("observed")).alias("features"), F.count_if(known & F.col("predicted")).alias("labels"))
    so_far = F.sum(F.coalesce("gained", F.lit(0))).over(Window.partitionBy("cutoff_date").orderBy("delivery_month"))
    stays = F.col("before") & F.col("after")
    changes = {
        "added_rows": F.when(stays, F.col("gained")).when(F.col("after"), F.col("so_far")),
        "removed_rows": F.when(F.col("before") & ~F.col("after"), F.col("so_far") - F.coalesce("gained", F.lit(0))),
        "feature_revisions": F.when(stays, F.col("features")),
        "label_revisions": F.when(stays, F.col("labels")),
    }
    return grid.join(counts, ["cutoff_date", "delivery_month"], "full").withColumn("so_far", so_far).where("state IS NOT NULL") \
        .select("state", "delivery_month", "cutoff_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in changes.items()]) \
        .where(F.greatest(*CHANGE_COLUMNS) > 0)
