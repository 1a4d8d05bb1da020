"""Upkeep of the customer panel as invoice lines are delivered, month by month.

A delivery writes all rows of cutoffs that are new on the grid. Of the others it
writes the rows of customers with a delivered line in one of the cutoff's windows,
as no other row changes. What was written before stays, and a row's newest version
counts. A small table of contents per delivery lists the versions that make up every
cutoff, and is written last, so a stopped run leaves the panel of the last delivery
that was applied whole. The next run goes on from there.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import WindowParams
from patronage.operators import deliveries as dlv
from patronage.operators import features as feat
from patronage.operators import windows as win
from patronage.plans.ingest import load_fact
from patronage.session import source_path
from patronage.sources.scratch import scratch_table
from patronage.sources.store import latest_complete, names_in, next_version, read_stored, store

CONTENTS_TABLE = "panel_contents"
CHANGES_TABLE = "panel_changes"

#: Deliveries whose cutoffs are rebuilt at the same time when several are due. They depend on the lines only, not on each other.
REBUILDS_AT_ONCE = 4

PANEL_SCHEMA = """cutoff_date date, CustomerID long, txn_count_obs long, invoice_count_obs long, gross_revenue_obs double,
    return_revenue_obs double, net_revenue_obs double, avg_revenue_per_line_obs double, last_purchase_date_obs timestamp_ntz,
    first_purchase_date_obs timestamp_ntz, recency_days_obs long, tenure_days_obs long, active_days_obs long,
    invoice_count_30d long, invoice_count_90d long, txn_count_30d long, txn_count_90d long, net_revenue_30d double,
    net_revenue_90d double, avg_days_between_invoices double, return_ratio_obs double, revenue_pred_window double, churn_label int"""


def _rows_folder(spark: SparkSession, data_dir: str) -> str:
    return source_path(spark, data_dir, "panel_rows")


def panel_contents(spark: SparkSession, data_dir: str, state: str = "") -> dict[dt.date, tuple[int, ...]] | None:
    """The versions that make up every cutoff after the delivery with this ``state``, or after the last one; None if not applied."""
    path = latest_complete(spark, source_path(spark, data_dir, f"tables/{CONTENTS_TABLE}"), state)
    if path is None:
        return None
    contents = {}
    for row in spark.read.parquet(path).orderBy("cutoff_date", "version").collect():
        contents[row["cutoff_date"]] = contents.get(row["cutoff_date"], ()) + (row["version"],)
    return contents


def refreshed_panel(spark: SparkSession, data_dir: str, state: str = "") -> DataFrame:
    """The panel as the last delivery left it, or as the one with this ``state`` did."""
    folder = _rows_folder(spark, data_dir)
    contents = panel_contents(spark, data_dir, state) or {}
    paths = [f"{folder}/version={version}/cutoff_date={cutoff}" for cutoff, versions in contents.items() for version in versions]
    if not paths:
        return spark.createDataFrame([], PANEL_SCHEMA)
    written = spark.read.schema(f"{PANEL_SCHEMA}, version long").option("basePath", folder).parquet(*paths)
    values = [c for c in feat.PANEL_COLUMNS if c not in feat.KEY]
    return written.groupBy(*feat.KEY).agg(F.max_by(F.struct(*values), "version").alias("newest")).select(*feat.KEY, "newest.*")


def _publish(spark: SparkSession, data_dir: str, contents: dict[dt.date, tuple[int, ...]], state: str) -> None:
    rows = [(cutoff, version) for cutoff, versions in sorted(contents.items()) for version in versions]
    store(spark, spark.createDataFrame(rows, "cutoff_date date, version long").coalesce(1), CONTENTS_TABLE, data_dir, state)


def _with_changed_cutoffs(delivered: DataFrame, delivery: dlv.Delivery, grid: win.CutoffGrid, cutoffs: set[dt.date],
                          params: WindowParams) -> DataFrame:
    """``delivered`` with ``cutoffs``, those of ``cutoffs`` at which the delivery changes or adds the customer's row."""
    new, staying = sorted(cutoffs - delivery.before), cutoffs & delivery.before
    every = F.array(*map(F.lit, new)).cast("array<date>")
    if not staying:
        return delivered.withColumn("cutoffs", every)
    days = delivered.where(F.col("delivery_month") == F.lit(delivery.month)).select("CustomerID", "day").distinct()
    reached = [window(days, grid, params).select("CustomerID", "cutoff_date") for window in (feat.observation_days, feat.prediction_days)]
    # stored first: its size is known then, and a small table is sent to the lines instead of moving them
    revised = scratch_table(reached[0].union(reached[1]).where(F.col("cutoff_date").isin(*staying))
                            .groupBy("CustomerID").agg(F.collect_set("cutoff_date").alias("revised")))
    joined = delivered.join(revised, "CustomerID", "left" if new else "inner")
    return joined.withColumn("cutoffs", F.concat(every, F.coalesce("revised", F.array().cast("array<date>")))).drop("revised")


def _rebuild(spark: SparkSession, data_dir: str, activity: DataFrame, delivery: dlv.Delivery, cutoffs: set[dt.date],
             version: int, params: WindowParams) -> set[dt.date]:
    """Write as ``version`` the rows of ``cutoffs`` that the delivery changes or adds; returns the cutoffs that have any."""
    if not cutoffs:
        return set()
    first, last = min(cutoffs), max(cutoffs)
    grid = win.CutoffGrid(first, (last - first).days // params.step_days + 1, params.step_days)
    delivered = activity.where((F.col("delivery_month") <= F.lit(delivery.month))
                               & (F.col("day") >= F.lit(first - dt.timedelta(days=params.observation_days)))
                               & (F.col("day") < F.lit(last + dt.timedelta(days=params.horizon_days))))
    panel = feat.panel_of(_with_changed_cutoffs(delivered, delivery, grid, cutoffs, params), grid, params)
    folder = _rows_folder(spark, data_dir)
    panel.hint("rebalance", "cutoff_date").write.partitionBy("cutoff_date").parquet(f"{folder}/version={version}")
    written = [n.removeprefix("cutoff_date=") for n in names_in(spark, f"{folder}/version={version}") if n.startswith("cutoff_date=")]
    return {dt.date.fromisoformat(cutoff) for cutoff in written}


def refresh_panel(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """Apply the deliveries that the stored panel lacks, and return how each delivery so far changed it.

    A delivery is all lines ingested in one calendar month. Only cutoffs with a
    delivered line in one of their windows get new rows, and those that are new on
    the grid. If lines of an applied month were added or changed since, the panel
    goes back to the month before and takes the deliveries from there again.
    One row per ``delivery_month`` and ``cutoff_date`` that it changed.
    """
    fact = load_fact(spark, data_dir)
    days = scratch_table(dlv.delivered_days(fact))
    known = dlv.deliveries(days, params)
    applied, contents = len(known), None
    while applied and (contents := panel_contents(spark, data_dir, known[applied - 1].state)) is None:
        applied -= 1
    contents, pending = contents or {}, known[applied:]
    changed = dlv.changed_cutoffs(spark, days, pending, params)
    affected, activity = set().union(*changed.values()), None
    if affected:
        reach = win.CutoffGrid(min(affected), 2, (max(affected) - min(affected)).days)
        activity = scratch_table(feat.daily_activity(dlv.with_delivery_month(fact), reach, params, ("delivery_month",))
                                 .repartitionByRange("day").sortWithinPartitions("day"))
        changes = dlv.panel_changes(spark, activity, pending, changed, params)
        earlier = read_stored(spark, CHANGES_TABLE, data_dir)
        if earlier is not None:
            changes = changes.unionByName(earlier.where(~F.col("state").isin([d.state for d in pending])))
        store(spark, changes, CHANGES_TABLE, data_dir)
    version = next_version(spark, _rows_folder(spark, data_dir), "version=")
    with ThreadPoolExecutor(REBUILDS_AT_ONCE) as pool:
        rebuilt = pool.map(lambda i, d: _rebuild(spark, data_dir, activity, d, changed[d.month] & d.after, version + i, params),
                           range(len(pending)), pending)
        for number, (delivery, written) in enumerate(zip(pending, rebuilt), version):
            contents = {c: v for c, v in contents.items() if c in delivery.after}
            contents |= {c: contents.get(c, ()) + (number,) for c in written}
            _publish(spark, data_dir, contents, delivery.state)
    if known and read_stored(spark, CONTENTS_TABLE, data_dir, known[-1].state) is None:  # lines were taken back
        _publish(spark, data_dir, contents, known[-1].state)
    log = read_stored(spark, CHANGES_TABLE, data_dir)
    if log is None:
        log = spark.createDataFrame([], "state string, delivery_month date, cutoff_date date, " + ", ".join(f"{c} long" for c in dlv.CHANGE_COLUMNS))
    return log.where(F.col("state").isin([d.state for d in known])).select("delivery_month", "cutoff_date", *dlv.CHANGE_COLUMNS)
