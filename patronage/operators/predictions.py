"""The prediction store: expected value from scores, run deduplication and cutoff replacement.

A scoring run replaces the cutoffs it scored and leaves the others; a run older
than the one already stored for a cutoff never replaces it. Nothing is
overwritten: new rows go to ``rows/version=<n>/cutoff_date=<day>``, and then a
new list in ``contents`` says which version each cutoff is read from. The last
list that was written to the end counts, so a run that is stopped halfway
changes nothing, and results that still read earlier versions keep working.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.scratch import scratch_table
from patronage.sources.store import latest_complete, next_version

SCORE_COLUMNS = ["churn_prob", "spend_prob", "pred_revenue_if_spend"]
VALUE_COLUMNS = ["expected_revenue", "expected_clv", "expected_loss"]
STORE_COLUMNS = ["run_id", "cutoff_date", "CustomerID", *SCORE_COLUMNS, *VALUE_COLUMNS]
STORE_SCHEMA = "run_id long, cutoff_date date, CustomerID long, " + ", ".join(f"{c} double" for c in [*SCORE_COLUMNS, *VALUE_COLUMNS])


def value_columns(churn: str = "churn_prob", spend: str = "spend_prob", revenue: str = "pred_revenue_if_spend") -> dict:
    """Expected revenue, the part kept (CLV) and the part lost to churn; NULL when an input is NULL."""
    expected = F.col(spend) * F.col(revenue)
    return {
        "expected_revenue": expected,
        "expected_clv": (F.lit(1.0) - F.col(churn)) * expected,
        "expected_loss": F.col(churn) * expected,
    }


def score_customer_value(snapshots: DataFrame) -> DataFrame:
    """One row per (run, cutoff, customer) with NaN scores as NULL and the three expected values."""
    keys = ["run_id", "cutoff_date", "CustomerID"]
    return (
        snapshots.dropDuplicates(keys)
        .select(*keys, *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in SCORE_COLUMNS])
        .withColumns(value_columns())
        .select(*STORE_COLUMNS)
    )


def dedupe_snapshot(snapshots: DataFrame) -> DataFrame:
    """The row of the highest run for each (cutoff, customer); copies within a run are identical.

    ``max_by`` aggregates partially on the map side, so a customer scored by
    many runs never gathers all its rows in one task.
    """
    cols = snapshots.columns
    return (
        snapshots.groupBy("cutoff_date", "CustomerID")
        .agg(F.max_by(F.struct(*cols), F.col("run_id")).alias("_row"))
        .select("_row.*")
    )


def winning_runs(scored: DataFrame) -> DataFrame:
    """For each cutoff, the highest run that scored it."""
    return scored.groupBy("cutoff_date").agg(F.max("run_id").alias("run_id"))


def _contents(scored: DataFrame) -> DataFrame:
    """Per cutoff its run and a checksum of its rows."""
    row = F.xxhash64(*STORE_COLUMNS).cast("decimal(38,0)")
    return scored.groupBy("cutoff_date").agg(F.max("run_id").alias("run_id"), F.count(F.lit(1)).alias("n"), F.sum(row).alias("checksum"))


def apply_runs(spark: SparkSession, scored: DataFrame, store_path: str, in_pieces: bool = False) -> None:
    """Apply scored rows to the store: each cutoff keeps the rows of its highest run.

    For each cutoff in ``scored``, a newer or the same run replaces the
    partition, and an older run changes nothing. With ``in_pieces`` the rows of
    one run may arrive in several calls: the same run then adds to its
    partition, and a customer scored again gets the new row. Partitions whose
    rows would not change are not written, so applying a run again leaves the
    store as it was.
    """
    rows = scored.join(winning_runs(scored), ["cutoff_date", "run_id"], "left_semi") \
        .select(*STORE_COLUMNS).dropDuplicates(["cutoff_date", "CustomerID"])
    staged = scratch_table(rows)
    contents = _contents_list(spark, store_path)
    if contents:
        store = read_store(spark, store_path)
        stored_runs = winning_runs(store).withColumnRenamed("run_id", "stored_run")
        staged = staged.join(stored_runs, "cutoff_date", "left").where("stored_run IS NULL OR run_id >= stored_run").drop("stored_run")
        if in_pieces:
            same_run = store.join(winning_runs(staged), ["cutoff_date", "run_id"], "left_semi")
            staged = staged.unionByName(same_run.join(staged, ["cutoff_date", "CustomerID"], "left_anti"))
        changed = _contents(staged).exceptAll(_contents(store)).select("cutoff_date")
        staged = scratch_table(staged.join(changed, "cutoff_date", "left_semi").select(*STORE_COLUMNS))
    written = [r["cutoff_date"] for r in staged.select("cutoff_date").distinct().collect()]
    if written:
        version = next_version(spark, f"{store_path}/rows", "version=")
        staged.hint("rebalance", "cutoff_date").write.partitionBy("cutoff_date").parquet(f"{store_path}/rows/version={version}")
        _publish(spark, contents | dict.fromkeys(written, version), store_path)


def _contents_list(spark: SparkSession, store_path: str) -> dict[dt.date, int]:
    """The version that each cutoff is read from: one entry per cutoff."""
    path = latest_complete(spark, f"{store_path}/contents")
    return {r["cutoff_date"]: r["version"] for r in spark.read.parquet(path).collect()} if path else {}


def _publish(spark: SparkSession, contents: dict[dt.date, int], store_path: str) -> None:
    """Switch all readers that come later to ``contents``, at once."""
    listed = spark.createDataFrame(sorted(contents.items()), "cutoff_date date, version long").coalesce(1)
    listed.write.parquet(f"{store_path}/contents/{next_version(spark, f'{store_path}/contents'):08d}")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The rows of every cutoff; filters on ``cutoff_date`` leave the other cutoffs unread."""
    paths = [f"{store_path}/rows/version={version}/cutoff_date={cutoff}" for cutoff, version in _contents_list(spark, store_path).items()]
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    rows = spark.read.schema(f"{STORE_SCHEMA}, version long").option("basePath", f"{store_path}/rows")
    return rows.parquet(*paths).select(*STORE_COLUMNS)


def latest_cutoff(store: DataFrame):
    """The newest cutoff of a store (a scan of the partition column only)."""
    return store.agg(F.max("cutoff_date")).first()[0]


def latest_predictions(spark: SparkSession, store_path: str, view: str | None = "predictions_customer_latest",
                       cutoff=None) -> DataFrame:
    """Rows of the newest cutoff (or of ``cutoff``), as a literal partition filter, registered as ``view``."""
    store = read_store(spark, store_path)
    pinned = cutoff if cutoff is not None else latest_cutoff(store)
    latest = store.where(F.col("cutoff_date") == F.lit(pinned))
    if view:
        latest.createOrReplaceTempView(view)
    return latest


def prediction_profile(store: DataFrame) -> DataFrame:
    """Rows, cutoffs, the latest cutoff and its distinct customers."""
    per_cutoff = store.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("CustomerID").alias("_customers"))
    return per_cutoff.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("cutoff_count"),
        F.max("cutoff_date").alias("latest_cutoff"),
        F.max_by("_customers", "cutoff_date").alias("latest_customers"),
    )
