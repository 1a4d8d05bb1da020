"""Snapshot jobs: windows, the latest customer snapshot, and the rolling panel.

The latest snapshot's cutoff is the end of its observation window, 104 days
before midnight of the last transaction day with the default windows. The
rolling panel covers every cutoff of the 30-day grid in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import WindowParams
from patronage.operators import features as feat
from patronage.operators import windows as win
from patronage.plans.ingest import load_fact
from patronage.sources.store import input_signature, read_stored, store

PANEL_TABLE = "customer_model_data_rollup"


def _latest(spark: SparkSession, data_dir: str, params: WindowParams) -> tuple[DataFrame, win.CutoffGrid]:
    fact = load_fact(spark, data_dir)
    _, last_day = win.day_range(fact)
    return fact, win.latest_grid(last_day, params)


def latest_windows(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return win.latest_windows(load_fact(spark, data_dir), params)


def cutoff_grid(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    grid = win.rolling_grid(*win.day_range(load_fact(spark, data_dir)), params)
    return win.grid_frame(spark, grid)


def cutoff_windows(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    grid = win.rolling_grid(*win.day_range(load_fact(spark, data_dir)), params)
    return win.cutoff_windows(spark, grid, params)


def observation_slice(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """Clean lines with ``s <= InvoiceDate < e`` for the latest observation window ``[s, e)``."""
    fact, grid = _latest(spark, data_dir, params)
    return slice_window(fact, grid.first_cutoff - dt.timedelta(days=params.observation_days), grid.first_cutoff)


def slice_window(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of ``[start, end)`` compared on the raw timestamp, so the filter reaches the Parquet scan."""
    s = dt.datetime.combine(start, dt.time())
    e = dt.datetime.combine(end, dt.time())
    return fact.where((F.col("InvoiceDate") >= F.lit(s).cast("timestamp_ntz"))
                      & (F.col("InvoiceDate") < F.lit(e).cast("timestamp_ntz")))


def _latest_features(spark: SparkSession, data_dir: str, params: WindowParams) -> DataFrame:
    fact, grid = _latest(spark, data_dir, params)
    return feat.snapshot_features(feat.staged_daily_activity(fact, grid, params), grid, params)


def customer_features(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return _latest_features(spark, data_dir, params).select("CustomerID", *feat.FEATURE_COLUMNS)


def current_features(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """Features of the customers seen in the observation window that ends with the data; no future is known for them yet."""
    fact = load_fact(spark, data_dir)
    last_day = win.day_range(fact)[1]
    if last_day is None:
        raise win.EmptyGridError("there are no dated lines")
    grid = win.CutoffGrid(last_day, 1, params.step_days)
    return feat.snapshot_features(feat.staged_daily_activity(fact, grid, params), grid, params).drop("cutoff_index")


def base_features(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return _latest_features(spark, data_dir, params).select(
        "CustomerID", "txn_count_obs", "invoice_count_obs", "gross_revenue_obs", "return_revenue_obs",
        "net_revenue_obs", "avg_revenue_per_line_obs", "first_purchase_date_obs", "last_purchase_date_obs",
        "recency_days_obs", "tenure_days_obs", "active_days_obs")


def recent_activity(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return _latest_features(spark, data_dir, params).select(
        "CustomerID", "invoice_count_30d", "invoice_count_90d", "txn_count_30d", "txn_count_90d",
        "net_revenue_30d", "net_revenue_90d")


def purchase_cadence(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return _latest_features(spark, data_dir, params).select("CustomerID", "avg_days_between_invoices")


def return_ratio(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return _latest_features(spark, data_dir, params).select(
        "CustomerID", "gross_revenue_obs", "return_revenue_obs", "return_ratio_obs")


def invoice_days(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return feat.invoice_days(observation_slice(spark, data_dir, params))


def invoice_gaps(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    return feat.invoice_gaps(invoice_days(spark, data_dir, params))


def future_activity(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    fact, grid = _latest(spark, data_dir, params)
    return feat.observed_future_activity(fact, grid, params).drop("cutoff_date")


def customer_labels(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    future = future_activity(spark, data_dir, params)
    return future.select("CustomerID", *[c.alias(n) for n, c in feat.label_columns(
        F.col("future_line_count"), F.col("future_net_revenue")).items()])


def model_dataset(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """Features and labels of the latest complete window; stores features, labels and the joined table."""
    fact, grid = _latest(spark, data_dir, params)
    snapshot = store(spark, feat.build_panel(fact, grid, params).drop("cutoff_date"), "customer_model_data", data_dir)
    store(spark, snapshot.select("CustomerID", *feat.FEATURE_COLUMNS), "customer_features", data_dir)
    store(spark, snapshot.select("CustomerID", *feat.LABEL_COLUMNS), "customer_labels", data_dir)
    return snapshot


def panel_grid(fact: DataFrame, params: WindowParams = WindowParams()) -> win.CutoffGrid:
    """The rolling grid of the fact table; an error when no cutoff fits the data."""
    grid = win.rolling_grid(*win.day_range(fact), params)
    if grid.count == 0:
        raise win.EmptyGridError("no cutoff has its observation, gap and prediction windows inside the data")
    return grid


def _panel_signature(spark: SparkSession, data_dir: str, params: WindowParams) -> str:
    return input_signature(spark, [f"{data_dir}/invoice_lines.parquet"], params)


def rolling_dataset(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """Build and store the point-in-time panel; fails, storing nothing, when the grid is empty."""
    fact = load_fact(spark, data_dir)
    grid = panel_grid(fact, params)
    return store(spark, feat.build_panel(fact, grid, params), PANEL_TABLE, data_dir, _panel_signature(spark, data_dir, params))


def current_panel(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    """The stored panel when it was built from the same input files and windows; otherwise build it."""
    stored = read_stored(spark, PANEL_TABLE, data_dir, _panel_signature(spark, data_dir, params))
    return stored if stored is not None else rolling_dataset(spark, data_dir, params)


def dataset_profile(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    panel = current_panel(spark, data_dir, params)
    return panel.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("cutoff_date").alias("cutoff_count"),
        F.avg("churn_label").alias("churn_rate"),
    )


def cutoff_profile(spark: SparkSession, data_dir: str, params: WindowParams = WindowParams()) -> DataFrame:
    panel = current_panel(spark, data_dir, params)
    return panel.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_label").alias("churn_rate"),
        F.avg((F.col("revenue_pred_window") > 0).cast("double")).alias("spend_rate"),
        F.sum("revenue_pred_window").alias("future_net_revenue"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers with a clean line in each later month."""
    from patronage.operators.cohorts import cohort_retention as retention
    return retention(load_fact(spark, data_dir))
