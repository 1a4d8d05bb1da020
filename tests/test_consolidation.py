"""Merging the feed with spreadsheet lines, and scoring customers who have no labels yet."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from patronage.operators import cleaning, predictions as pred
from patronage.plans import ingest, snapshots, training
from patronage.session import source_path

COLUMNS = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, Country string"


def test_copies_are_counted_per_source(spark):
    day = dt.datetime(2024, 1, 2)
    lamp, accent, unknown = [("1", "A", text, 2, day, 1.5, 7, "UK") for text in ("lamp", "lámp", None)]
    feed = spark.createDataFrame([lamp, lamp, accent, unknown] + [unknown] * 50, COLUMNS)
    sheet = spark.createDataFrame([lamp, unknown, ("2", "A", "Lamp", -1, day, 1.5, 7, None)], COLUMNS).withColumn("source_path", F.lit("x"))
    rows = {(r.InvoiceNo, r.Description): (r.net_revenue, r.feed_copies, r.workbook_copies)
            for r in cleaning.consolidated({"feed": feed, "workbook": sheet}).collect()}
    assert rows == {("1", "lamp"): (3.0, 2, 1), ("1", "lámp"): (3.0, 1, 0), ("1", None): (3.0, 51, 1), ("2", "Lamp"): (-1.5, 0, 1)}


def test_every_delivered_line_is_in_the_merged_table_once(spark, sf001):
    merged = ingest.consolidate_transactions(spark, sf001)
    counted = Counter()
    for name, fact in (("feed", ingest.load_fact(spark, sf001)), ("workbook", ingest.ingest_workbooks(spark, sf001))):
        assert merged.agg(F.sum(f"{name}_copies")).first()[0] == fact.count() > 0
        counted.update(tuple(r) for r in fact.select(*cleaning.LINE_COLUMNS).collect())
    rows = merged.collect()
    assert {tuple(r)[:8]: r.feed_copies + r.workbook_copies for r in rows} == counted and len(rows) == len(counted)


def test_customers_without_labels_are_scored(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "MODEL_STORE_TABLE", "predictions_with_current_customers")  # other tests count the rows of theirs
    trained = training.train_and_score(spark, sf0001)
    store = source_path(spark, sf0001, training.MODEL_STORE_TABLE)
    scores = training.score_current_customers(spark, sf0001)
    last = snapshots.latest_windows(spark, sf0001).first().prediction_end
    lines = snapshots.slice_window(ingest.load_fact(spark, sf0001), last - dt.timedelta(days=180), last)
    rows = scores.collect()
    assert {r.CustomerID for r in rows} == {r[0] for r in lines.select("CustomerID").distinct().collect()} and len({r.CustomerID for r in rows}) == len(rows)
    for r in rows:
        assert r.cutoff_date == last and 0 <= r.churn_prob <= 1 and 0 <= r.spend_prob <= 1 and r.pred_revenue_if_spend >= 0
        assert abs(r.expected_clv + r.expected_loss - r.expected_revenue) < 1e-9 * (1 + r.expected_revenue)
    stored = pred.read_store(spark, store).drop("run_id")
    assert stored.where(F.col("cutoff_date") == F.lit(last)).exceptAll(scores.select(stored.columns)).isEmpty()
    assert stored.where(F.col("cutoff_date") != F.lit(last)).exceptAll(trained.select(stored.columns)).isEmpty()
    assert stored.count() == trained.count() + len(rows)
