"""Stored tables, the prediction store and report files: reruns, other inputs, and replaced files."""

import csv
import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.operators import predictions as pred
from patronage.plans import campaigns, ingest
from patronage.session import source_path
from patronage.sources.store import read_stored, store


def scores(spark, rows):
    return spark.createDataFrame([(run, customer, p, 0.5, 100.0) for run, customer, p in rows],
                                 "run_id long, CustomerID long, churn_prob double, spend_prob double, pred_revenue_if_spend double") \
        .withColumn("cutoff_date", F.lit("2024-01-01").cast("date"))


def write_input(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_inputs_do_not_mix_and_held_results_stay_readable(spark, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    held = store(spark, spark.range(3), "numbers", first)
    store(spark, spark.range(5), "numbers", second)
    store(spark, spark.range(4), "numbers", first, signature="new")
    assert held.count() == 3 and read_stored(spark, "numbers", second).count() == 5
    assert read_stored(spark, "numbers", first, "new").count() == 4 and read_stored(spark, "numbers", first, "old") is None

    write_input(scores(spark, [(1, 1, 0.1), (1, 2, 0.2)]), first, "score_snapshots")
    write_input(scores(spark, [(1, 7, 0.7)]), second, "score_snapshots")
    for folder, expected in ((first, {1, 2}), (second, {7}), (first, {1, 2})):
        assert {r.CustomerID for r in campaigns.write_prediction_store(spark, folder).collect()} == expected


def test_rescoring_replaces_a_cutoff_and_pieces_add_up(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = lambda: {(r.run_id, r.CustomerID, r.churn_prob) for r in pred.read_store(spark, path).collect()}
    apply = lambda given, **how: pred.apply_runs(spark, pred.score_customer_value(scores(spark, given)), path, **how)
    apply([(5, 1, 0.1), (5, 2, 0.2), (5, 3, 0.3)])
    apply([(5, 1, 0.9), (5, 2, 0.2)])
    assert rows() == {(5, 1, 0.9), (5, 2, 0.2)}
    files = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    apply([(5, 1, 0.9), (5, 2, 0.2)])
    apply([(4, 8, 0.8)])
    assert set(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files  # nothing to change, nothing written
    apply([(5, 2, 0.5), (5, 4, 0.4)], in_pieces=True)
    assert rows() == {(5, 1, 0.9), (5, 2, 0.5), (5, 4, 0.4)}
    apply([(6, 9, 0.9)], in_pieces=True)
    assert rows() == {(6, 9, 0.9)}


def test_a_write_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    rows = lambda df: {(r.run_id, r.CustomerID, str(r.cutoff_date)) for r in df.collect()}
    apply = lambda given, day: pred.apply_runs(spark, pred.score_customer_value(
        scores(spark, given).withColumn("cutoff_date", F.lit(day).cast("date"))), path, in_pieces=True)
    assert rows(pred.read_store(spark, path)) == set()
    apply([(1, 1, 0.1), (1, 2, 0.2)], "2024-01-01")
    apply([(1, 5, 0.5)], "2024-02-01")
    held = pred.read_store(spark, path)
    before = {(1, 1, "2024-01-01"), (1, 2, "2024-01-01"), (1, 5, "2024-02-01")}

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(pred, "_publish", stopped)  # all rows are written, but the switch never comes
        with pytest.raises(KeyboardInterrupt):
            apply([(1, 3, 0.3)], "2024-01-01")
    assert rows(pred.read_store(spark, path)) == before
    apply([(1, 3, 0.3)], "2024-01-01")
    assert rows(pred.read_store(spark, path)) == before | {(1, 3, "2024-01-01")}
    assert rows(held) == before


def test_infinite_scores_pass_through(spark):
    row = pred.score_customer_value(scores(spark, [(1, 1, float("inf")), (1, 2, float("nan"))])).orderBy("CustomerID").collect()
    assert row[0].churn_prob == float("inf") and row[1].churn_prob is None


def test_a_feed_without_clean_lines(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet").where("CustomerID IS NULL")
    write_input(lines, str(tmp_path), "invoice_lines")
    assert ingest.ingest_transactions(spark, str(tmp_path)).count() == 0
    assert ingest.stored_quarantine(spark, str(tmp_path)).count() == lines.count()
    with pytest.raises(LookupError):
        ingest.stored_quarantine(spark, str(tmp_path / "other"))


def test_report_files_open_with_plain_python(spark, sf001):
    report = campaigns.run_report(spark, sf001).collect()
    folder = source_path(spark, sf001, "reports")
    with open(sorted(glob.glob(f"{folder}/run_report_*.json"))[-1], encoding="utf-8") as file:
        written = json.load(file)
    assert written["assumptions"]["source"] == campaigns.STORE_TABLE
    assert len(report) == len(written["top_preview"]["loss_only_top"]) + len(written["top_preview"]["blended_top"]) > 0
    assert {r.roi for r in report if r.strategy == "blended"} == {written["strategy_blended"]["roi"]}
    for key in ("loss_csv", "blended_csv"):
        with open(written["files"][key], encoding="utf-8") as file:
            ranks = [int(r["target_rank"]) for r in csv.DictReader(file)]
        assert ranks == list(range(1, len(ranks) + 1)) and ranks


def test_a_replaced_file_starts_the_stream_over_and_an_added_one_does_not(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    half = lines.where("CustomerID % 2 = 0")
    write_file = lambda df, name: pq.write_table(df.toArrow(), tmp_path / name)
    clean = lambda df: ingest.cleaning.clean_transactions(df).count()
    write_file(half, "invoice_lines.parquet")
    assert ingest.stream_ingest_transactions(spark, str(tmp_path)).count() == clean(half)
    write_file(lines, "invoice_lines.parquet")
    assert ingest.stream_ingest_transactions(spark, str(tmp_path)).count() == clean(lines)
    write_file(half, "invoice_lines_2.parquet")
    assert ingest.stream_ingest_transactions(spark, str(tmp_path)).count() == clean(lines) + clean(half)
