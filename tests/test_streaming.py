"""Streaming jobs stopped and restarted between batches end with the batch jobs' tables."""

import os
import shutil
import tempfile

import pytest

from patronage.operators import cleaning
from patronage.operators import predictions as pred
from patronage.plans import campaigns, ingest
from patronage.sources.invoices import read_invoice_lines
from patronage.streaming import jobs


def _rows(df, cols):
    def key(row):
        return tuple((v is not None, "" if v is None else str(v)) for v in row)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def _split_files(df, parts: int, folder: str, order: list[str]) -> list[str]:
    df.repartitionByRange(parts, *order).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_feed_ingest_survives_restarts(spark, sf0001, scratch):
    raw = read_invoice_lines(spark, f"{sf0001}/invoice_lines.parquet")
    parts = _split_files(raw, 4, f"{scratch}/parts", ["ingested_at", "InvoiceNo", "StockCode"])
    source, fact, ck = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ck"
    os.makedirs(source)
    for i, batch in enumerate([parts[:2], parts[2:]]):
        for p in batch:
            shutil.copy(p, source)
        jobs.start_feed_ingest(spark, source, fact, ck, files_per_batch=1).awaitTermination()
    jobs.start_feed_ingest(spark, source, fact, ck).awaitTermination()  # nothing new: nothing added
    cols = cleaning.clean_transactions(raw).columns
    assert _rows(spark.read.parquet(fact), cols) == _rows(cleaning.clean_transactions(raw), cols)


@pytest.mark.parametrize("reverse", [False, True])
def test_prediction_store_survives_restarts(spark, sf0001, scratch, reverse):
    snaps = spark.read.parquet(f"{sf0001}/score_snapshots.parquet")
    parts = _split_files(snaps, 5, f"{scratch}/parts", ["run_id", "CustomerID"])
    if reverse:
        parts = parts[::-1]
    source, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    os.makedirs(source)
    for i, batch in enumerate([parts[:2], parts[2:]]):
        for j, p in enumerate(batch):
            # file names keep the delivery order
            shutil.copy(p, os.path.join(source, f"{i}{j}-{os.path.basename(p)}"))
        jobs.start_prediction_store(spark, source, store, ck, files_per_batch=1).awaitTermination()
    expected_path = f"{scratch}/expected"
    pred.apply_runs(spark, pred.score_customer_value(snaps), expected_path)
    cols = pred.STORE_COLUMNS
    assert _rows(pred.read_store(spark, store), cols) == _rows(pred.read_store(spark, expected_path), cols)


def test_store_replay_changes_nothing(spark, sf0001, scratch):
    snaps = pred.score_customer_value(spark.read.parquet(f"{sf0001}/score_snapshots.parquet"))
    path = f"{scratch}/store"
    pred.apply_runs(spark, snaps, path)
    before = _rows(pred.read_store(spark, path), pred.STORE_COLUMNS)
    pred.apply_runs(spark, snaps, path)
    oldest = snaps.agg({"run_id": "min"}).first()[0]
    pred.apply_runs(spark, snaps.where(f"run_id = {oldest}"), path)
    assert _rows(pred.read_store(spark, path), pred.STORE_COLUMNS) == before


def test_tables_stored_as_folders_are_streamed(spark, sf0001, scratch):
    for name in ("invoice_lines", "score_snapshots"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    lines = cleaning.clean_transactions(read_invoice_lines(spark, f"{sf0001}/invoice_lines.parquet"))
    for _ in range(2):  # the second run finds nothing new
        assert _rows(ingest.stream_ingest_transactions(spark, f"{scratch}/tables"), lines.columns) == _rows(lines, lines.columns)
    snaps = spark.read.parquet(f"{sf0001}/score_snapshots.parquet")
    pred.apply_runs(spark, pred.score_customer_value(snaps), f"{scratch}/expected")
    assert _rows(campaigns.stream_prediction_store(spark, f"{scratch}/tables"), pred.STORE_COLUMNS) \
        == _rows(pred.read_store(spark, f"{scratch}/expected"), pred.STORE_COLUMNS)
