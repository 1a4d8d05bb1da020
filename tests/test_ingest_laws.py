"""Laws of the ingest jobs on the odd-rows tables: nothing disappears, approximations stay close."""

import os

import pytest
from pyspark.sql import functions as F

from patronage.operators import cleaning
from patronage.plans import ingest
from patronage.sources.invoices import RAW_COLUMNS, read_invoice_lines


@pytest.fixture(scope="module")
def odd_lines(spark):
    return read_invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd", "invoice_lines.parquet"))


def _multiset(df, cols):
    return sorted((tuple(str(v) for v in r) for r in df.select(*cols).collect()))


def test_kept_and_rejected_make_up_the_input(odd_lines):
    kept = cleaning.clean_transactions(odd_lines).select(*RAW_COLUMNS)
    rejected = cleaning.rejected_lines(odd_lines).select(*RAW_COLUMNS)
    assert _multiset(kept.unionByName(rejected), RAW_COLUMNS) == _multiset(odd_lines, RAW_COLUMNS)


def test_first_failing_rule_names_the_reason(odd_lines):
    reasons = {r["reject_reason"] for r in cleaning.rejected_lines(odd_lines).select("reject_reason").distinct().collect()}
    assert reasons <= {"no_customer", "bad_quantity", "bad_price"}
    wrong = cleaning.rejected_lines(odd_lines).where(
        (F.col("reject_reason") != "no_customer") & F.col("CustomerID").isNull())
    assert wrong.count() == 0


def test_revenue_laws(odd_lines):
    fact = cleaning.clean_transactions(odd_lines)
    bad = fact.where((F.abs(F.col("gross_revenue") - F.col("return_revenue") - F.col("net_revenue")) > 1e-9)
                     | ((F.col("gross_revenue") > 0) & (F.col("return_revenue") > 0))
                     | (F.col("gross_revenue") < 0) | (F.col("return_revenue") < 0))
    assert bad.count() == 0


def test_cancellation_flag_is_exact(spark):
    rows = [("C1",), ("c1",), (" C1",), (None,), ("1",)]
    out = [r["is_cancelled"] for r in cleaning.flag_cancellations(spark.createDataFrame(rows, "InvoiceNo string"))
           .collect()]
    assert out == [True, False, False, False, False]


def test_approximate_customer_count(odd_lines):
    fact = cleaning.clean_transactions(odd_lines)
    exact = cleaning.transaction_profile(fact).first()["customer_count"]
    approx = cleaning.approx_transaction_profile(fact).first()["approx_customer_count"]
    assert abs(approx - exact) <= 0.05 * exact
    doubled = cleaning.approx_transaction_profile(fact.unionByName(fact)).first()["approx_customer_count"]
    assert doubled == approx


def test_duplicate_groups_count_every_copy(odd_lines):
    keys = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    dups = cleaning.duplicate_lines(odd_lines)
    assert dups.where(F.col("copies") < 2).count() == 0
    total = odd_lines.count()
    singles = odd_lines.groupBy(*keys).count().where("count = 1").count()
    assert dups.agg(F.sum("copies")).first()[0] + singles == total


def test_stored_fact_and_quarantine_make_up_the_feed(spark, odd_lines):
    from patronage.plans import ingest
    odd_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    fact = ingest.ingest_transactions(spark, odd_dir).select(*RAW_COLUMNS)
    quarantine = ingest.stored_quarantine(spark, odd_dir).select(*RAW_COLUMNS)
    assert _multiset(fact.unionByName(quarantine), RAW_COLUMNS) == _multiset(odd_lines, RAW_COLUMNS)
    first = _multiset(fact, RAW_COLUMNS)
    again = ingest.ingest_transactions(spark, odd_dir).select(*RAW_COLUMNS)  # rerun replaces, adds nothing
    assert _multiset(again, RAW_COLUMNS) == first


def test_cohort_retention_laws(spark):
    from patronage.plans import snapshots
    odd_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = snapshots.cohort_retention(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert 0 < r["retention"] <= 1 and r["months_since"] >= 0
        if r["months_since"] == 0:
            assert r["active_customers"] == r["cohort_customers"]


def test_ingest_logs_how_many_lines_it_kept(spark, sf0001, caplog):
    with caplog.at_level("INFO", logger=ingest.__name__):
        kept = ingest.ingest_transactions(spark, sf0001).count()
    assert f"kept {kept} lines" in caplog.text and kept > 0


def test_ingest_writes_both_tables_without_sorting_the_lines(spark, sf0001, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    store = ingest.store
    monkeypatch.setattr(ingest, "store", lambda *given, **how: seen.append(spark.conf.get(name)) or store(*given, **how))
    ingest.ingest_transactions(spark, sf0001)
    assert seen == ["2"] and spark.conf.get(name) == before


def test_a_larger_feed_is_grouped_by_more_tasks(spark, sf0001, monkeypatch):
    name, seen = "spark.sql.shuffle.partitions", []
    before, group = spark.conf.get(name), cleaning.duplicate_lines
    monkeypatch.setattr(cleaning, "duplicate_lines", lambda lines: seen.append(int(spark.conf.get(name))) or group(lines))
    whole = _multiset(ingest.duplicate_lines(spark, sf0001), cleaning.LINE_COLUMNS + ["copies"])
    monkeypatch.setattr(ingest, "GROUPED_BYTES", 2000)
    assert _multiset(ingest.duplicate_lines(spark, sf0001), cleaning.LINE_COLUMNS + ["copies"]) == whole
    assert seen[0] == int(before) < seen[1] and spark.conf.get(name) == before
