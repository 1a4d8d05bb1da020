"""Physical plans: filters reach the scan, columns are pruned, and Python stays out of the relational plans."""

import datetime as dt

import pytest

from patronage.operators import cleaning, features, windows
from patronage.sources.invoices import read_invoice_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return cleaning.clean_transactions(read_invoice_lines(spark, f"{sf001}/invoice_lines.parquet"))


def test_latest_window_bound_reaches_the_scan(fact):
    grid = windows.CutoffGrid(dt.date(2024, 9, 17), 1, 30)
    plan = plan_text(features.daily_activity(fact, grid))
    assert "PushedFilters: [IsNotNull(CustomerID), IsNotNull(InvoiceDate), GreaterThanOrEqual(InvoiceDate" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("StockCode", "Description", "Country", "ingested_at"):
        assert unused not in scan


def test_panel_plan_has_no_python(fact):
    grid = windows.CutoffGrid(dt.date(2024, 3, 1), 3, 30)
    plan = plan_text(features.build_panel(fact, grid))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow"):
        assert python_node not in plan


def test_duplicate_groups_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(cleaning.duplicate_lines(read_invoice_lines(spark, f"{sf001}/invoice_lines.parquet")))
    assert "partial_count" in plan and "Exchange hashpartitioning" in plan
