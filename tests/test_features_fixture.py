"""Window edges, returns, same-day invoices and labels on hand-made invoice lines."""

import datetime as dt

import pytest

from patronage.operators import cleaning, features, windows
from patronage.sources.invoices import INVOICE_LINE_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# made-up invoice lines around the cutoff 2021-07-01
LINES = [
    ("100", 1, "2021-01-02 00:00", 2, 10.0),
    ("101", 1, "2021-04-02 00:00", 1, 30.0),
    ("101", 1, "2021-04-02 00:00", 1, 10.0),
    ("C102", 1, "2021-06-01 00:00", -1, 10.0),
    ("103", 1, "2021-06-30 23:59", 5, 10.0),
    ("104", 1, "2021-07-15 00:00", 1, 25.0),
    ("200", 2, "2021-03-01 12:00", 1, 40.0),
    ("201", 2, "2021-07-01 00:00", 1, 99.0),
    ("202", 2, "2021-10-13 00:00", 1, 99.0),
    ("C300", 3, "2021-06-10 09:00", -2, 5.0),
    ("C301", 3, "2021-06-10 15:00", -1, 5.0),
    ("C302", 3, "2021-08-01 10:00", -1, 5.0),
    ("400", 4, "2021-01-01 23:59", 1, 7.0),
    ("401", 4, "2021-08-01 10:00", 1, 7.0),
    ("500", None, "2021-05-01 10:00", 1, 7.0),
    ("501", 1, "2021-05-01 10:00", 0, 7.0),
    ("502", 1, "2021-05-01 10:00", 1, 0.0),
]


@pytest.fixture(scope="module")
def panel_rows(spark):
    rows = [(inv, "X", "item", q, ts(d), p, c, "UK", ts(d)) for inv, c, d, q, p in LINES]
    fact = cleaning.clean_transactions(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA))
    grid = windows.CutoffGrid(dt.date(2021, 7, 1), 1, 30)
    return {r["CustomerID"]: r.asDict() for r in features.build_panel(fact, grid).collect()}


def test_population(panel_rows):
    assert sorted(panel_rows) == [1, 2, 3]


def test_customer_one(panel_rows):
    r = panel_rows[1]
    assert (r["txn_count_obs"], r["invoice_count_obs"], r["active_days_obs"]) == (5, 4, 4)
    assert (r["gross_revenue_obs"], r["return_revenue_obs"], r["net_revenue_obs"]) == (110, 10, 100)
    assert r["avg_revenue_per_line_obs"] == 20
    assert (r["recency_days_obs"], r["tenure_days_obs"]) == (1, 180)
    assert (r["invoice_count_30d"], r["txn_count_30d"], r["net_revenue_30d"]) == (2, 2, 40)
    assert (r["invoice_count_90d"], r["txn_count_90d"], r["net_revenue_90d"]) == (3, 4, 80)
    assert r["avg_days_between_invoices"] == pytest.approx(179 / 3)
    assert r["return_ratio_obs"] == pytest.approx(1 / 11)
    assert (r["churn_label"], r["revenue_pred_window"]) == (0, 25)


def test_customer_two(panel_rows):
    r = panel_rows[2]
    assert (r["txn_count_obs"], r["invoice_count_obs"], r["active_days_obs"]) == (1, 1, 1)
    assert (r["recency_days_obs"], r["tenure_days_obs"]) == (122, 122)
    assert (r["invoice_count_30d"], r["invoice_count_90d"], r["net_revenue_90d"]) == (0, 0, 0)
    assert r["avg_days_between_invoices"] is None
    assert r["return_ratio_obs"] == 0
    assert (r["churn_label"], r["revenue_pred_window"]) == (1, 0)


def test_customer_three_returns_only(panel_rows):
    r = panel_rows[3]
    assert (r["txn_count_obs"], r["invoice_count_obs"], r["active_days_obs"]) == (2, 2, 1)
    assert (r["gross_revenue_obs"], r["return_revenue_obs"], r["net_revenue_obs"]) == (0, 15, -15)
    assert r["avg_revenue_per_line_obs"] == -7.5
    assert (r["recency_days_obs"], r["tenure_days_obs"]) == (21, 21)
    assert (r["invoice_count_30d"], r["txn_count_30d"], r["net_revenue_30d"]) == (2, 2, -15)
    assert r["avg_days_between_invoices"] == 0
    assert r["return_ratio_obs"] == 0
    assert (r["churn_label"], r["revenue_pred_window"]) == (0, -5)


def test_laws(panel_rows):
    for r in panel_rows.values():
        assert 1 <= r["recency_days_obs"] <= r["tenure_days_obs"] <= 180
        assert r["gross_revenue_obs"] - r["return_revenue_obs"] == pytest.approx(r["net_revenue_obs"])
        assert r["txn_count_30d"] <= r["txn_count_90d"] <= r["txn_count_obs"]


def test_cutoff_grid_edges():
    grid = windows.rolling_grid(dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    assert grid.cutoffs == [dt.date(2021, 6, 30), dt.date(2021, 7, 30), dt.date(2021, 8, 29)]
    start = dt.date(2021, 1, 1)
    assert windows.rolling_grid(start, start + dt.timedelta(days=284)).count == 1
    assert windows.rolling_grid(start, start + dt.timedelta(days=283)).count == 0


def test_panel_at_many_cutoffs_equals_single_snapshots(spark):
    """The fan-out over a grid gives, at each cutoff, the rows of a one-cutoff run."""
    rows = [(inv, "X", "item", q, ts(d), p, c, "UK", ts(d)) for inv, c, d, q, p in LINES]
    fact = cleaning.clean_transactions(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA))
    grid = windows.CutoffGrid(dt.date(2021, 5, 2), 4, 30)
    stacked = sorted(tuple(r) for r in features.build_panel(fact, grid).collect())
    single = []
    for c in grid.cutoffs:
        single += [tuple(r) for r in features.build_panel(fact, windows.CutoffGrid(c, 1, 30)).collect()]
    assert stacked == sorted(single)


def test_future_lines_do_not_change_features(spark):
    rows = [(inv, "X", "item", q, ts(d), p, c, "UK", ts(d)) for inv, c, d, q, p in LINES]
    extra = rows + [("900", 1, "item", "X", 3, ts("2021-07-01 00:00"), 12.0, 1, "UK")]
    extra[-1] = ("900", "X", "item", 3, ts("2021-07-01 00:00"), 12.0, 1, "UK", ts("2021-07-01 00:00"))
    grid = windows.CutoffGrid(dt.date(2021, 7, 1), 1, 30)

    def feats(r):
        fact = cleaning.clean_transactions(spark.createDataFrame(r, INVOICE_LINE_SCHEMA))
        return sorted(tuple(x) for x in features.build_panel(fact, grid).select(
            "CustomerID", *features.FEATURE_COLUMNS).collect())
    assert feats(rows) == feats(extra)
