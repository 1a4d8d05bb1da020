"""The panel kept up to date by deliveries against one built anew from all lines delivered so far."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from patronage.config import WindowParams
from patronage.operators import deliveries as dlv
from patronage.operators import features as feat
from patronage.operators import windows as win
from patronage.plans import ingest, upkeep
from patronage.plans import sql as statements
from tests.compare import assert_same, duckdb_result

PARAMS = WindowParams(observation_days=40, gap_days=5, prediction_days=20, step_days=15, recent_horizons=(30, 90))
COLUMNS = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, " \
    "CustomerID long, Country string, ingested_at timestamp_ntz"


def line(day: dt.datetime, ingested: dt.datetime, customer: int | None = 1, quantity: int = 1) -> tuple:
    return f"{day:%j}-{customer}", "A", None, quantity, day, 2.5, customer, "UK", ingested


def lines() -> list[tuple]:
    """Lines made up for the test: most arrive at once, some months later, one before all others, some unusable."""
    draw, start = random.Random(5), dt.datetime(2024, 1, 10, 8)
    found = []
    for _ in range(260):
        day = start + dt.timedelta(days=draw.randrange(140))
        late = draw.choice([0, 0, 0, 0, 0, 0, 0, 35, 70])
        found.append(line(day, day + dt.timedelta(days=late), draw.choice([1, 1, 1, *range(2, 12), None]), draw.choice([1, 3, -1, 0])))
    found += found[:20]
    found.append(line(start - dt.timedelta(days=4), dt.datetime(2024, 5, 20), 50))  # moves the whole grid
    return found + [line(start, start, 3)[:4] + (None,) + line(start, start, 3)[5:]]


def write(spark, folder, rows) -> str:
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


def rounded(panel) -> dict:
    return {(r["cutoff_date"], r["CustomerID"]): tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in panel.collect()}


def test_every_delivery_leaves_the_panel_of_all_lines_so_far(spark, tmp_path):
    rows = lines()
    data = write(spark, tmp_path, rows)
    log = {(r.delivery_month, r.cutoff_date): tuple(r)[2:] for r in upkeep.refresh_panel(spark, data, PARAMS).collect()}
    fact = dlv.with_delivery_month(ingest.load_fact(spark, data)).cache()
    known = dlv.deliveries(dlv.delivered_days(fact), PARAMS)
    before, contents, expected = {}, {}, {}
    for delivery in known:
        so_far = fact.where(F.col("delivery_month") <= F.lit(delivery.month))
        grid = win.rolling_grid(*win.day_range(so_far), PARAMS)
        after = rounded(feat.build_panel(so_far, grid, PARAMS)) if grid.count else {}
        assert rounded(upkeep.refreshed_panel(spark, data, delivery.state)) == after
        new = {(r.CustomerID, r.InvoiceDate.date()) for r in fact.where(F.col("delivery_month") == F.lit(delivery.month)).collect() if r.InvoiceDate}
        touched = set()
        for cutoff in {c for c, _ in before.keys() | after.keys()}:
            old, now = ({k for c, k in panel if c == cutoff} for panel in (before, after))
            seen, future = ({k for k, day in new if low <= (day - cutoff).days < high} for low, high in ((-40, 0), (5, 25)))
            counts = len(now - old), len(old - now), len(old & now & seen), len(old & now & future)
            if any(counts):
                expected[delivery.month, cutoff] = counts
            if seen | future:
                touched.add(cutoff)
        was, contents = contents, upkeep.panel_contents(spark, data, delivery.state)
        assert all(was[c] == contents[c] for c in was.keys() & contents.keys() - touched)
        before = after
    assert log == expected and any(c[1] for c in log.values()) and any(c[2] for c in log.values())


def test_a_run_goes_on_from_the_last_month_that_is_unchanged(spark, tmp_path):
    rows = lines()
    first = [r for r in rows if r[8] < dt.datetime(2024, 5, 1)]
    data = write(spark, tmp_path, first)
    upkeep.refresh_panel(spark, data, PARAMS).collect()
    folder = upkeep._rows_folder(spark, data)
    versions = upkeep.names_in(spark, folder)
    upkeep.refresh_panel(spark, data, PARAMS).collect()
    assert upkeep.names_in(spark, folder) == versions  # nothing new, nothing rebuilt
    write(spark, tmp_path, rows)
    grown = sorted(upkeep.refresh_panel(spark, data, PARAMS).collect())
    months = {r[8].replace(day=1).date() for r in rows if r[8] >= dt.datetime(2024, 5, 1)}
    assert len(upkeep.names_in(spark, folder)) <= len(versions) + len(months)
    fresh = write(spark, tmp_path / "fresh", rows)
    assert grown == sorted(upkeep.refresh_panel(spark, fresh, PARAMS).collect())
    assert rounded(upkeep.refreshed_panel(spark, data)) == rounded(upkeep.refreshed_panel(spark, fresh))
    write(spark, tmp_path, first)  # lines are taken back
    upkeep.refresh_panel(spark, data, PARAMS).collect()
    grid = win.rolling_grid(*win.day_range(ingest.load_fact(spark, data)), PARAMS)
    assert rounded(upkeep.refreshed_panel(spark, data)) == rounded(feat.build_panel(ingest.load_fact(spark, data), grid, PARAMS))


@pytest.mark.parametrize("rows", [[], [line(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))]])
def test_without_a_cutoff_the_panel_is_empty(spark, tmp_path, rows):
    data = write(spark, tmp_path, rows)
    assert upkeep.refresh_panel(spark, data).isEmpty() and upkeep.refreshed_panel(spark, data).isEmpty()


def test_changes_of_the_feed_equal_the_statement(spark, sf0001):
    assert_same(upkeep.refresh_panel(spark, sf0001), duckdb_result(sf0001, statements.load("refresh_panel")))


def test_a_delivery_writes_only_the_rows_it_changes(spark, tmp_path):
    """All customers buy early and one again, months later: cutoffs that were there before get that one's rows only."""
    start, late = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 6, 3)
    rows = [line(start + dt.timedelta(days=d), start + dt.timedelta(days=d), c) for c in range(1, 9) for d in range(0, 120, 10)]
    data = write(spark, tmp_path, [*rows, line(start + dt.timedelta(days=41), late, 5)])
    upkeep.refresh_panel(spark, data, PARAMS).collect()
    versions = spark.read.parquet(upkeep._rows_folder(spark, data))
    last = versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])
    assert {r.CustomerID for r in last.select("CustomerID").collect()} == {5}
    assert upkeep.refreshed_panel(spark, data).select("CustomerID").distinct().count() == 8
