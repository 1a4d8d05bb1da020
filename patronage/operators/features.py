"""Point-in-time customer features and labels for every cutoff of a grid.

The plan is built once for any regular grid; the latest snapshot is the same
code with a one-cutoff grid.

1. Clean lines are aggregated to (customer, invoice, calendar day). Every
   window boundary is a midnight, so a line's cutoffs depend on its day only.
   The aggregate is partial on the map side, so a customer holding a large
   share of all lines costs one row per task and key in the shuffle.
2. Each invoice-day is fanned out to the cutoffs whose observation (or
   prediction) window holds it, by arithmetic on its day offset from the
   first cutoff. With the default windows a day reaches at most 6
   observation and 3 prediction cutoffs, however long the history.
3. Features aggregate to (cutoff, customer, invoice) and then to (cutoff,
   customer). Distinct invoice counts become plain counts of invoice rows, and
   the cadence, the mean gap between consecutive invoice days, equals
   ``(last - first) / (n - 1)``, so it needs no window.
4. Active days and labels aggregate separately and join on the same key,
   whose hash partitioning they share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.config import WindowParams
from patronage.operators.windows import CutoffGrid

KEY = ["cutoff_date", "CustomerID"]

#: The nineteen customer features, in stored column order.
FEATURE_COLUMNS = [
    "txn_count_obs", "invoice_count_obs", "gross_revenue_obs", "return_revenue_obs",
    "net_revenue_obs", "avg_revenue_per_line_obs", "last_purchase_date_obs",
    "first_purchase_date_obs", "recency_days_obs", "tenure_days_obs", "active_days_obs",
    "invoice_count_30d", "invoice_count_90d", "txn_count_30d", "txn_count_90d",
    "net_revenue_30d", "net_revenue_90d", "avg_days_between_invoices", "return_ratio_obs",
]
LABEL_COLUMNS = ["revenue_pred_window", "churn_label"]
PANEL_COLUMNS = KEY + FEATURE_COLUMNS + LABEL_COLUMNS


def daily_activity(fact: DataFrame, grid: CutoffGrid | None = None, params: WindowParams = WindowParams(),
                   also_by: tuple[str, ...] = ()) -> DataFrame:
    """Clean lines aggregated to (CustomerID, InvoiceNo, day) and ``also_by``; lines without a date are left out.

    With a grid, only lines inside some cutoff's windows are read: the bound
    is a filter on the raw timestamp, so it reaches the Parquet scan.
    """
    lines = fact.where(F.col("InvoiceDate").isNotNull())
    if grid is not None and grid.count > 0:
        start = dt.datetime.combine(grid.first_cutoff - dt.timedelta(days=params.observation_days), dt.time())
        end = dt.datetime.combine(grid.last_cutoff + dt.timedelta(days=params.horizon_days), dt.time())
        lines = lines.where((F.col("InvoiceDate") >= F.lit(start).cast("timestamp_ntz"))
                            & (F.col("InvoiceDate") < F.lit(end).cast("timestamp_ntz")))
    return (
        lines.groupBy(*also_by, "CustomerID", "InvoiceNo", F.to_date("InvoiceDate").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("gross_revenue").alias("gross"),
            F.sum("return_revenue").alias("returns"),
            F.sum("net_revenue").alias("net"),
            F.min("InvoiceDate").alias("first_ts"),
            F.max("InvoiceDate").alias("last_ts"),
        )
    )


def staged_daily_activity(fact: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """``daily_activity`` computed once and checkpointed to the session's checkpoint folder.

    Features, active days and labels all read it; without the checkpoint each
    would scan and shuffle the line table again, since each prunes it differently.
    """
    from patronage.session import workspace
    workspace(fact.sparkSession)
    return daily_activity(fact, grid, params).checkpoint(eager=True)


def _fan_out(daily: DataFrame, grid: CutoffGrid, low_offset: int, high_offset: int) -> DataFrame:
    """Attach to each day every cutoff index ``i`` with ``low_offset < x - step*i <= high_offset``.

    ``x`` is the day's offset from the first cutoff. Observation windows use
    ``(-obs - 1, -1]`` and prediction windows ``(gap - 1, gap + pred - 1]``.
    If ``daily`` has a column ``cutoffs``, an array of dates, a row is paired with those only.
    """
    step = grid.step_days
    x = F.datediff(F.col("day"), F.lit(grid.first_cutoff))
    low = F.greatest(F.floor((x - F.lit(high_offset) - F.lit(1)) / F.lit(step)) + F.lit(1), F.lit(0))
    high = F.least(F.floor((x - F.lit(low_offset) - F.lit(1)) / F.lit(step)), F.lit(grid.count - 1))
    paired = (
        daily.withColumns({"_lo": low.cast("int"), "_hi": high.cast("int")})
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("cutoff_index", F.explode(F.sequence("_lo", "_hi")))
        .drop("_lo", "_hi")
        .withColumn("cutoff_date", F.date_add(F.lit(grid.first_cutoff), F.col("cutoff_index") * F.lit(step)))
    )
    return paired.where(F.array_contains("cutoffs", F.col("cutoff_date"))).drop("cutoffs") if "cutoffs" in daily.columns else paired


def observation_days(daily: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """Invoice-days paired with every cutoff whose observation window holds them, with their age in days."""
    # cutoff c holds day d when c - obs <= d < c, i.e. -obs <= d - c <= -1
    rows = _fan_out(daily, grid, low_offset=-params.observation_days - 1, high_offset=-1)
    return rows.withColumn("age", F.datediff(F.col("cutoff_date"), F.col("day")))


def prediction_days(daily: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """Invoice-days paired with every cutoff whose prediction window holds them."""
    # cutoff c holds day d when c + gap <= d < c + gap + pred
    return _fan_out(daily, grid, low_offset=params.gap_days - 1, high_offset=params.horizon_days - 1)


def snapshot_features(daily: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """The nineteen features of every (cutoff, customer) with a line in the observation window."""
    obs = observation_days(daily, grid, params)
    horizons = params.recent_horizons
    inv_aggs = [
        F.min("day").alias("invoice_day"),
        F.sum("lines").alias("lines"),
        F.sum("gross").alias("gross"),
        F.sum("returns").alias("returns"),
        F.sum("net").alias("net"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("age").alias("min_age"),
    ]
    for h in horizons:
        inv_aggs += [
            F.sum(F.when(F.col("age") <= h, F.col("lines"))).alias(f"lines_{h}"),
            F.sum(F.when(F.col("age") <= h, F.col("net"))).alias(f"net_{h}"),
        ]
    invoices = obs.groupBy("cutoff_index", "cutoff_date", "CustomerID", "InvoiceNo").agg(*inv_aggs)

    has_invoice = F.col("InvoiceNo").isNotNull()
    cust_aggs = [
        F.sum("lines").alias("txn_count_obs"),
        F.count("InvoiceNo").alias("invoice_count_obs"),
        F.sum("gross").alias("gross_revenue_obs"),
        F.sum("returns").alias("return_revenue_obs"),
        F.sum("net").alias("net_revenue_obs"),
        F.max("last_ts").alias("last_purchase_date_obs"),
        F.min("first_ts").alias("first_purchase_date_obs"),
        F.count(F.lit(1)).alias("_invoice_groups"),
        F.min("invoice_day").alias("_first_invoice_day"),
        F.max("invoice_day").alias("_last_invoice_day"),
    ]
    for h in horizons:
        cust_aggs.append(F.count_if(has_invoice & (F.col("min_age") <= h)).alias(f"invoice_count_{h}d"))
    for h in horizons:
        cust_aggs.append(F.coalesce(F.sum(f"lines_{h}"), F.lit(0)).cast("long").alias(f"txn_count_{h}d"))
    for h in horizons:
        cust_aggs.append(F.coalesce(F.sum(f"net_{h}"), F.lit(0.0)).alias(f"net_revenue_{h}d"))
    customers = invoices.groupBy("cutoff_index", "cutoff_date", "CustomerID").agg(*cust_aggs)

    active = (
        obs.groupBy("cutoff_index", "cutoff_date", "CustomerID")
        .agg(F.count_distinct("day").alias("active_days_obs"))
    )

    e = F.col("cutoff_date")
    derived = customers.join(active, ["cutoff_index", "cutoff_date", "CustomerID"], "inner").withColumns({
        "avg_revenue_per_line_obs": F.col("net_revenue_obs") / F.col("txn_count_obs"),
        "recency_days_obs": F.datediff(e, F.to_date("last_purchase_date_obs")).cast("long"),
        "tenure_days_obs": F.datediff(e, F.to_date("first_purchase_date_obs")).cast("long"),
        "avg_days_between_invoices": F.try_divide(
            F.datediff("_last_invoice_day", "_first_invoice_day").cast("double"),
            (F.col("_invoice_groups") - 1).cast("double"),
        ),
        "return_ratio_obs": F.when(
            F.col("gross_revenue_obs") > 0, F.col("return_revenue_obs") / F.col("gross_revenue_obs")
        ).otherwise(F.lit(0.0)),
    })
    return derived.select("cutoff_index", *KEY, *FEATURE_COLUMNS)


def future_activity(daily: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """Per (cutoff, customer) with a line in the prediction window: lines with an invoice number and net revenue."""
    return (
        prediction_days(daily, grid, params)
        .groupBy("cutoff_index", "cutoff_date", "CustomerID")
        .agg(
            F.sum(F.when(F.col("InvoiceNo").isNotNull(), F.col("lines")).otherwise(F.lit(0))).alias("future_line_count"),
            F.sum("net").alias("future_net_revenue"),
        )
    )


def label_columns(future_lines: Column, future_net: Column) -> dict[str, Column]:
    """``revenue_pred_window`` (0 without future lines) and ``churn_label`` (1 without an invoiced future line)."""
    return {
        "revenue_pred_window": F.coalesce(future_net, F.lit(0.0)),
        "churn_label": F.when(F.coalesce(future_lines, F.lit(0)) > 0, F.lit(0)).otherwise(F.lit(1)).cast("int"),
    }


def build_panel(fact: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """Features and labels of every customer at every cutoff of ``grid``, stacked."""
    return panel_of(staged_daily_activity(fact, grid, params), grid, params)


def panel_of(daily: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """The panel of ``grid`` from staged daily activity.

    A customer has a row at a cutoff only with a clean line in its observation
    window; the label is a left join, so customers without future lines stay.
    """
    features = snapshot_features(daily, grid, params)
    future = future_activity(daily, grid, params)
    joined = features.join(future, ["cutoff_index", "cutoff_date", "CustomerID"], "left")
    return joined.withColumns(
        label_columns(F.col("future_line_count"), F.col("future_net_revenue"))
    ).select(*PANEL_COLUMNS)


def observed_future_activity(fact: DataFrame, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """Future activity of every observed customer, with 0 lines and NULL revenue when there is none."""
    daily = staged_daily_activity(fact, grid, params)
    observed = (
        observation_days(daily, grid, params)
        .groupBy("cutoff_index", "cutoff_date", "CustomerID").agg(F.count(F.lit(1)).alias("_n"))
    )
    future = future_activity(daily, grid, params)
    return (
        observed.join(future, ["cutoff_index", "cutoff_date", "CustomerID"], "left")
        .select("cutoff_date", "CustomerID",
                F.coalesce("future_line_count", F.lit(0)).cast("long").alias("future_line_count"),
                "future_net_revenue")
    )


def invoice_days(obs_slice: DataFrame) -> DataFrame:
    """Each (CustomerID, InvoiceNo) of the observation slice with the calendar day of its first line."""
    return obs_slice.groupBy("CustomerID", "InvoiceNo").agg(F.to_date(F.min("InvoiceDate")).alias("invoice_day"))


def invoice_gaps(inv_days: DataFrame) -> DataFrame:
    """Days since the customer's previous invoice, ordered by (day, InvoiceNo); first invoices are dropped.

    An invoice that is not the first of its day follows one on the same day,
    so its gap is 0. Only the first invoice of each day needs the customer's
    previous active day, which a window finds over the per-customer list of
    active days; that list holds at most one row per day of the window, so
    no window partition grows with a customer's volume.
    """
    per_day = (
        inv_days.groupBy("CustomerID", "invoice_day")
        .agg(F.min("InvoiceNo").alias("_first_invoice"))
        .withColumn("_previous_day", F.lag("invoice_day").over(
            Window.partitionBy("CustomerID").orderBy("invoice_day")))
    )
    joined = inv_days.join(per_day, ["CustomerID", "invoice_day"], "inner")
    is_first = F.col("InvoiceNo").eqNullSafe(F.col("_first_invoice"))
    previous = F.when(is_first, F.col("_previous_day")).otherwise(F.col("invoice_day"))
    return (
        joined.withColumn("previous_invoice_day", previous)
        .where(F.col("previous_invoice_day").isNotNull())
        .select("CustomerID", "InvoiceNo", "invoice_day", "previous_invoice_day",
                F.datediff("invoice_day", "previous_invoice_day").cast("long").alias("gap_days"))
    )
