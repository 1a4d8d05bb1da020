"""What customers did after a campaign or a prediction, compared with what was expected.

Windows that begin at any minute or on any day are matched to activity through
the blocks of days or the cutoffs they touch, so every join has equal keys and a
customer's lines never meet all of the customer's windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.config import WindowParams
from patronage.operators.metrics import roc_auc_by

#: Days after the assignment in which a member's revenue counts for the campaign.
OUTCOME_DAYS = 90


def campaign_members(contacts: DataFrame) -> DataFrame:
    """One row per campaign and customer: the earliest assignment decides, ties by the lower ``assignment_id``."""
    first = F.min(F.struct("assigned_at", "assignment_id", "is_control")).alias("first")
    return contacts.groupBy("campaign_id", "CustomerID").agg(first).select("campaign_id", "CustomerID", "first.assigned_at", "first.is_control")


def _block(day: Column, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def member_revenue(members: DataFrame, fact: DataFrame, days: int = OUTCOME_DAYS) -> DataFrame:
    """``campaign_id``, ``is_control`` and the ``revenue`` of all members together in the ``days`` after their assignment.

    Lines are first summed per customer and minute. A window touches two blocks
    of ``days`` + 1 days at most, and a minute lies in one.
    """
    minutes = fact.where("InvoiceDate IS NOT NULL").groupBy("CustomerID", "InvoiceDate").agg(F.sum("net_revenue").alias("net")) \
        .withColumn("block", _block(F.to_date("InvoiceDate"), days + 1))
    end = F.col("assigned_at") + F.make_dt_interval(F.lit(days))
    windows = members.withColumn("until", end).withColumn("block", F.explode(F.sequence(
        _block(F.to_date("assigned_at"), days + 1), _block(F.to_date("until"), days + 1))))
    inside = (F.col("InvoiceDate") >= F.col("assigned_at")) & (F.col("InvoiceDate") < F.col("until"))
    return windows.join(minutes, ["CustomerID", "block"]).where(inside).groupBy("campaign_id", "is_control").agg(F.sum("net").alias("revenue"))


def campaign_outcomes(contacts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per campaign, members and realised revenue of the contacted and the control group, and what contacting added.

    ``incremental_revenue`` is the difference of the groups' means, times the
    number of contacted customers; it is NULL when a group is empty.
    """
    members = campaign_members(contacts)
    groups = members.groupBy("campaign_id", "is_control").agg(F.count(F.lit(1)).alias("customers")) \
        .join(member_revenue(members, fact), ["campaign_id", "is_control"], "left")
    sums = {}
    for name, of_group in (("contacted", ~F.col("is_control")), ("control", F.col("is_control"))):
        sums[f"{name}_customers"] = F.coalesce(F.sum(F.when(of_group, F.col("customers"))), F.lit(0)).cast("long")
        sums[f"{name}_revenue"] = F.coalesce(F.sum(F.when(of_group, F.col("revenue"))), F.lit(0.0))
    totals = groups.groupBy("campaign_id").agg(*[c.alias(n) for n, c in sums.items()])
    means = {f"{g}_mean": F.try_divide(f"{g}_revenue", f"{g}_customers") for g in ("contacted", "control")}
    gain = F.col("contacted_customers") * (F.col("contacted_mean") - F.col("control_mean"))
    return totals.withColumns(means).select(
        "campaign_id", "contacted_customers", "control_customers", "contacted_revenue", "control_revenue",
        "contacted_mean", "control_mean", gain.alias("incremental_revenue"))


def active_days(fact: DataFrame, only: Column | None = None) -> DataFrame:
    """Each customer's ``days`` with a line, as a sorted array: no longer than the calendar, however much they buy."""
    lines = fact.where("InvoiceDate IS NOT NULL")
    lines = lines if only is None else lines.where(only)
    return lines.groupBy("CustomerID").agg(F.sort_array(F.collect_set(F.to_date("InvoiceDate"))).alias("days"))


def measured_save_rate(contacts: DataFrame, fact: DataFrame, last_day: dt.date | None, params: WindowParams = WindowParams()) -> DataFrame:
    """Per campaign, churn of contacted and control members, and the share of would-be churners that contacting kept.

    The day of the assignment is the cutoff: a member counts if they bought in
    the observation window before it, and churned if no invoice falls into the
    prediction window after it, which has to be over by ``last_day``.
    ``save_rate_to_date`` pools this and all earlier campaigns that have both groups.
    """
    invoiced = F.collect_set(F.when(F.col("InvoiceNo").isNotNull(), F.to_date("InvoiceDate"))).alias("invoiced")
    activity = fact.where("InvoiceDate IS NOT NULL").groupBy("CustomerID").agg(F.collect_set(F.to_date("InvoiceDate")).alias("days"), invoiced)
    cutoff = F.to_date("assigned_at")
    members = campaign_members(contacts).where(F.date_add(cutoff, params.horizon_days) <= F.lit(last_day).cast("date"))
    seen = F.exists("days", lambda d: (d >= F.date_sub(cutoff, params.observation_days)) & (d < cutoff))
    stayed = F.exists("invoiced", lambda d: (d >= F.date_add(cutoff, params.gap_days)) & (d < F.date_add(cutoff, params.horizon_days)))
    judged = members.join(activity, "CustomerID").where(seen).select("campaign_id", "is_control", (~stayed).cast("int").alias("churned"))
    rates = judged.groupBy("campaign_id").agg(
        F.count_if(~F.col("is_control")).alias("contacted_customers"), F.count_if(F.col("is_control")).alias("control_customers"),
        F.avg(F.when(~F.col("is_control"), F.col("churned"))).alias("contacted_churn_rate"),
        F.avg(F.when(F.col("is_control"), F.col("churned"))).alias("control_churn_rate"),
        F.sum(F.when(~F.col("is_control"), F.col("churned"))).alias("churned"))
    both = (F.col("contacted_customers") > 0) & (F.col("control_customers") > 0)
    so_far = Window.orderBy("campaign_id").rowsBetween(Window.unboundedPreceding, 0)  # one row per campaign
    expected = F.sum(F.when(both, F.col("contacted_customers") * F.col("control_churn_rate"))).over(so_far)
    kept = lambda churned, of: F.lit(1.0) - F.try_divide(churned, F.when(of != 0, of))
    return rates.select(
        "campaign_id", "contacted_customers", "control_customers", "contacted_churn_rate", "control_churn_rate",
        kept(F.col("contacted_churn_rate"), F.col("control_churn_rate")).alias("save_rate"),
        kept(F.sum(F.when(both, F.col("churned"))).over(so_far).cast("double"), expected).alias("save_rate_to_date"))


def prediction_accuracy(predictions: DataFrame, fact: DataFrame, last_day: dt.date | None, params: WindowParams = WindowParams()) -> DataFrame:
    """Per cutoff of the prediction store, predictions beside what happened in the prediction window.

    Only rows with a churn probability and an expected revenue are judged. A
    cutoff whose window is not over by ``last_day`` has its number of rows alone.
    The store's cutoffs are one per scoring run, a small list read on the driver.
    """
    cutoffs = [r[0] for r in predictions.select("cutoff_date").distinct().collect()]
    over = sorted(c for c in cutoffs if last_day and c + dt.timedelta(days=params.horizon_days) <= last_day)
    complete = F.array(*map(F.lit, over)).cast("array<date>")
    day = F.to_date("InvoiceDate")
    holding = F.filter(complete, lambda c: (F.col("day") >= F.date_add(c, params.gap_days)) & (F.col("day") < F.date_add(c, params.horizon_days)))
    actual = fact.where("InvoiceDate IS NOT NULL").groupBy("CustomerID", day.alias("day")).agg(F.sum("net_revenue").alias("net")) \
        .select("CustomerID", "net", F.explode(holding).alias("cutoff_date")) \
        .groupBy("cutoff_date", "CustomerID").agg(F.sum("net").alias("net"))
    judged = predictions.where("churn_prob IS NOT NULL AND expected_revenue IS NOT NULL").where(F.array_contains(complete, F.col("cutoff_date"))) \
        .select("cutoff_date", "CustomerID", "churn_prob", "expected_revenue").join(actual, ["cutoff_date", "CustomerID"], "left") \
        .withColumn("churned", F.col("net").isNull().cast("int"))
    figures = judged.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("judged_customers"), F.avg("churn_prob").alias("mean_churn_prob"), F.avg("churned").alias("churn_rate"),
        F.sum("expected_revenue").alias("predicted_revenue"), F.sum(F.greatest(F.coalesce("net", F.lit(0.0)), F.lit(0.0))).alias("actual_revenue"))
    auc = roc_auc_by(judged, "cutoff_date", "churn_prob", "churned").select("cutoff_date", "auc")
    count = F.when(F.array_contains(complete, F.col("cutoff_date")), F.coalesce("judged_customers", F.lit(0)).cast("long"))
    return predictions.groupBy("cutoff_date").agg(F.count(F.lit(1)).alias("scored_customers")) \
        .join(figures, "cutoff_date", "left").join(auc, "cutoff_date", "left").select(
            "cutoff_date", "scored_customers", count.alias("judged_customers"), "mean_churn_prob", "churn_rate", "auc",
            "predicted_revenue", "actual_revenue")


def repurchase_curve(fact: DataFrame, horizon: int = 90) -> DataFrame:
    """How many customers are still away after each number of silent days, and their chance to return within ``horizon`` more.

    Every active day begins a spell that ends with the next one; the last spell
    of a customer is open until the last day of the data. There is one row per
    length after which someone returned, so no more than the calendar has days.
    """
    days = active_days(fact)
    last = F.array_max("days")
    end = days.agg(F.max(last)).first()[0]
    spells = days.select(F.explode(F.transform("days", lambda d, i: F.struct(
        F.datediff(F.coalesce(F.get("days", i + 1), F.lit(end).cast("date")), d).cast("long").alias("silent_days"), (d < last).alias("back")))).alias("spell")) \
        .groupBy("spell.silent_days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("spell.back").alias("returned"))
    longer = Window.orderBy(F.desc("silent_days"))
    counted = spells.select("silent_days", "returned", F.sum("spells").over(longer).alias("at_risk"), F.max("silent_days").over(longer).alias("longest"))
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("silent_days"))
    curve = counted.where("returned > 0").withColumn("still_away", away)
    later = F.last("still_away").over(Window.orderBy("silent_days").rangeBetween(0, horizon))
    chance = F.when(F.col("longest") >= F.col("silent_days") + horizon, 1 - F.try_divide(later, F.when(F.col("still_away") > 0, F.col("still_away"))))
    return curve.select("silent_days", "at_risk", "returned", "still_away", chance.alias("return_chance"))
