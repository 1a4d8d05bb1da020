"""Monthly cohort retention of the fact table.

A customer's cohort is the calendar month of their first clean line. For
every later month, the cohort's retention is the share of its customers with
at least one clean line in that month. Both inputs are partial aggregates
(first month per customer, distinct active months per customer), so a
customer with a large share of all lines adds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(fact: DataFrame) -> DataFrame:
    """One row per (cohort month, months since it) with cohort size, active customers and retention."""
    dated = fact.where(F.col("InvoiceDate").isNotNull()).select(
        "CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month"))
    active = dated.groupBy("CustomerID", "month").agg(F.count(F.lit(1)).alias("_lines"))
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    by_offset = (
        active.join(first, "CustomerID")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return by_offset.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))
