"""Cleaning of raw invoice lines into the fact table, and its quarantine.

Cleaning keeps a line only when it names a customer, has a non-zero quantity
and a positive price. Every step is a narrow projection or filter, so the
whole of cleaning runs in one stage next to the Parquet scan; repeated lines
are kept, one row per copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import (
    cancellation_flag, nonzero_quantity, positive_price, revenue_columns,
)

#: What was invoiced: lines equal in all of these are copies, however they were delivered.
LINE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
REVENUE_COLUMNS = ["line_revenue", "gross_revenue", "return_revenue", "net_revenue"]


def identify_customers(lines: DataFrame) -> DataFrame:
    """Lines that name a customer, with the id as bigint and the date as a timestamp."""
    return (
        lines.where(F.col("CustomerID").isNotNull())
        .withColumns({
            "CustomerID": F.col("CustomerID").cast("long"),
            "InvoiceDate": F.col("InvoiceDate").cast("timestamp_ntz"),
        })
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a non-zero quantity and a positive price; returns stay."""
    return lines.where(nonzero_quantity("Quantity") & positive_price("UnitPrice"))


def split_revenue(lines: DataFrame) -> DataFrame:
    """Add line revenue and its split into gross sales, returns and net revenue."""
    return lines.withColumns(revenue_columns())


def flag_cancellations(lines: DataFrame) -> DataFrame:
    """Add ``is_cancelled``: the invoice number starts with upper-case ``C``."""
    return lines.withColumn("is_cancelled", cancellation_flag("InvoiceNo"))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """The fact table: valid customer lines with revenue columns and the cancellation flag."""
    return flag_cancellations(split_revenue(filter_valid_lines(identify_customers(lines))))


def reject_reason() -> Column:
    """The first cleaning rule a line fails, or NULL for a line that cleaning keeps."""
    return (
        F.when(F.col("CustomerID").isNull(), F.lit("no_customer"))
        .when(~nonzero_quantity("Quantity"), F.lit("bad_quantity"))
        .when(~positive_price("UnitPrice"), F.lit("bad_price"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that cleaning drops, with the first rule it fails as ``reject_reason``."""
    return lines.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Every line with its destination: ``_table`` is "fact" (with revenue columns) or "rejected" (with a reason).

    Writing this once, partitioned by ``_table``, stores the fact table and its
    quarantine from a single scan of the feed.
    """
    tagged = lines.withColumn("reject_reason", reject_reason())
    kept = F.col("reject_reason").isNull()
    return flag_cancellations(split_revenue(tagged)).withColumns(
        {"_table": F.when(kept, F.lit("fact")).otherwise(F.lit("rejected"))})


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines delivered more than once, ignoring ``ingested_at``.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The
    aggregate is partial on the map side, so a heavily repeated line costs
    one row per task in the shuffle.
    """
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") >= 2)
    )


def consolidated(sources: dict[str, DataFrame]) -> DataFrame:
    """The lines of all ``sources`` once each, with ``net_revenue`` and the number of copies from every source.

    Counts are named ``<source>_copies``. NULL equals NULL, and text compares
    exactly. Copies are counted before they move, so a line delivered very often
    costs one row per task and source.
    """
    tagged = [lines.select(*LINE_COLUMNS, *[F.lit(int(name == other)).alias(f"{other}_copies") for other in sources])
              for name, lines in sources.items()]
    merged = reduce(DataFrame.unionByName, tagged).groupBy(*LINE_COLUMNS).agg(*[F.sum(f"{name}_copies").alias(f"{name}_copies") for name in sources])
    return merged.withColumn("net_revenue", revenue_columns()["net_revenue"]) \
        .select(*LINE_COLUMNS, "net_revenue", *[f"{name}_copies" for name in sources])


def transaction_profile(fact: DataFrame) -> DataFrame:
    """Line count, date range and exact distinct customers of the fact table."""
    return fact.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("InvoiceDate").alias("first_invoice_date"),
        F.max("InvoiceDate").alias("last_invoice_date"),
        F.count_distinct("CustomerID").alias("customer_count"),
    )


def approx_transaction_profile(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As ``transaction_profile`` with a HyperLogLog++ estimate of distinct customers.

    The sketch merges per partition, so it needs no shuffle of customer ids
    and ignores repeated rows by construction.
    """
    return fact.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("InvoiceDate").alias("first_invoice_date"),
        F.max("InvoiceDate").alias("last_invoice_date"),
        F.approx_count_distinct("CustomerID", rsd=relative_sd).alias("approx_customer_count"),
    )
