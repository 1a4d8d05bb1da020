"""Ingest jobs over the invoice-line feed: clean, quarantine, profile and store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning
from patronage.session import settings
from patronage.sources.invoices import RAW_COLUMNS, read_invoice_lines
from patronage.sources.scratch import scratch_table
from patronage.sources.store import read_stored, store, stored_bytes

log = logging.getLogger(__name__)

INGEST_TABLE = "transactions"
QUARANTINE_TABLE = "rejected_transactions"

#: Stored bytes of the feed that one task groups by whole lines. Nearly every line is a group of its own, which takes
#: some twenty times as much memory.
GROUPED_BYTES = 16 << 20


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice-line feed of ``data_dir`` read with its declared schema."""
    return read_invoice_lines(spark, f"{data_dir}/invoice_lines.parquet")


def _grouping_lines(spark: SparkSession, data_dir: str):
    """Settings under which a task groups a fixed share of the feed, however large the feed is."""
    shares = -(-stored_bytes(spark, f"{data_dir}/invoice_lines.parquet") // GROUPED_BYTES)
    return settings(spark, {"spark.sql.files.maxPartitionBytes": GROUPED_BYTES,
                            "spark.sql.shuffle.partitions": max(shares, int(spark.conf.get("spark.sql.shuffle.partitions")))})


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the feed, computed lazily (not stored)."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, replace the stored fact table and its quarantine, and return the fact table.

    One scan of the feed writes both: ``<ingest>/_table=fact`` holds the clean
    lines and ``<ingest>/_table=rejected`` beside it the dropped lines with
    their reason. The numbers of both are counted while writing, and logged.
    """
    counts = Observation("ingest")
    sorted_lines = cleaning.sorted_lines(raw_lines(spark, data_dir)).observe(
        counts, *[F.count_if(F.col("_table") == name).alias(name) for name in ("fact", "rejected")])
    # with a file open for either destination, a task writes its lines as they come and need not sort them first
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
        lines = store(spark, sorted_lines, INGEST_TABLE, data_dir, partition_by=["_table"])
    log.info("kept %(fact)d lines of the feed, rejected %(rejected)d", counts.get)
    return lines.where("_table = 'fact'").select(*RAW_COLUMNS, *cleaning.REVENUE_COLUMNS, "is_cancelled")


def stored_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the last feed ingest rejected, with their reason."""
    lines = read_stored(spark, INGEST_TABLE, data_dir)
    if lines is None:
        raise LookupError(f"no ingest of {data_dir} is stored")
    return lines.where("_table = 'rejected'").select(*RAW_COLUMNS, "reject_reason")


def identify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.identify_customers(raw_lines(spark, data_dir))


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_lines(raw_lines(spark, data_dir))


def split_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleaning.split_revenue(cleaning.filter_valid_lines(raw_lines(spark, data_dir)))
    return lines.select("InvoiceNo", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice",
                        *cleaning.REVENUE_COLUMNS)


def flag_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_cancellations(raw_lines(spark, data_dir)).select(
        "InvoiceNo", "CustomerID", "Quantity", "is_cancelled")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaning drops, with their reason, stored as the quarantine table beside the fact table."""
    return store(spark, cleaning.rejected_lines(raw_lines(spark, data_dir)), QUARANTINE_TABLE, data_dir)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    with _grouping_lines(spark, data_dir):
        return scratch_table(cleaning.duplicate_lines(raw_lines(spark, data_dir)))


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transaction_profile(load_fact(spark, data_dir))


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_transaction_profile(load_fact(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed projected to the five columns cleaning reads; the scan reads only those."""
    return raw_lines(spark, data_dir).select("InvoiceNo", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store guest lines under a name, then customer lines under the same name, and read it back."""
    raw = raw_lines(spark, data_dir)
    store(spark, raw.where(F.col("CustomerID").isNull()), "customer_lines", data_dir)
    return store(spark, raw.where(F.col("CustomerID").isNotNull()), "customer_lines", data_dir).select(*RAW_COLUMNS)


# ---- spreadsheet exports ----------------------------------------------------------------------------------

WORKBOOK_FACT_TABLE = "fact_workbook_transactions"
CONSOLIDATED_TABLE = "fact_transactions_consolidated"
WORKBOOK_QUARANTINE_TABLE = "rejected_workbooks"


def _decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered workbook once and store the result, so lines and quarantine share one pass."""
    from patronage.sources.workbooks import decode_workbooks
    files = spark.read.parquet(f"{data_dir}/workbooks.parquet")
    decoded = store(spark, decode_workbooks(files), "workbook_lines_decoded", data_dir)
    from patronage.sources.workbooks import unreadable_files
    store(spark, unreadable_files(decoded), WORKBOOK_QUARANTINE_TABLE, data_dir)
    return decoded


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the first sheet of every readable workbook; unreadable files go to quarantine."""
    from patronage.sources.workbooks import sheet_lines
    return sheet_lines(_decoded_workbooks(spark, data_dir))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the decoded workbook lines like the feed and replace the stored workbook fact table."""
    return store(spark, cleaning.clean_transactions(read_transactions(spark, data_dir)), WORKBOOK_FACT_TABLE, data_dir)


def consolidate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed and workbooks into one stored fact table that holds every delivered line once."""
    sources = {"feed": load_fact(spark, data_dir), "workbook": cleaning.clean_transactions(read_transactions(spark, data_dir))}
    with _grouping_lines(spark, data_dir):
        return store(spark, cleaning.consolidated(sources), CONSOLIDATED_TABLE, data_dir)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous feed ingest until the feed is consumed, and return the fact table it appended to."""
    from patronage.streaming.jobs import progress_folder, start_feed_ingest
    pattern = "invoice_lines*.parquet"
    base = progress_folder(spark, "feed_ingest", data_dir, pattern)
    start_feed_ingest(spark, f"{data_dir}/{pattern}", f"{base}/fact", f"{base}/checkpoint", file_pattern="*").awaitTermination()
    return spark.read.parquet(f"{base}/fact").select(*RAW_COLUMNS, *cleaning.REVENUE_COLUMNS, "is_cancelled")
