"""The raw invoice-line feed, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of the invoice-line feed; later jobs rely on these names and types.
INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines from Parquet with the declared schema (no inference)."""
    return spark.read.schema(INVOICE_LINE_SCHEMA).parquet(path)


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet table whole, projected to ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
