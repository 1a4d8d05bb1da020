"""Structured Streaming jobs that survive stops and restarts.

* Feed ingest: new invoice-line files are cleaned and appended to the fact
  table by Spark's Parquet file sink, whose commit log makes each batch land
  exactly once; the checkpoint records which input files were consumed, so a
  restart resumes after the last committed batch. Late lines are kept.
* Prediction store: each micro-batch of scoring rows is merged into the
  store with the same idempotent rule as the batch job (newer runs replace a
  cutoff, the same run adds rows, older runs are ignored), so a batch replayed
  after a failure changes nothing.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from patronage.operators import cleaning
from patronage.operators import predictions as pred
from patronage.session import source_path
from patronage.sources.invoices import INVOICE_LINE_SCHEMA
from patronage.sources.store import input_files, names_in, read_stored, store

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("cutoff_date", T.DateType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("churn_prob", T.DoubleType()),
    T.StructField("spend_prob", T.DoubleType()),
    T.StructField("pred_revenue_if_spend", T.DoubleType()),
])


def progress_folder(spark: SparkSession, job: str, data_dir: str, file_pattern: str) -> str:
    """Where ``job`` keeps its output and checkpoint for the tables of ``data_dir`` named by ``file_pattern``.

    A table is one file or a folder of files. A checkpoint remembers which files
    were read, not what was in them. As long as files are only added, the job
    resumes; once a file it may have read is changed or gone, it starts over in
    a new folder.
    """
    name = f"{job}_inputs"
    now = input_files(spark, [f"{data_dir}/{table}" for table in names_in(spark, data_dir) if fnmatch(table, file_pattern)])
    before = read_stored(spark, name, data_dir)
    rows = before.collect() if before is not None else []
    start = max((r["start"] for r in rows), default=1)
    if any(now.get(r["path"]) != r["mark"] for r in rows):
        start += 1
    store(spark, spark.createDataFrame([(start, p, m) for p, m in now.items()], "start int, path string, mark string"), name, data_dir)
    return source_path(spark, data_dir, f"streams/{job}/{start}")


def start_feed_ingest(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      file_pattern: str = "*.parquet") -> StreamingQuery:
    """Clean invoice-line files arriving in ``source``, a folder or a pattern of paths, and append them to ``fact_path``."""
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    writer = (cleaning.clean_transactions(lines).writeStream.format("parquet")
              .option("path", fact_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_prediction_store(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           file_pattern: str = "*.parquet") -> StreamingQuery:
    """Merge scoring rows arriving in ``source``, a folder or a pattern of paths, into the prediction store, batch by batch."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    snapshots = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        pred.apply_runs(batch.sparkSession, pred.score_customer_value(batch), store_path, in_pieces=True)

    writer = snapshots.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
