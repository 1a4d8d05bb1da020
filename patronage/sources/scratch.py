"""Intermediate tables on shared storage, removed when the program ends."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from patronage.session import workspace


def scratch_folder(spark: SparkSession) -> str:
    """A path on shared storage that nothing uses yet; what is written there goes at the end of the program."""
    path = f"{workspace(spark)}/scratch/{uuid.uuid4().hex}"
    atexit.register(_delete, spark, path)
    return path


def scratch_table(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to a new shared folder and read back.

    This cuts the lineage: steps that read the result do not depend on what
    computed it, and a lost executor costs only its own tasks. The folder is
    new at every call and is deleted at the end of the program that made it,
    because results may read it until then.
    """
    path = scratch_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._gateway is None or context._gateway.proc.poll() is not None:  # the JVM is gone already
        return
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
