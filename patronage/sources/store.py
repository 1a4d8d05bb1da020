"""Stored tables: each input folder has its own, and every write is a new version.

A table is a folder of versions named by number and signature. The highest
version that was written to the end is the table. Earlier versions stay, so
results that still read them keep working; remove them when nothing does.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patronage.session import source_path

#: Part of every signature. Raise it when a job's results change for the same input and parameters.
RESULTS_VERSION = 2


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as one of its paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file ``path``, or of all files in the folder."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what is in ``folder``; of its versions, that is oldest first, unfinished ones included."""
    fs, path = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def next_version(spark: SparkSession, folder: str, prefix: str = "") -> int:
    """A number above those of all versions in ``folder``, the unfinished ones included."""
    return 1 + max((int(v.removeprefix(prefix).split("-")[0]) for v in names_in(spark, folder)), default=0)


def latest_complete(spark: SparkSession, folder: str, ending: str = "") -> str | None:
    """The path of the highest version in ``folder`` that was written to the end and whose name has this ``ending``."""
    return next((f"{folder}/{v}" for v in reversed(names_in(spark, folder))
                 if v.endswith(ending) and exists(spark, f"{folder}/{v}/_SUCCESS")), None)


def store(spark: SparkSession, df: DataFrame, name: str, data_dir: str, signature: str = "table",
          partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` under ``name``, in place of whatever was stored there before, and return the stored table.

    Reading the written files back cuts the lineage, so later steps start from
    the stored table instead of recomputing ``df``.
    """
    folder = source_path(spark, data_dir, f"tables/{name}")
    path = f"{folder}/{next_version(spark, folder):08d}-{signature}"
    df.write.partitionBy(*partition_by or []).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_stored(spark: SparkSession, name: str, data_dir: str, signature: str | None = None) -> DataFrame | None:
    """The stored table, or None if there is none or it has another ``signature``."""
    path = latest_complete(spark, source_path(spark, data_dir, f"tables/{name}"))
    return spark.read.parquet(path) if path and signature in (None, path.rsplit("-", 1)[1]) else None


def input_files(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The files under ``paths`` with their size and modification time."""
    found = {}
    for p in paths:
        fs, path = file_system(spark, p)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def input_signature(spark: SparkSession, paths: list[str], *parameters: object) -> str:
    """A digest of the files under ``paths`` and of everything else that a result depends on.

    It changes whenever an input file is added, replaced or removed, so a
    stored result keyed by it is reused only for unchanged input.
    """
    parts = [*sorted(input_files(spark, paths).items()), *parameters, RESULTS_VERSION]
    return hashlib.sha256("\n".join(map(str, parts)).encode()).hexdigest()[:16]
