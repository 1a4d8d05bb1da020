"""Spark session helpers: where stored tables live and a session for local runs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.RLock()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Run the jobs started inside with these settings of the session, one such block at a time; then restore the old ones."""
    with _SETTINGS_LOCK:
        before = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def workspace(spark: SparkSession) -> str:
    """Shared folder for stored tables, models and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh temporary folder of its
    own; a cluster session without it is an error, because a machine-local
    folder is not visible to every executor.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="patronage-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder.rstrip("/")


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of ``name`` among what was made from the tables in ``data_dir``; every input folder has its own."""
    return f"{workspace(spark)}/sources/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}/{name}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("patronage")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
