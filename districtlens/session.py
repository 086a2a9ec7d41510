"""Where jobs keep checkpoints and written stages.

Lineage is cut with reliable `checkpoint()` or with tables written under the
shared folder the cluster names in `spark.checkpoint.dir`. On a local master
with no such setting a private temporary folder is used; on a cluster the
setting is required, since a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure the SparkContext uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) before running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="districtlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's written stages, under the checkpoint root."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return os.path.join(base, "districtlens-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of what is run meanwhile as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, and a job of many steps fills the disks
    with files that nothing reads again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from the files, whatever executors are lost meanwhile.
    """
    path = new_run_dir(table.sparkSession, purpose)
    with shuffles_freed(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` with a reliable checkpoint and return the checkpointed frame."""
    checkpoint_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # the setting holds for frames made under it


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system; none if it doesn't exist."""
    hpath, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
