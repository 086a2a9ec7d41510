"""Published tables: each run of a job writes a new version, and the newest complete one is current."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from districtlens.session import CHECKPOINT_CONF, checkpoint_root, list_names, path_exists


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder of all versions of a table, under the shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return os.path.join(root, "districtlens-tables", name)


def publish(table: DataFrame, name: str) -> DataFrame:
    """Write a table as the current version of `name` and read it back.

    Earlier versions stay for jobs that are still reading them; clear them out by age.
    """
    spark = table.sparkSession
    path = os.path.join(table_folder(spark, name), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def current(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest version that was written completely, or None."""
    folder = table_folder(spark, name)
    for version in sorted(list_names(spark, folder), reverse=True):
        path = os.path.join(folder, version)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    return None


def published(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job publish its result under its own name, so that jobs built on it read the written table."""

    @wraps(job)
    def run(*args, **options) -> DataFrame:
        return publish(job(*args, **options), job.__name__)

    return run
