"""Upsert of landing batches into the clean permit table.

The table is kept as numbered versions under one root. Merging a batch
writes the next version: the current rows together with the batch, cleaned
by the clean-permit rules, reduced to the lowest record id per
(bin, filing_date, permit_type) with null equal to null. Because the rule is a
minimum, merging is associative, commutative and idempotent: the result does
not depend on batch order, applying a batch twice changes nothing, and several
batches can be merged in one step. The reduction is a hash aggregate with
map-side combine, so a hot key is pre-reduced in every task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.operators.cleaning import dedup_keep_first
from districtlens.plans.cleaning import permits_with_borough
from districtlens.sources.schemas import CLEAN_PERMITS

KEY = ["bin", "filing_date", "permit_type"]
COLUMNS = [f.name for f in CLEAN_PERMITS.fields]


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v{version:06d}")


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest committed version under `root` (0 when there is none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    found = 0
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found = max(found, int(name[1:]))
    return found


def current_table(spark: SparkSession, root: str) -> DataFrame:
    v = latest_version(spark, root)
    if v == 0:
        return spark.createDataFrame([], CLEAN_PERMITS)
    return spark.read.schema(CLEAN_PERMITS).parquet(version_path(root, v))


def merge_rows(current: DataFrame, incoming_clean: DataFrame) -> DataFrame:
    """Union and keep the lowest record id per key (null equal to null)."""
    both = current.select(*COLUMNS).unionByName(incoming_clean.select(*COLUMNS))
    return dedup_keep_first(both, KEY, "record_id")


def merge_batch(spark: SparkSession, root: str, raw_batch: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Clean `raw_batch` and merge it into the table under `root`, writing the next version."""
    v = latest_version(spark, root)
    merged = merge_rows(current_table(spark, root), permits_with_borough(raw_batch, city))
    target = version_path(root, v + 1)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(CLEAN_PERMITS).parquet(target)


def merge_batches(
    spark: SparkSession, root: str, raw: DataFrame, batch_col: str, batches_per_step: int = 1, city: CityConfig = DEFAULT_CITY
) -> DataFrame:
    """Merge the batches of `raw` (distinct values of `batch_col`, in order) into the table under `root`.

    `batches_per_step` consecutive batches are merged together in one step;
    by associativity this gives the same table as merging them one by one.
    """
    labels = [r[0] for r in raw.select(batch_col).distinct().orderBy(batch_col).collect()]
    result = current_table(spark, root)
    for i in range(0, len(labels), batches_per_step):
        chunk = labels[i : i + batches_per_step]
        result = merge_batch(spark, root, raw.where(F.col(batch_col).isin(chunk)).drop(batch_col), city)
    return result

