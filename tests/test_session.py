"""Written stages and what they leave on disk."""

import time

import pytest
from pyspark.sql import functions as F

from districtlens import session


@pytest.mark.parametrize("keep", [lambda table: session.stored(table, "counts"), session.cut_lineage])
def test_shuffle_files_go_when_a_stage_is_written(spark, keep):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before, setting = shuffle_files(), spark.conf.get(session.SHUFFLE_CLEANUP, "false")
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    kept = keep(counts)
    for _ in range(20):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert {tuple(row) for row in kept.collect()} == {(k, 100) for k in range(100)}
    assert spark.conf.get(session.SHUFFLE_CLEANUP, "false") == setting
