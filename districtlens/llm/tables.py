"""Tables that a job writes on its way, and joins that know how large their small side is."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.session import stored

__all__ = ["join_groups", "join_stored", "small_batches", "stored"]

BROADCAST_VALUES = 4_000_000  # 32 MB of numbers
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python functions in what is computed meanwhile.

    A batch is held several times over, in Spark and in Python, which adds up for long texts.
    """
    before = spark.conf.get(BATCH_ROWS)
    if int(before) <= 0 or int(before) > rows:
        spark.conf.set(BATCH_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def join_stored(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a stored table of numbers or arrays of them.

    It is sent to all executors if it holds few enough values; otherwise both sides are shuffled.
    """
    kinds = [F.size(name) if kind.startswith("array") else F.lit(1) for name, kind in small.dtypes]
    values = small.agg(F.sum(sum(kinds, F.lit(0)).cast("long"))).first()[0] or 0
    return large.join(F.broadcast(small) if values <= BROADCAST_VALUES else small, on, how)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """Join ``rows`` with the stored table of their ``groups``, however many of them one group holds.

    ``groups`` has a row per value of the columns ``on`` and counts its rows in ``size``. Groups with over a
    thousandth of all rows, fewer than a thousand, are sent to all executors, so that none lands in one task.
    """
    share = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    large = F.broadcast(groups.where(F.col(size) > share))
    others = rows.join(large.select(*on), on, "left_anti").join(groups.where(F.col(size) <= share), on)
    return rows.join(large, on).unionByName(others)
