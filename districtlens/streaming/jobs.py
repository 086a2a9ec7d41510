"""Runnable streaming jobs over the permit landing feed of a raw-table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from districtlens.session import is_directory, new_run_dir
from districtlens.sources.readers import table_path
from districtlens.streaming import permit_feed


def _run(spark: SparkSession, data_dir: str) -> permit_feed.FeedPaths:
    """Stream the permit feed found in `data_dir` to completion into a fresh output folder."""
    table = table_path(data_dir, "permit_filings")
    if is_directory(spark, table):
        landing, glob = table, "*.parquet"
    else:
        landing, glob = os.path.dirname(table), os.path.basename(table)
    return permit_feed.run_feed(spark, landing, new_run_dir(spark, "permit-feed"), file_glob=glob)


def permit_feed_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_feed.clean_table(spark, _run(spark, data_dir))


def permit_feed_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_feed.monthly_counts(spark, _run(spark, data_dir))


def permit_feed_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_feed.panel_counts(spark, _run(spark, data_dir))
