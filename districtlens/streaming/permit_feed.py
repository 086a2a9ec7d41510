"""Continuous cleaning of the permit landing feed with Structured Streaming.

The feed is read as a file stream in landing order. Each micro-batch is
cleaned with the batch rules (`permits_with_borough`), reduced to the lowest
record id per (bin, filing_date, permit_type), and appended where the key is new
or the kept filing has a higher record id. Such a filing is then retracted, so
the table is the same in whatever order the records land. Progress is checkpointed, and every write goes to a partition
named by the micro-batch id in overwrite mode, so a batch replayed after a
failure replaces its own output instead of duplicating it.

Besides the clean table, each batch appends what it adds to and takes from the
counts per month and per district-year as delta rows; `monthly_counts` and
`panel_counts` fold the deltas, so late filings update their month or year
however long after filing they land.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.operators.cleaning import dedup_keep_first
from districtlens.operators.panel import month_spine
from districtlens.plans.cleaning import permits_with_borough
from districtlens.session import path_exists
from districtlens.sources.schemas import CLEAN_PERMITS, PERMIT_FILINGS

KEY = ["bin", "filing_date", "permit_type"]
CLEAN_COLUMNS = [f.name for f in CLEAN_PERMITS.fields]
# Stored layout: data columns, then the partition columns in partitioning order.
STORED_CLEAN = StructType(
    [f for f in CLEAN_PERMITS.fields if f.name != "permit_year"]
    + [StructField("permit_year", IntegerType()), StructField("batch_id", LongType())]
)


@dataclass(frozen=True)
class FeedPaths:
    """Where the feed job keeps its checkpoint and tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    @property
    def clean(self) -> str:
        return os.path.join(self.root, "clean_permits")

    @property
    def retracted(self) -> str:
        return os.path.join(self.root, "retracted_permits")

    @property
    def monthly_deltas(self) -> str:
        return os.path.join(self.root, "monthly_deltas")

    @property
    def panel_deltas(self) -> str:
        return os.path.join(self.root, "panel_deltas")


def read_feed(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw filings, oldest files first, with the declared schema."""
    reader = spark.readStream.schema(PERMIT_FILINGS).option("pathGlobFilter", file_glob).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _kept(spark: SparkSession, paths: FeedPaths, before: int | None = None) -> DataFrame:
    """Filings kept so far, or by the batches `before` one; retracted ones are left out."""
    stored = spark.read.schema(STORED_CLEAN).parquet(paths.clean)
    gone = spark.read.parquet(paths.retracted) if path_exists(spark, paths.retracted) else None
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
        gone = gone.where(F.col("batch_id") < before) if gone else None
    return stored.join(gone.select("record_id"), "record_id", "left_anti") if gone else stored


def _replaced(spark: SparkSession, cleaned: DataFrame, batch_id: int, paths: FeedPaths) -> DataFrame:
    """Kept filings with a key that the batch holds too, under `old`, beside those of the batch."""
    batch = cleaned.select(F.struct(*CLEAN_COLUMNS).alias("new"))
    if not path_exists(spark, paths.clean):
        return batch.withColumn("old", F.lit(None).cast(CLEAN_PERMITS))
    # Partition pruning: only the filing years present in this batch are read.
    years = [r[0] for r in cleaned.select("permit_year").distinct().collect() if r[0] is not None]
    kept = _kept(spark, paths, batch_id).where(F.col("permit_year").isin(years)).select(F.struct(*CLEAN_COLUMNS).alias("old"))
    same_key = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in KEY]
    return batch.join(kept, same_key, "left")


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths, city: CityConfig = DEFAULT_CITY
) -> None:
    """Clean one micro-batch and keep its filings whose key is new or was held by a higher record id."""
    cleaned = dedup_keep_first(permits_with_borough(batch, city), KEY, "record_id").cache()
    first = F.col("old").isNull() | (F.col("new.record_id") < F.col("old.record_id"))
    # Settle the changes before writing into the table they were checked against.
    changes = _replaced(spark, cleaned, batch_id, paths).where(first).cache()
    fresh = changes.select("new.*", F.lit(1).alias("change"))
    gone = changes.where(F.col("old").isNotNull()).select("old.*", F.lit(-1).alias("change"))
    stamp = F.lit(batch_id).cast("long").alias("batch_id")
    # A batch that keeps nothing writes nothing (an empty write would leave a bare file at the table root).
    if not fresh.isEmpty():
        _write_partition(fresh.select(*CLEAN_COLUMNS, stamp), paths.clean, ["permit_year", "batch_id"])
        if not gone.isEmpty():
            _write_partition(gone.select("record_id", stamp), paths.retracted, ["batch_id"])
        both = fresh.unionByName(gone)
        month = F.last_day(F.to_date("filing_date")).alias("month_end")
        monthly = both.where(F.col("filing_date").isNotNull()).groupBy(month).agg(F.sum("change").alias("permits"))
        _write_partition(monthly.select("*", stamp), paths.monthly_deltas, ["batch_id"])
        panel = both.where(F.col("borough").isNotNull() & F.col("community_board").isNotNull() & F.col("permit_year").isNotNull())
        deltas = panel.groupBy("borough", "community_board", "permit_year").agg(
            F.sum("change").alias("total_permits"),
            F.sum(F.col("change") * F.col("is_new_building")).alias("new_buildings"),
            F.sum(F.col("change") * (1 - F.col("is_new_building"))).alias("major_alterations"),
        )
        _write_partition(deltas.select("*", stamp), paths.panel_deltas, ["batch_id"])
    changes.unpersist()
    cleaned.unpersist()


def _write_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # Dynamic overwrite replaces only this batch's partitions: a replayed batch rewrites its own output.
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def run_feed(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    city: CityConfig = DEFAULT_CITY,
) -> FeedPaths:
    """Process everything landed so far (available-now trigger) and return the output locations."""
    paths = FeedPaths(out_dir)
    query = (
        read_feed(spark, landing_dir, file_glob, files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, paths, city))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def clean_table(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The clean permit table kept current by the feed."""
    if not path_exists(spark, paths.clean):
        return spark.createDataFrame([], CLEAN_PERMITS)
    return _kept(spark, paths).select(*CLEAN_COLUMNS)


def monthly_counts(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Permits per filing month from the folded deltas, months without permits as 0."""
    if not path_exists(spark, paths.monthly_deltas):
        return spark.createDataFrame([], "month_end date, permits bigint")
    deltas = spark.read.parquet(paths.monthly_deltas)
    totals = deltas.groupBy("month_end").agg(F.sum("permits").cast("long").alias("permits"))
    spine = month_spine(totals, "month_end")
    return spine.join(totals, "month_end", "left").select("month_end", F.coalesce("permits", F.lit(0)).cast("long").alias("permits"))


def panel_counts(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Permit counts per district-year from the folded deltas."""
    if not path_exists(spark, paths.panel_deltas):
        return spark.createDataFrame(
            [], "borough string, community_board int, permit_year int, total_permits bigint, new_buildings bigint, major_alterations bigint"
        )
    deltas = spark.read.parquet(paths.panel_deltas)
    return deltas.groupBy("borough", "community_board", "permit_year").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_permits", "new_buildings", "major_alterations")]
    ).where("total_permits > 0")
