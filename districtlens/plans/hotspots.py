"""Clusters of permit filings on a grid over the city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.config import DEFAULT_CITY, FEET_PER_METRE_FACTOR, CityConfig
from districtlens.plans.parcels import lot_key
from districtlens.plans.transit import lot_points

CELL = ["cell_x", "cell_y"]


def filings_by_cell(clean_permits: DataFrame, cells_of_lots: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Filings per cell and year. Those on no known lot have a null cell."""
    by_lot = clean_permits.groupBy(lot_key("borough", "block", "lot", city).alias("bbl"), "permit_year").agg(F.count("*").alias("n"))
    placed = by_lot.join(cells_of_lots, "bbl", "left")
    return placed.groupBy(*CELL, "permit_year").agg(F.sum("n").alias("n_permits"))


def permit_hotspots(
    clean_permits: DataFrame, lots: DataFrame, cell_m: float = 800.0, city: CityConfig = DEFAULT_CITY
) -> tuple[DataFrame, DataFrame]:
    """Getis-Ord Gi* score of every cell and year, and how many filings lie on no lot.

    The study area is all cells of `cell_m` metres that hold a lot. A score compares the filings in a cell and its
    eight neighbours with what an even spread of the year's filings would give; it is null where nothing varies.
    The second table has one row with `n_rows` and `n_unmatched`.
    """
    side = cell_m / FEET_PER_METRE_FACTOR
    place = F.struct(*(F.floor(F.col(f"{axis}_ft") / side).alias(f"cell_{axis}") for axis in "xy"))
    cells_of_lots = lot_points(lots, city).groupBy(F.col("bbl").cast("long").alias("bbl")).agg(F.min(place).alias("cell"))
    cells_of_lots = cells_of_lots.select("bbl", "cell.*")
    filed = filings_by_cell(clean_permits, cells_of_lots, city)

    years = [row[0] for row in clean_permits.select("permit_year").distinct().collect()]  # as many as the calendar has
    study = cells_of_lots.select(*CELL).distinct()
    grid = study.withColumn("permit_year", F.explode(F.lit(years).cast("array<int>")))
    grid = grid.join(filed, [*CELL, "permit_year"], "left").fillna(0, ["n_permits"])

    steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    near = grid.withColumn("cell_x", F.explode(F.transform(steps, lambda step: F.col("cell_x") + step)))
    near = near.withColumn("cell_y", F.explode(F.transform(steps, lambda step: F.col("cell_y") + step)))
    near = near.groupBy(*CELL, "permit_year").agg(F.sum("n_permits").alias("around"), F.count("*").alias("w"))
    spread = grid.groupBy("permit_year").agg(
        F.count("*").alias("n"), F.avg("n_permits").alias("mean"), F.stddev_pop("n_permits").alias("deviation")
    )
    scored = grid.join(near, [*CELL, "permit_year"]).join(F.broadcast(spread), "permit_year")
    divisor = F.col("deviation") * F.sqrt(F.try_divide(F.col("n") * F.col("w") - F.col("w") * F.col("w"), F.col("n") - 1))
    score = F.try_divide(F.col("around") - F.col("mean") * F.col("w"), divisor)
    unmatched = F.coalesce(F.sum(F.when(F.col("cell_x").isNull(), F.col("n_permits"))), F.lit(0))
    matches = filed.agg(F.coalesce(F.sum("n_permits"), F.lit(0)).alias("n_rows"), unmatched.alias("n_unmatched"))
    return scored.select(*CELL, "permit_year", "n_permits", score.alias("z_score")), matches
