"""Placing lots and stations on the state plane and measuring transit access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from districtlens.config import DEFAULT_CITY, FEET_PER_METRE_FACTOR, CityConfig
from districtlens.operators.spatial import (
    DEFAULT_MAX_BROADCAST_ROWS,
    nearest_neighbors,
    with_nearest_distance,
    with_planar,
)


def lot_points(clean_lots: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    return with_planar(clean_lots.select("bbl", "longitude", "latitude"), "longitude", "latitude", proj=city.projection)


def station_points(clean_stations: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    return with_planar(
        clean_stations.select("stop_id", "name", "longitude", "latitude"), "longitude", "latitude", proj=city.projection
    )


def state_plane_points(clean_lots: DataFrame, clean_stations: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Every clean lot and station in planar state-plane feet, tagged by kind."""
    lots = lot_points(clean_lots, city).select(
        F.lit("lot").alias("kind"), F.col("bbl").cast(StringType()).alias("id"), "x_ft", "y_ft"
    )
    stops = station_points(clean_stations, city).select(F.lit("station").alias("kind"), F.col("stop_id").alias("id"), "x_ft", "y_ft")
    return lots.unionByName(stops)


def nearest_station(
    clean_lots: DataFrame,
    clean_stations: DataFrame,
    city: CityConfig = DEFAULT_CITY,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For every lot, each station at the smallest planar distance (ties give several rows)."""
    return nearest_neighbors(
        lot_points(clean_lots, city),
        station_points(clean_stations, city),
        ["bbl"],
        ["stop_id", "name"],
        dist_col="dist_ft",
        max_broadcast_rows=max_broadcast_rows,
    ).select("bbl", "stop_id", "name", "dist_ft")


def transit_proximity(
    clean_lots: DataFrame,
    clean_stations: DataFrame,
    radius_m: float | None = None,
    city: CityConfig = DEFAULT_CITY,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every clean lot once, with metres to the nearest station and a within-radius flag.

    The flag keeps the name `within_800m_subway` whatever the radius. With the
    broadcast strategy the nearest distance is computed in the lots' own
    partitions and attached without any shuffle of the lot table.
    """
    radius = city.transit_radius_m if radius_m is None else radius_m
    placed = with_planar(clean_lots, "longitude", "latitude", x="_x_ft", y="_y_ft", proj=city.projection)
    stations = station_points(clean_stations, city).select(F.col("x_ft").alias("_x_ft"), F.col("y_ft").alias("_y_ft"))
    measured = with_nearest_distance(
        placed, stations, ["bbl"], x="_x_ft", y="_y_ft", dist_col="_dist_ft", max_broadcast_rows=max_broadcast_rows
    )
    return measured.select(
        *clean_lots.columns,
        (F.col("_dist_ft") * F.lit(FEET_PER_METRE_FACTOR)).alias("dist_to_subway_m"),
        F.when(F.col("_dist_ft") <= F.lit(radius / FEET_PER_METRE_FACTOR), 1).otherwise(0).cast(IntegerType()).alias(
            "within_800m_subway"
        ),
    )


def busiest_line_stops(clean_stations: DataFrame) -> DataFrame:
    """Stop ids of the line with most stations; of equal lines, the first by name."""
    lines = clean_stations.groupBy("line").count().orderBy(F.desc("count"), "line").limit(1)
    return clean_stations.join(F.broadcast(lines.select("line")), "line").select("stop_id")


def transit_access_change(
    clean_lots: DataFrame,
    clean_stations: DataFrame,
    new_stops: DataFrame,
    radius_m: float | None = None,
    city: CityConfig = DEFAULT_CITY,
) -> DataFrame:
    """Lots within reach of a station in each district before and after new stations open.

    `new_stops` holds the `stop_id` of the new stations, which are part of `clean_stations`; the network
    before is all the others.
    """
    lots = clean_lots.where("borough IS NOT NULL AND cd IS NOT NULL").select("bbl", "borough", "cd", "longitude", "latitude")
    before = clean_stations.join(F.broadcast(new_stops.select("stop_id").distinct()), "stop_id", "left_anti")
    for name, network in (("before", before), ("after", clean_stations)):
        near = transit_proximity(lots, network, radius_m, city)
        lots = near.withColumnRenamed("within_800m_subway", name).drop("dist_to_subway_m")
    return lots.groupBy("borough", F.col("cd").alias("community_board")).agg(
        F.count("*").alias("n_lots"),
        F.sum("before").cast("long").alias("lots_before"),
        F.sum("after").cast("long").alias("lots_after"),
        (F.sum("after") - F.sum("before")).cast("long").alias("lots_gained"),
    )
