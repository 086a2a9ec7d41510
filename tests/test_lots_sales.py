"""Lot, station and sales cleaning, the state-plane projection and the nearest-station join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from districtlens.config import LambertConic
from districtlens.functions.geometry import project_lambert
from districtlens.plans.cleaning import clean_lots, clean_sales, clean_stations
from districtlens.operators.spatial import with_nearest_distance
from districtlens.plans.transit import nearest_station, state_plane_points, transit_proximity
from districtlens.sources.readers import read_lots, read_sales, read_stops
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_clean_lots(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(clean_lots(read_lots(spark, d)), d, "clean_lots")


def test_clean_stations(spark, odd_dir):
    assert_same(clean_stations(read_stops(spark, odd_dir)), odd_dir, "clean_stations")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_clean_sales(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(clean_sales(read_sales(spark, d)), d, "clean_sales")


def test_clean_sales_uses_narrowed_quantile_path(spark, sf_small):
    """Forcing the sketch-narrowing path must not change the result."""
    a = clean_sales(read_sales(spark, sf_small))
    b = clean_sales(read_sales(spark, sf_small), max_group_rows=10)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_projection_reference_points(spark):
    pts = spark.createDataFrame([(-74.0, 40.0 + 10 / 60), (-73.99, 40.75), (-74.1, 40.6)], "lon double, lat double")
    x, y = project_lambert(F.col("lon"), F.col("lat"), LambertConic())
    got = [(round(r[0], 3), round(r[1], 3)) for r in pts.select(x, y).collect()]
    assert got == [(984250.0, 0.0), (987020.729, 212522.045), (956480.332, 157888.431)]


def test_state_plane_points(spark, sf_small):
    out = state_plane_points(clean_lots(read_lots(spark, sf_small)), clean_stations(read_stops(spark, sf_small)))
    assert_same(out, sf_small, "state_plane_points")


@pytest.mark.parametrize("max_rows", [200_000, 50])
def test_nearest_station_both_strategies(spark, odd_dir, max_rows):
    lots = clean_lots(read_lots(spark, odd_dir))
    stops = clean_stations(read_stops(spark, odd_dir))
    assert_same(nearest_station(lots, stops, max_broadcast_rows=max_rows), odd_dir, "nearest_station")


@pytest.mark.parametrize("max_rows", [200_000, 50])
def test_transit_proximity(spark, sf_small, max_rows):
    lots = clean_lots(read_lots(spark, sf_small))
    stops = clean_stations(read_stops(spark, sf_small))
    assert_same(transit_proximity(lots, stops, max_broadcast_rows=max_rows), sf_small, "transit_proximity")


def test_nearest_ties_and_no_stations(spark):
    lots = spark.createDataFrame([(1, -73.99, 40.75)], "bbl long, longitude double, latitude double")
    # Two stations at the same position tie; a third lies far away.
    stops = spark.createDataFrame(
        [("A", "a", -73.98, 40.75), ("B", "b", -73.98, 40.75), ("C", "c", -73.7, 40.9)],
        "stop_id string, name string, longitude double, latitude double",
    )
    got = sorted((r.stop_id, r.dist_ft > 0) for r in nearest_station(lots, stops).collect())
    assert got == [("A", True), ("B", True)]
    none = nearest_station(lots, stops.where("false")).collect()
    assert len(none) == 1 and none[0].stop_id is None and none[0].dist_ft is None


def test_only_coordinates_are_sent_to_measure_distances(spark):
    lots = spark.createDataFrame([(1, 3.0, 4.0, 2**60 + 1), (2, None, 1.0, None)], "bbl long, x_ft double, y_ft double, big long")
    stops = spark.createDataFrame([(0.0, 0.0), (9.0, 9.0)], "x_ft double, y_ft double")
    found = with_nearest_distance(lots, stops, ["bbl"]).orderBy("bbl").collect()
    assert [tuple(row) for row in found] == [(1, 3.0, 4.0, 2**60 + 1, 5.0), (2, None, 1.0, None, None)]
