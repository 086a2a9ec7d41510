"""Exploration reports on small hand-made tables, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from districtlens.operators.panel import monthly_counts
from districtlens.plans import reports

BRONX, QUEENS = "Bronx", "Queens"


def rows_of(table):
    return sorted((tuple(row) for row in table.collect()), key=str)


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        (BRONX, 201, 2019, 10, 1, 400.0, 0.9, 0.1, 5.0, 0.2),
        (BRONX, 202, 2019, 30, 0, 800.0, 0.5, 0.3, 7.0, None),
        (QUEENS, 401, 2019, 20, 0, None, 0.6, None, None, 0.4),
        (None, 999, 2019, None, 1, 0.0, None, None, None, 0.1),
    ]
    return spark.createDataFrame(
        rows,
        "borough string, community_board int, permit_year int, total_permits long, high_development int,"
        "avg_dist_to_subway_m double, pct_within_800m_subway double, pct_vacant double, avg_assessed_value double,"
        "borough_price_appreciation double",
    )


def test_label_rates(features):
    assert rows_of(reports.class_balance(features)) == [(0, 2, 0.5), (1, 2, 0.5)]
    assert rows_of(reports.target_rate_by(features, "borough")) == [(BRONX, 50.0, 2), (QUEENS, 0.0, 1)]
    # A share of exactly one half is not "most lots", and an unknown share isn't either.
    assert rows_of(reports.target_rate_by_transit_zone(features)) == [(0, 0.5, 2), (1, 0.5, 2)]
    assert reports.class_balance(features.limit(0)).count() == 0


def test_borough_ranks_share_ties(features):
    found = {(r.borough, r.measure): (r.mean_value, r["rank"]) for r in reports.borough_comparison(features).collect()}
    assert found[BRONX, "total_permits"] == found[QUEENS, "total_permits"] == (20.0, 1)
    assert found[None, "total_permits"] == (None, None)
    assert found[BRONX, "pct_vacant"] == (pytest.approx(0.2), 1)


def test_points_need_both_values(features):
    assert rows_of(reports.distance_vs_permits(features)) == [(BRONX, 201, 2019, 400.0, 10), (BRONX, 202, 2019, 800.0, 30)]
    assert rows_of(reports.appreciation_vs_permits(features)) == [(BRONX, 201, 2019, 1, 0.2, 10), (QUEENS, 401, 2019, 0, 0.4, 20)]


def test_transit_bands_hold_every_distance_above_zero(spark, features):
    found = reports.permits_by_transit_band(spark, features)
    assert found.count() == 4
    assert found.agg(F.sum("n_rows")).first()[0] == 2


def test_permit_counts(spark):
    rows = [(BRONX, 2019, "NB"), (BRONX, 2019, "A1"), (BRONX, 2020, "NB"), (None, 2020, "NB"), (BRONX, None, "NB"), (QUEENS, 2020, None)]
    permits = spark.createDataFrame(rows, "borough string, permit_year int, permit_type string")
    assert rows_of(reports.permits_by_borough_year(permits)) == [(BRONX, 2019, 2), (BRONX, 2020, 1), (QUEENS, 2020, 1)]
    assert rows_of(reports.permits_by_type_year(permits)) == [(2019, "A1", 1), (2019, "NB", 1), (2020, "NB", 2)]


def test_months_without_permits_are_zero(spark):
    rows = [("2020-01-31", "NB"), ("2020-03-01", "NB"), ("2020-03-02", None), (None, "NB")]
    permits = spark.createDataFrame(rows, "day string, kind string").withColumn("day", F.to_date("day"))
    found = rows_of(monthly_counts(permits, "day", "kind"))
    assert found == [(datetime.date(2020, 1, 31), 1), (datetime.date(2020, 2, 29), 0), (datetime.date(2020, 3, 31), 1)]


def test_land_use_and_vacancy(spark):
    rows = [(BRONX, "Vacant", 1), (BRONX, "Parking", 0), (QUEENS, "Parking", 0), (QUEENS, "Industrial", 0), (None, "Vacant", 1)]
    lots = spark.createDataFrame(rows, "borough string, landuse_desc string, is_vacant int")
    assert rows_of(reports.land_use_top(lots, k=2)) == [("Parking", 2, 1), ("Vacant", 2, 2)]
    assert rows_of(reports.vacancy_by_borough(lots)) == [(BRONX, 1, 0.5, 2), (QUEENS, 0, 0.0, 2)]


def test_price_trend_and_histogram(spark):
    rows = [(BRONX, 2020, 10.0, 1.0), (BRONX, 2020, 20.0, 3.0), (BRONX, 2020, 90.0, 5.0), (QUEENS, 2020, 7.0, 2.0), (QUEENS, 2020, 7.0, 0.5), (None, 2020, 1.0, 4.0)]
    sales = spark.createDataFrame(rows, "borough string, sale_year int, sale_price double, price_per_sqft double")
    assert rows_of(reports.price_trend(sales)) == [(BRONX, 2020, 20.0, 3), (QUEENS, 2020, 7.0, 2)]
    found = rows_of(reports.price_histogram(spark, sales, bins=2, trim_quantile=1.0))
    assert found == [(BRONX, 1, 1.0, 3.0, 1), (BRONX, 2, 3.0, 5.0, 2), (QUEENS, 1, 1.5, 2.0, 0), (QUEENS, 2, 2.0, 2.5, 1)]


def test_price_histogram_computes_the_cleaned_prices_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def price(value):
        computed.add(1)
        return float(value)

    sales = spark.range(1, 101).select(F.lit(BRONX).alias("borough"), price("id").alias("price_per_sqft"))
    found = reports.price_histogram(spark, sales, bins=2, trim_quantile=1.0).collect()
    assert sorted(row.n_sales for row in found) == [50, 50] and computed.value == 100
