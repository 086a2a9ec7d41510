"""District reports and domain checks on small hand-made tables, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from districtlens.config import BOROUGH_DIGITS, LANDUSE_LABELS
from districtlens.functions.normalize import decode_digit, label_code
from districtlens.operators.cleaning import DomainError
from districtlens.operators.quantiles import exact_percentile
from districtlens.plans import cleaning, parcels, reports, transit
from districtlens.sources import versions
from districtlens.sources.readers import read_csv_stage, write_csv_stage


def test_large_codes_are_no_labels(spark):
    codes = spark.createDataFrame([("9999999999",), ("3",)], "code string")
    rows = codes.select(decode_digit("code", BOROUGH_DIGITS), label_code("code", LANDUSE_LABELS)).collect()
    assert rows[0][:] == ("9999999999", "Other")
    assert rows[1][0] == BOROUGH_DIGITS[3]


def sales(spark, boroughs):
    names = [*cleaning.SALES_RAW_COLUMNS]
    base = dict.fromkeys(names, "1") | {"neighborhood": "A", "sale_price": "1000", "sale_date": "2020-01-02T00:00:00.000"}
    rows = [tuple((base | {"borough": borough})[name] for name in names) for borough in boroughs]
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))


def test_borough_name_is_no_sales_code(spark):
    assert cleaning.clean_sales(sales(spark, ["4", " 3.0 "])).count() == 2
    with pytest.raises(DomainError, match="2 values") as failure:
        cleaning.clean_sales(sales(spark, ["4", "Queens", "Queens", "9999999999"]))
    folder = str(failure.value).split("listed in ")[1].split(": ")[0]
    assert {tuple(r) for r in spark.read.parquet(folder).collect()} == {("Queens", 2), ("9999999999", 1)}


def test_csv_stage_keeps_line_breaks(spark, tmp_path):
    rows = [(1, 'two\nlines, "quoted"'), (2, "plain"), (3, None), (4, "last\n")]
    table = spark.createDataFrame(rows, "id int, text string")
    write_csv_stage(table, f"{tmp_path}/stage", max_file_rows=2)
    assert sorted(tuple(r) for r in read_csv_stage(spark, f"{tmp_path}/stage", table.schema).collect()) == rows


def test_only_large_groups_are_narrowed(spark):
    rows = [("large", float(i)) for i in range(5000)] + [("small", v) for v in (1.0, 2.0, 3.0, 10.0)]
    table = spark.createDataFrame(rows, "key string, v double")
    found = dict(exact_percentile(table, "v", 0.75, by=["key"], max_group_rows=1000).collect())
    assert found == {"large": 3749.25, "small": 4.75}


def test_permit_lag(spark):
    rows = [("Bronx", 201, 2019, lag) for lag in (0, 10, 20, 50, None)] + [("Bronx", 202, 2019, None), (None, 201, 2019, 5)]
    permits = spark.createDataFrame(rows, "borough string, community_board int, permit_year int, approval_lag_days int")
    found = sorted(tuple(r) for r in reports.permit_lag_by_district(permits).collect())
    assert found == [("Bronx", 201, 2019, 5, 4, 15.0, pytest.approx(41.0)), ("Bronx", 202, 2019, 1, 0, None, None)]
    assert reports.permit_lag_by_district(permits.limit(0)).count() == 0


def test_sales_by_class(spark):
    rows = [("Bronx", "01 ONE", 2020, 10.0), ("Bronx", "01 ONE", 2020, 20.0), ("Bronx", "01 ONE ", 2020, 7.0)]
    table = spark.createDataFrame(rows, "borough string, building_class_category string, sale_year int, sale_price double")
    found = sorted(tuple(r) for r in reports.sales_volume_by_class(table).collect())
    assert found == [("Bronx", "01 ONE", 2020, 2, 15.0), ("Bronx", "01 ONE ", 2020, 1, 7.0)]


def test_vacant_land(spark):
    rows = [("Bronx", 201, 1, 100.0, 1), ("Bronx", 201, 1, 50.0, 0), ("Bronx", 201, 0, 9.0, 1), ("Bronx", 202, 0, 9.0, 1), ("Bronx", None, 1, 9.0, 1)]
    lots = spark.createDataFrame(rows, "borough string, cd int, is_vacant int, lotarea double, within_800m_subway int")
    found = sorted(tuple(r) for r in reports.vacant_land_supply(lots).collect())
    assert found == [("Bronx", 201, 3, 2, pytest.approx(2 / 3), 150.0, 1), ("Bronx", 202, 1, 0, 0.0, 0.0, 0)]


def test_undated_vacant_lots_can_stay(spark):
    base = {"bbl": 1, "borough": "BX", "block": "1", "lot": "1", "cd": "201", "zonedist1": "R6", "landuse": "11"}
    numbers = dict.fromkeys(cleaning.LOT_NUMERIC, "5") | {"latitude": "40.8", "longitude": "-73.9", "yearbuilt": "0"}
    rows = [base | numbers, base | numbers | {"bbl": 2, "yearbuilt": None}, base | numbers | {"bbl": 3, "landuse": "5"}]
    names = list(rows[0])
    raw = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ", ".join(f"{n} {'long' if n == 'bbl' else 'string'}" for n in names))
    assert cleaning.lots_before_caps(raw).count() == 0
    kept = cleaning.lots_before_caps(raw, keep_undated_vacant=True)
    assert sorted(r.bbl for r in kept.where(F.col("is_vacant") == 1).collect()) == [1, 2]
    assert kept.count() == 2


def test_published_tables_replace_the_current_one(spark):
    name = "published_for_this_test"
    assert versions.current(spark, name) is None
    first = versions.publish(spark.range(3), name)
    versions.publish(spark.range(5), name)
    assert versions.current(spark, name).count() == 5
    assert first.count() == 3


def test_parcels(spark):
    lots = spark.createDataFrame([(2_000_050_007,), (2_000_050_008,)], "bbl long")
    rows = [("Bronx", 5, 7, 1, "2020-01-02"), ("Bronx", 5, 7, 0, "2021-01-02"), ("Bronx", 5, 9, 1, "2020-01-02"), ("Junk", 5, 7, 1, None)]
    permits = spark.createDataFrame(rows, "borough string, block long, lot long, is_new_building int, filing_date string")
    rows = [("Bronx", "00005", "7", "2019-01-01", 5.0), ("Bronx", "5", "+7", "2019-01-01", 9.0), ("Bronx", "x", "7", "2019-01-01", 9.0)]
    sold = spark.createDataFrame(rows, "borough string, block string, lot string, sale_date string, sale_price double")
    history, matches = parcels.parcel_history(lots, permits, sold)
    assert sorted(tuple(r) for r in history.collect()) == [
        (2_000_050_007, 2, 1, "2021-01-02", 2, "2019-01-01", 9.0),
        (2_000_050_008, 0, 0, None, 0, None, None),
    ]
    assert sorted(tuple(r) for r in matches.collect()) == [("permit_filings", 4, 2), ("property_sales", 3, 1)]


def test_new_stations_add_access(spark):
    lots = spark.createDataFrame(
        [(1, "Bronx", 201, -73.90, 40.80), (2, "Bronx", 201, -73.95, 40.80), (3, "Bronx", 202, -73.80, 40.90)],
        "bbl long, borough string, cd int, longitude double, latitude double",
    )
    stops = [("a", "A", "L1", -73.90, 40.80), ("b", "B", "L2", -73.95, 40.80), ("c", "C", "L2", -73.951, 40.80)]
    stations = spark.createDataFrame(stops, "stop_id string, name string, line string, longitude double, latitude double")
    opened = transit.busiest_line_stops(stations)
    assert sorted(r.stop_id for r in opened.collect()) == ["b", "c"]
    found = sorted(tuple(r) for r in transit.transit_access_change(lots, stations, opened).collect())
    assert found == [("Bronx", 201, 2, 1, 2, 1), ("Bronx", 202, 1, 0, 0, 0)]
    alone = transit.transit_access_change(lots, stations, stations)
    assert alone.where("lots_before > 0").count() == 0
