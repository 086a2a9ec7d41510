"""Dropped rows and recovered dates, against the audit, the clean tables and reference SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from districtlens.functions.parsing import parse_date
from districtlens.plans import cleaning, jobs, quarantine
from districtlens.sources.readers import JSON_TIME_FORMAT, read_raw
from districtlens.sources.schemas import RAW_SCHEMAS
from tests.oracle import assert_same

NOT_AUDITED = {("clean_permits", "no_filing_date"), ("clean_sales", "unknown_borough")}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rejected_rows_are_those_of_the_audit(spark, request, which):
    folder = request.getfixturevalue(which)
    rejected = jobs.rejected_records(spark, folder)
    counts = Counter({(r.job, r.rule): r["count"] for r in rejected.groupBy("job", "rule").count().collect()})
    audited = {(r.job, r.rule): r.rows_dropped for r in jobs.cleaning_audit(spark, folder).collect()}
    assert {key: n for key, n in counts.items() if key not in NOT_AUDITED} == {key: n for key, n in audited.items() if n}

    for job, feed, key in (("clean_lots", "tax_lots", "bbl"), ("clean_stations", "transit_stops", "stop_id")):
        clean = jobs.clean_lots(spark, folder) if feed == "tax_lots" else jobs.clean_stations(spark, folder)
        both = rejected.where(F.col("job") == job).select("record_key").unionAll(clean.select(F.col(key).cast("string")))
        source = read_raw(spark, folder, feed).select(F.col(key).cast("string"))
        assert both.exceptAll(source).isEmpty() and source.exceptAll(both).isEmpty()


def test_raw_holds_the_source_row(spark, odd_dir):
    source = read_raw(spark, odd_dir, "permit_filings")
    raw = quarantine.rejected_permits(source).select("record_key", "raw")
    schema = RAW_SCHEMAS["permit_filings"]
    read = raw.select(F.from_json("raw", schema, {"timestampNTZFormat": JSON_TIME_FORMAT}).alias("row")).select("row.*")
    assert read.count() > 0 and read.exceptAll(source).isEmpty()


def test_rules_of_permits_and_sales(spark):
    """Made-up filings and sales, one for each rule."""
    schema = RAW_SCHEMAS["permit_filings"]
    fields = {f.name: None for f in schema} | {"landed_at": datetime(2020, 1, 1), "permit_type": "NB", "bin__": 7}
    rows = [
        {"record_id": 1, "filing_date": "2020-01-05", "borough": "BK"},
        {"record_id": 2, "filing_date": "2020-01-05", "borough": ""},
        {"record_id": 3, "filing_date": "01/05/2020", "borough": None},
        {"record_id": 4, "filing_date": "2020-01-05", "borough": None},
        {"record_id": 5, "filing_date": "2014-01-05", "borough": None},
        {"record_id": 6, "filing_date": None, "borough": "BK", "permit_type": "PL"},
    ]
    permits = spark.createDataFrame([tuple((fields | row)[f.name] for f in schema) for row in rows + rows], schema)
    found = {int(r.record_key): r.rule for r in quarantine.rejected_permits(permits).collect()}
    assert found == {2: "duplicate_filing", 3: "no_filing_date", 4: "null_borough"}
    assert quarantine.rejected_permits(permits).count() == 3

    schema = RAW_SCHEMAS["property_sales"]
    sale = {f.name: "" for f in schema} | {"sale_price": "100", "neighborhood": "X", "sale_date": "2020-01-05", "borough": "3.0"}
    changes = [{}, {}, {"sale_price": "1"}, {"sale_price": None}, {"sale_price": "900"}, {"neighborhood": None}, {"borough": "9"}, {"borough": None}]
    sales = spark.createDataFrame([tuple((sale | change)[f.name] for f in schema) for change in changes], schema)
    rules = Counter(r.rule for r in quarantine.rejected_sales(sales).collect())
    assert rules == {"price_over_1": 2, "price_over_p99": 1, "null_neighborhood_or_date": 1, "unknown_borough": 2}


def test_further_date_formats(spark):
    texts = ["01/31/2020", " 01/31/2020\t", "02/30/2020", "1/31/2020", "31.01.2020", "2020-01-31", "+1/31/2020", "01/31/2020 ", None, ""]
    table = spark.createDataFrame([(text,) for text in texts], "v string")
    dates = table.select(parse_date("v", ["MM/dd/yyyy", "dd.MM.yyyy"])).collect()
    assert [row[0] is not None for row in dates] == [True, True, False, False, True, True, False, True, False, False]
    assert {str(row[0])[:10] for row in dates if row[0]} == {"2020-01-31"}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_date_recovery(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.permit_date_recovery(spark, folder), folder, "permit_date_recovery")
    same = jobs.permit_date_recovery(spark, folder, formats=())
    assert same.where("permits_default != permits_recovered OR high_default IS DISTINCT FROM high_recovered").isEmpty()


def test_recovered_filing_displaces_a_later_record(spark):
    """The older record of two made-up filings gets its date back and moves the permit to another district."""
    schema = RAW_SCHEMAS["permit_filings"]
    fields = {f.name: None for f in schema} | {"landed_at": datetime(2020, 1, 1), "permit_type": "NB", "bin__": 7, "borough": "BK"}
    rows = [
        {"record_id": 1, "filing_date": "01/05/2020", "community_board": "301"},
        {"record_id": 2, "filing_date": "2020-01-05", "community_board": "302"},
    ]
    permits = spark.createDataFrame([tuple((fields | row)[f.name] for f in schema) for row in rows], schema)
    assert [r.community_board for r in cleaning.clean_permits(permits).collect()] == [302]
    assert [r.community_board for r in cleaning.clean_permits(permits, date_formats=["MM/dd/yyyy"]).collect()] == [301]
