"""JSON record ingestion and the CSV stage hand-over keep every value."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from districtlens.plans.cleaning import clean_permits
from districtlens.sources.readers import read_csv_stage, read_json_records, read_permits, write_csv_stage, write_json_records
from districtlens.sources.schemas import CLEAN_PERMITS, PERMIT_FILINGS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_round_trip_keeps_rows(spark, odd_dir):
    src = read_permits(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="json-") + "/exports"
    write_json_records(src, path)
    back = read_json_records(spark, path, PERMIT_FILINGS)
    assert back.count() == src.count()
    assert _same(back, src)


def test_json_absent_key_is_null(spark):
    path = tempfile.mkdtemp(prefix="json-")
    with open(f"{path}/part.json", "w") as fh:
        # Made-up records for the test: the second one leaves out most keys.
        fh.write('{"record_id": 1, "landed_at": "2020-01-02T03:04:05.123456", "borough": "\\tQUEENS "}\n')
        fh.write('{"record_id": 2, "landed_at": "2020-01-02T03:04:05.000001"}\n')
    rows = read_json_records(spark, path, PERMIT_FILINGS).orderBy("record_id").collect()
    assert rows[0].borough == "\tQUEENS " and rows[1].borough is None
    assert rows[0].landed_at.microsecond == 123456


def test_csv_stage_round_trip(spark, odd_dir):
    clean = clean_permits(read_permits(spark, odd_dir))
    path = tempfile.mkdtemp(prefix="csv-") + "/stage"
    write_csv_stage(clean, path)
    back = read_csv_stage(spark, path, CLEAN_PERMITS)
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]
    expected = clean.select(
        *[
            F.when(F.col(f.name).isin(*tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in CLEAN_PERMITS.fields
        ]
    )
    assert _same(back, expected)
