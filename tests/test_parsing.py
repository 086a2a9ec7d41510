"""Hand-written edge cases for the text coercion and normalisation expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from districtlens.config import BOROUGH_ALIASES, BOROUGH_DIGITS, LANDUSE_LABELS
from districtlens.functions.normalize import clip_lower, decode_digit, label_code, normalize_alias, pad_key, round_half_even
from districtlens.functions.parsing import parse_date, parse_integer, parse_number


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_number(spark):
    got = [r[0] for r in _one_col(spark, [" 5 ", "1e3", "1,200", "-", "nan", "1d", "\t7.5", "", None, "inf"]).select(parse_number("v")).collect()]
    assert got == [5.0, 1000.0, None, None, None, None, 7.5, None, None, None]


def test_parse_integer(spark):
    got = [r[0] for r in _one_col(spark, [" 007 ", "+3", "-2", "3.0", "x", None]).select(parse_integer("v")).collect()]
    assert got == [7, 3, -2, None, None, None]


def test_parse_date(spark):
    vals = ["2015-05-20 ", "2018-03-25T00:00:00.000", "05/20/2015", "0000-00-00", "unknown", "", None, "2015-02-30", "\t2016-01-02"]
    got = [None if r[0] is None else str(r[0])[:10] for r in _one_col(spark, vals).select(parse_date("v")).collect()]
    assert got == ["2015-05-20", "2018-03-25", None, None, None, None, None, None, "2016-01-02"]


def test_borough_alias_keeps_unknown_text(spark):
    got = [r[0] for r in _one_col(spark, [" bk ", "Elsewhere ", "\tSTATEN ISLAND", None]).select(normalize_alias("v", BOROUGH_ALIASES)).collect()]
    assert got == ["Brooklyn", "Elsewhere ", "Staten Island", None]


def test_decode_digit(spark):
    got = [r[0] for r in _one_col(spark, ["1.0", " 03 ", "6", "x"]).select(decode_digit("v", BOROUGH_DIGITS)).collect()]
    assert got == ["Manhattan", "Brooklyn", "6", "x"]


def test_label_code(spark):
    got = [r[0] for r in _one_col(spark, ["1", "11.0", "12", None, "05"]).select(label_code("v", LANDUSE_LABELS)).collect()]
    assert got == ["One/Two Family", "Vacant Land", "Other", "Other", "Commercial/Office"]


def test_pad_key_and_rounding(spark):
    got = [r[0] for r in _one_col(spark, [7, 101, 1234], "int").select(pad_key("v", 3)).collect()]
    assert got == ["007", "101", "1234"]
    got = [r[0] for r in _one_col(spark, [0.125, 0.375], "double").select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 0.38]


def test_clip_keeps_null(spark):
    got = [r[0] for r in _one_col(spark, [-3, 4, None], "int").select(clip_lower(F.col("v"), 0)).collect()]
    assert got == [0, 4, None]
