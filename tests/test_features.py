"""Sales panels, district profile, borough roll-ups and the feature table against reference SQL."""

from __future__ import annotations

import pytest

from districtlens.plans import panels
from districtlens.plans.cleaning import clean_sales
from districtlens.plans.stages import DistrictPipeline
from districtlens.sources.readers import read_sales
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def odd_pipeline(spark, odd_dir):
    return DistrictPipeline(spark, odd_dir)


def test_sales_panel(spark, odd_dir):
    assert_same(panels.sales_panel(clean_sales(read_sales(spark, odd_dir))), odd_dir, "sales_panel")


def test_sales_panel_narrowed(spark, sf_small):
    out = panels.sales_panel(clean_sales(read_sales(spark, sf_small)), max_group_rows=3)
    assert_same(out, sf_small, "sales_panel")


def test_borough_sales_year(odd_pipeline, odd_dir):
    assert_same(odd_pipeline.borough_sales_year, odd_dir, "borough_sales_year")


def test_latest_borough_sales(odd_pipeline, odd_dir):
    assert_same(odd_pipeline.latest_borough_sales, odd_dir, "latest_borough_sales")


def test_district_profile(odd_pipeline, odd_dir):
    assert_same(odd_pipeline.district_profile, odd_dir, "district_profile")


def test_feature_table_odd(odd_pipeline, odd_dir):
    assert_same(odd_pipeline.feature_table, odd_dir, "feature_table")


def test_feature_table_mid(spark, sf_mid):
    assert_same(DistrictPipeline(spark, sf_mid).run(), sf_mid, "feature_table")
