"""Permit cleaning, the district-year panel and the top-quartile label against reference SQL."""

from __future__ import annotations

import pytest

from districtlens.plans.cleaning import clean_permits
from districtlens.plans.panels import permit_panel, top_quartile_districts
from districtlens.sources.readers import read_permits
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_clean_permits_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(clean_permits(read_permits(spark, d)), d, "clean_permits")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_permit_panel_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(permit_panel(clean_permits(read_permits(spark, d))), d, "permit_panel")


def test_top_quartile_matches_sql(spark, sf_mid):
    out = top_quartile_districts(permit_panel(clean_permits(read_permits(spark, sf_mid))))
    assert_same(out, sf_mid, "top_quartile_districts")
