"""Late filings, repaired filings, hot spots and merged neighborhoods against slower statements of the same rules."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from districtlens.plans import cleaning, jobs, panels, parcels, revisions, transit
from districtlens.sources.readers import read_raw
from districtlens.sources.schemas import RAW_SCHEMAS


def labels(permits, year):
    panel = panels.top_quartile_districts(panels.permit_panel(permits)).where(F.col("permit_year") == year)
    return {(r.borough, r.community_board): (r.total_permits, r.high_development) for r in panel.collect()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_late_filings_are_those_of_a_panel_built_at_the_time(spark, request, which):
    raw = read_raw(spark, request.getfixturevalue(which), "permit_filings").cache()
    found = revisions.late_filing_revisions(raw, months=(0, 6)).collect()
    last = raw.agg(F.max("landed_at")).first()[0]
    years = [r[0] for r in cleaning.clean_permits(raw).select("permit_year").distinct().collect()]
    reached = {(year, m) for year in years for m in (0, 6) if datetime(year + 1, 1 + m, 1) <= last}
    assert {(r.permit_year, r.months_after) for r in found} == reached
    for year, m in sorted(reached)[-3:]:
        final = labels(cleaning.clean_permits(raw), year)
        known = labels(cleaning.clean_permits(raw.where(F.col("landed_at") < F.lit(datetime(year + 1, 1 + m, 1)))), year)
        rows = [r for r in found if (r.permit_year, r.months_after) == (year, m)]
        assert {(r.borough, r.community_board) for r in rows} == final.keys() | known.keys() and len(rows) == len(final.keys() | known.keys())
        for r in rows:
            place = (r.borough, r.community_board)
            assert (r.permits_known, r.high_known) == known.get(place, (0, None))
            assert (r.permits_final, r.high_final) == final.get(place, (0, None))


def test_gaps_are_filled_from_board_lot_and_site(spark):
    """Made-up filings with one gap each."""
    schema, lot_schema = RAW_SCHEMAS["permit_filings"], RAW_SCHEMAS["tax_lots"]
    fields = {f.name: None for f in schema} | {
        "landed_at": datetime(2020, 1, 1), "permit_type": "NB", "filing_date": "2020-01-05", "borough": "BK", "block": "7", "lot": "9",
    }
    rows = [
        {"bin__": 1, "borough": None, "community_board": "401"},
        {"bin__": 2, "borough": "nowhere", "community_board": "105"},
        {"bin__": 3, "borough": "nowhere", "community_board": "600"},
        {"bin__": 4, "community_board": "?"},
        {"bin__": 5, "community_board": None, "lot": "10"},
        {"bin__": 3_000_000, "community_board": "301"},
        {"bin__": 3_000_000, "community_board": "301", "block": "007"},
        {"bin__": 3_000_000, "community_board": "301", "lot": "8"},
        {"bin__": None, "community_board": "301"},
    ]
    permits = spark.createDataFrame([tuple((fields | row | {"record_id": i})[f.name] for f in schema) for i, row in enumerate(rows)], schema)
    lots = spark.createDataFrame([tuple(({f.name: None for f in lot_schema} | {"bbl": 3_000_070_009, "cd": "302"})[f.name] for f in lot_schema)], lot_schema)
    found = {r.record_id: (r.borough, r.community_board) for r in revisions.repaired_permits(permits, lots).collect()}
    assert found == {
        0: ("Queens", 401), 1: ("Manhattan", 105), 2: ("nowhere", 600), 3: ("Brooklyn", 302), 4: ("Brooklyn", None),
        5: ("Brooklyn", 301), 7: ("Brooklyn", 301), 8: ("Brooklyn", 301),
    }


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_repairs_only_add_permits(spark, request, which):
    folder = request.getfixturevalue(which)
    result = jobs.permit_panel_repair(spark, folder)
    default, repaired = result.agg(F.sum("permits_default"), F.sum("permits_repaired")).first()
    assert default == panels.permit_panel(cleaning.clean_permits(read_raw(spark, folder, "permit_filings"))).agg(F.sum("total_permits")).first()[0]
    assert repaired >= default and result.count() == result.select(*panels.DISTRICT_YEAR).distinct().count()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hotspots_equal_the_formula(spark, request, which):
    folder, side = request.getfixturevalue(which), 3000 / 0.3048
    found = jobs.permit_hotspots(spark, folder, cell_m=3000).collect()
    lots = transit.lot_points(cleaning.lots_before_caps(read_raw(spark, folder, "tax_lots"))).collect()
    cell_of = {int(r.bbl): (int(r.x_ft // side), int(r.y_ft // side)) for r in lots}
    cells = sorted(set(cell_of.values()))
    permits = cleaning.clean_permits(read_raw(spark, folder, "permit_filings"))
    filed = permits.select(parcels.lot_key("borough", "block", "lot").alias("bbl"), "permit_year").collect()
    years = {r.permit_year for r in filed}
    assert len(found) == len(cells) * len(years)
    n = len(cells)
    for year in years:
        counts = dict.fromkeys(cells, 0)
        for r in filed:
            if r.permit_year == year and r.bbl in cell_of:
                counts[cell_of[r.bbl]] += 1
        mean, deviation = np.mean(list(counts.values())), np.std(list(counts.values()))
        for r in (r for r in found if r.permit_year == year):
            near = [counts[c] for x in (-1, 0, 1) for y in (-1, 0, 1) if (c := (r.cell_x + x, r.cell_y + y)) in counts]
            w = len(near)
            divisor = deviation * ((n * w - w * w) / (n - 1)) ** 0.5 if n > 1 else 0
            assert r.n_permits == counts[r.cell_x, r.cell_y]
            assert r.z_score == (pytest.approx((sum(near) - mean * w) / divisor, abs=1e-9) if divisor else None)


def test_spelling_changes_no_merged_price(spark, sf_small):
    effect = jobs.neighborhood_merge_effect(spark, sf_small)
    rows = {(r.borough, r.sale_year): r for r in effect.collect()}
    for r in jobs.borough_sales_year(spark, sf_small).collect():
        own = rows[r.borough, r.sale_year]
        assert own.median_default == r.borough_median_price and own.n_neighborhoods <= own.n_spellings
        assert own.appreciation_default == pytest.approx(r.borough_price_appreciation)
    sales = cleaning.clean_sales(read_raw(spark, sf_small, "property_sales"))
    padded = sales.withColumn("neighborhood", F.concat(F.lit(" \t"), F.regexp_replace(F.upper("neighborhood"), " ", " \t "), F.lit(" ")))
    again = panels.borough_sales_year(panels.sales_panel(panels.merged_spellings(padded))).collect()
    assert len(again) == len(rows)
    for r in again:
        assert rows[r.borough, r.sale_year].median_merged == r.borough_median_price
        assert rows[r.borough, r.sale_year].appreciation_merged == pytest.approx(r.borough_price_appreciation)
