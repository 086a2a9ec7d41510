"""Laws of the cleaning audit and the approximate sales medians."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from districtlens.operators import modeling, profiling
from districtlens.plans import jobs


def test_cleaning_audit_chains_to_job_outputs(spark, sf_small):
    rows = sorted(jobs.cleaning_audit(spark, sf_small).collect(), key=lambda r: (r.job, r.step))
    by_job: dict[str, list] = {}
    for r in rows:
        by_job.setdefault(r.job, []).append(r)
        assert r.rows_dropped == r.rows_before - r.rows_after
    for steps in by_job.values():
        for a, b in zip(steps, steps[1:]):
            assert a.rows_after == b.rows_before
    outputs = {
        "clean_permits": jobs.clean_permits(spark, sf_small).count(),
        "clean_lots": jobs.clean_lots(spark, sf_small).count(),
        "clean_stations": jobs.clean_stations(spark, sf_small).count(),
        "clean_sales": jobs.clean_sales(spark, sf_small).count(),
    }
    for job, count in outputs.items():
        assert by_job[job][-1].rows_after == count


def test_approx_sales_medians_rank_law(spark, sf_small):
    clean = jobs.clean_sales(spark, sf_small)
    keys = ["borough", "neighborhood", "sale_year"]
    prices = clean.where(F.col("sale_price").isNotNull()).groupBy(*keys).agg(F.sort_array(F.collect_list("sale_price")).alias("p"))
    approx = jobs.approx_sales_medians(spark, sf_small)
    for r in approx.join(prices, keys).collect():
        n = len(r.p)
        lo, hi = math.floor(0.49 * n), math.ceil(0.51 * n) + 1
        ranks = [i + 1 for i, v in enumerate(r.p) if v == r.median_sale_price]
        assert any(lo <= k <= hi for k in ranks), (n, r.median_sale_price)
        assert r.num_sales == n


def test_lot_caps_exact_and_approximate(spark, sf_small):
    from districtlens.plans import cleaning
    from districtlens.sources.readers import read_lots

    kept = cleaning.lots_before_caps(read_lots(spark, sf_small))
    values = {c: sorted(r[0] for r in kept.select(c).collect() if r[0] is not None) for c in cleaning.LOT_CAPPED}
    exact = {r.column_name: r for r in jobs.lot_cap_thresholds(spark, sf_small).collect()}
    approx = {r.column_name: r for r in jobs.approx_lot_caps(spark, sf_small).collect()}
    for c, vals in values.items():
        n = len(vals)
        pos = 0.99 * (n - 1)
        k = math.floor(pos)
        want = vals[k] + (pos - k) * (vals[min(k + 1, n - 1)] - vals[k])
        assert abs(exact[c].threshold - want) <= 1e-9 * (1 + abs(want))
        assert exact[c].rows_capped == sum(v > exact[c].threshold for v in vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[c].threshold]
        assert any(math.floor(0.989 * n) <= r <= math.ceil(0.991 * n) for r in ranks)
        assert approx[c].rows_capped == sum(v > approx[c].threshold for v in vals)
        assert approx[c].rows_null == exact[c].rows_null


def test_approx_price_trend_rank_law(spark, sf_small):
    clean = jobs.clean_sales(spark, sf_small)
    keys = ["borough", "sale_year"]
    prices = clean.groupBy(*keys).agg(F.sort_array(F.collect_list("sale_price")).alias("p"))
    for r in jobs.approx_price_trend(spark, sf_small).join(prices, keys).collect():
        n = len(r.p)
        ranks = [i + 1 for i, v in enumerate(r.p) if v == r.median_sale_price]
        assert any(math.floor(0.49 * n) <= k <= math.ceil(0.51 * n) + 1 for k in ranks)
        assert r.n_sales == n


def test_transposed_table_turns_back(spark):
    table = spark.createDataFrame([("a", 1, 2.5), ("b", None, 4.0), ("c", 3, None)], "name string, x int, y double")
    turned = profiling.transpose_table(table, "name")
    assert {r.column_name: (r.a, r.b, r.c) for r in turned.collect()} == {"x": (1.0, None, 3.0), "y": (2.5, 4.0, None)}
    back = profiling.transpose_table(turned, "column_name", "name").select("name", F.col("x").cast("int"), "y")
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    words = profiling.transpose_table(table.withColumn("z", F.lit("w")), "name").where("column_name = 'z'").first()
    assert (words.a, words.c) == ("w", "w")
    with pytest.raises(ValueError, match="unique"):
        profiling.transpose_table(table.unionAll(table), "name")


def test_one_hot_needs_few_values(spark):
    with pytest.raises(ValueError, match="more than 5 values"):
        modeling.one_hot_categories(spark.range(9).selectExpr("cast(id AS string) AS word"), "word", limit=5)
