"""Exact quantiles: the sketch-narrowed path must equal Spark's exact percentile, ties and skew included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from districtlens.operators.quantiles import approx_percentile, exact_percentile, percentile_table


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds most rows; values repeat heavily; some values are missing.
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        v = None if rnd.random() < 0.05 else float(rnd.choice([rnd.randint(0, 50), rnd.expovariate(0.01)]))
        out.append((g, v))
    return out


def test_narrowed_matches_builtin_grouped(spark):
    df = spark.createDataFrame(_rows(1, 5000), "g string, v double")
    for q in (0.0, 0.25, 0.5, 0.99, 1.0):
        want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", F.lit(q)).alias("p")).collect()}
        got = {r.g: r.p for r in exact_percentile(df, "v", q, by=["g"], alias="p", max_group_rows=50, grid=20).collect()}
        assert set(got) == set(want)
        for k in want:
            assert abs(got[k] - want[k]) <= 1e-9 * (1 + abs(want[k])), (q, k, got[k], want[k])


def test_narrowed_matches_builtin_global(spark):
    df = spark.createDataFrame(_rows(2, 3000), "g string, v double")
    want = df.agg(F.percentile("v", F.lit(0.99))).first()[0]
    got = exact_percentile(df, "v", 0.99, max_group_rows=10, grid=10).first()[0]
    assert abs(got - want) < 1e-9 * (1 + abs(want))


def test_interpolation_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_percentile(df, "v", 0.75).first()[0] == 4.75
    assert abs(exact_percentile(df, "v", 0.99).first()[0] - 9.79) < 1e-12
    empty = df.where("false")
    assert exact_percentile(empty, "v", 0.5).first()[0] is None


def test_percentile_table_all_null_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "a double, b double")
    row = percentile_table(df, ["a", "b"], 0.5).first()
    assert row["a"] == 2.5 and row["b"] is None


def test_approx_within_rank_error(spark):
    values = [float(i) for i in range(1, 20001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = approx_percentile(df, "v", 0.99, relative_rank_error=1e-3).first()[0]
    rank = values.index(got) + 1
    n = len(values)
    assert int(0.989 * n) <= rank <= -(-991 * n // 1000)


def test_large_groups_do_not_compute_their_values_in_every_pass(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def measured(value):
        computed.add(1)
        return float(value)

    df = spark.range(3000).select(measured("id").alias("v"))
    found = exact_percentile(df, "v", 0.25, alias="p", max_group_rows=50, grid=20).first()["p"]
    # Once to count them, and twice to write them down: for the test for nulls and for the value.
    assert found == 749.75 and computed.value <= 3 * 3000
