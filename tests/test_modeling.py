"""Splits, weights and evaluation helpers, checked against brute force on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from districtlens.operators import modeling as m


def test_holdout_quotas():
    assert m.holdout_quotas({0: 124, 1: 72}, 0.25) == {0: 31, 1: 18}
    q = m.holdout_quotas({0: 5, 1: 6}, 0.25)
    assert sum(q.values()) == 3 and q[1] == 2


def _labelled(spark, n=196, pos=72):
    rows = [(f"b{i % 5}", f"{i:03d}", 2015 + i % 6, 1 if i < pos else 0) for i in range(n)]
    return spark.createDataFrame(rows, "borough string, community_board string, permit_year int, high_development int")


KEY = ["borough", "community_board", "permit_year"]


def test_stratified_holdout_counts_and_stability(spark):
    df = _labelled(spark)
    a = m.stratified_holdout(df, KEY, "high_development")
    test = a.where("is_test = 1")
    assert test.count() == 49 and test.where("high_development = 1").count() == 18
    b = m.stratified_holdout(df.repartition(7), KEY, "high_development")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_stratified_folds_balanced(spark):
    folds = m.stratified_folds(_labelled(spark), KEY, "high_development")
    sizes = folds.groupBy("high_development", "fold").count().collect()
    for cls in (0, 1):
        counts = [r["count"] for r in sizes if r["high_development"] == cls]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_class_weights_law(spark):
    rows = m.class_weights(_labelled(spark), "high_development").collect()
    products = [r.n_rows * r.weight for r in rows]
    assert abs(products[0] - products[1]) < 1e-9 and abs(sum(products) - 196) < 1e-9


def test_roc_auc_matches_pairs(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 6))) for _ in range(80)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    got = m.roc_auc(df, "y", "s").first()
    assert abs(got.roc_auc - want) < 1e-12 and got.n_pos == len(pos)
    same = spark.createDataFrame([(1, 0.3), (0, 0.3)], "y int, s double")
    assert m.roc_auc(same, "y", "s").first().roc_auc == 0.5
    assert m.roc_auc(same.where("y = 1"), "y", "s").first().roc_auc is None


def test_metrics_zero_denominators_and_confusion(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "a int, p int")
    r = m.classification_metrics(df, "a", "p").first()
    assert r.precision == 0.0 and r.recall == 0.0 and r.f1 == 0.0 and abs(r.accuracy - 1 / 3) < 1e-12
    cm = {(x.actual, x.predicted): x.n_rows for x in m.confusion_matrix(spark, df, "a", "p").collect()}
    assert cm == {(0, 0): 1, (0, 1): 0, (1, 0): 2, (1, 1): 0}


def test_one_hot_long(spark):
    df = _labelled(spark, n=10, pos=3)
    cats = m.one_hot_categories(df, "borough")
    long = m.one_hot_long(df, KEY, "borough", cats)
    per_row = long.groupBy(*KEY).agg(F.sum("indicator").alias("s"), F.count(F.lit(1)).alias("c")).collect()
    assert all(r.s == 1 and r.c == len(cats) for r in per_row)
