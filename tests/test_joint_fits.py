"""Classifiers fitted together, against the same models fitted one by one and against MLlib, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from districtlens.operators import modeling as m
from districtlens.operators.joint_fits import Fit, boosted_trees, held_out_scores, logistic_regressions, prepare


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        a, b, c = rng.normal(size=3)
        rows.append((i, float(a * 100 + 5000), float(b), float(c), 7.0, int(a + b * b > 0.8), i % 3))
    return spark.createDataFrame(rows, "id int, a double, b double, c double, same double, y int, part int").repartition(2, "id").cache()


def scores(task, predict):
    return {(r.fit, r.id): r.probability for r in held_out_scores(task, predict).collect()}


def test_logistic_regressions_reach_the_optimum(table):
    fits = [Fit(("a", "b", "c", "same"), F.col("part") != 0), Fit(("b",), F.col("part") != 1)]
    task = prepare(table, ["id"], "y", fits)
    found = scores(task, logistic_regressions(task))
    for k, fit in enumerate(fits):
        train = m.with_class_weights(table.where(fit.train), "y")
        names = [name for name in fit.features if name != "same"]
        mean = {name: train.agg(F.avg(name), F.stddev_pop(name)).first() for name in names}

        def scaled(df, names=names, mean=mean):
            centred = df.withColumns({name: (F.col(name) - mean[name][0]) / mean[name][1] for name in names})
            return VectorAssembler(inputCols=names, outputCol="x").transform(centred)

        strength = 1 / train.agg(F.sum("_weight")).first()[0]
        model = LogisticRegression(featuresCol="x", labelCol="y", weightCol="_weight", regParam=strength, standardization=False, tol=1e-12)
        wanted = model.fit(scaled(train)).transform(scaled(table.where(~fit.train)))
        for row in wanted.select("id", vector_to_array("probability")[1].alias("p")).collect():
            assert abs(found[k, row.id] - row.p) < 1e-4
    assert len(found) == 200


def test_boosted_fits_do_not_influence_each_other(table):
    fits = [Fit(("a", "b", "c"), F.col("part") != 0), Fit(("c", "same"), F.col("part") != 1), Fit(("a", "b", "c"), F.col("part") != 2)]
    together = prepare(table, ["id"], "y", fits)
    held = held_out_scores(together, boosted_trees(together, rounds=30)).cache()
    found = {(r.fit, r.id): r.probability for r in held.collect()}
    for k, fit in enumerate(fits[:2]):
        alone = prepare(table, ["id"], "y", [fit])
        single = scores(alone, boosted_trees(alone, rounds=30))
        assert all(abs(single[0, i] - p) < 1e-9 for (own, i), p in found.items() if own == k)
    areas = {row.fit: row.roc_auc for row in m.roc_auc(held, "y", "probability", ["fit"]).collect()}
    assert areas[0] > 0.9 and areas[2] > 0.9 and areas[1] < 0.7


def test_one_class_and_labels_of_held_out_rows(table):
    """Labels outside the training rows change nothing, and a single class is predicted throughout."""
    fit = [Fit(("a", "b"), F.col("part") == 0)]
    changed = table.withColumn("y", F.when(F.col("part") == 0, F.col("y")).otherwise(1 - F.col("y")))
    for train in (lambda task: boosted_trees(task, rounds=5), logistic_regressions):
        one, two = (prepare(rows, ["id"], "y", fit) for rows in (table, changed))
        assert scores(one, train(one)) == scores(two, train(two))
        ones = prepare(table.withColumn("y", F.lit(1)), ["id"], "y", fit)
        assert min(scores(ones, train(ones)).values()) > 0.5
