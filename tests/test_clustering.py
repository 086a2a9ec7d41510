"""Clustering laws, the blocked silhouette against brute force, and PCA against NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from districtlens.operators import clustering
from districtlens.plans import exploration
from districtlens.plans.stages import DistrictPipeline

FEATURES = ["x", "y", "z"]


def _brute_silhouette(points, labels):
    n = len(points)
    s = []
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        def d(j, i=i):
            return math.dist(points[i], points[j])

        a = sum(d(j) for j in own) / len(own)
        b = min(
            sum(d(j) for j in range(n) if labels[j] == other) / sum(1 for j in range(n) if labels[j] == other)
            for other in set(labels) - {labels[i]}
        )
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(s) / n


@pytest.mark.parametrize("block", [3, 256])
def test_silhouette_matches_brute_force(spark, block):
    rnd = random.Random(7)
    rows = [(i, rnd.choice("abc"), rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(60)]
    rows.append((60, "d", 5.0, 5.0, 5.0))  # a label with a single row scores 0
    df = spark.createDataFrame(rows, "id int, lab string, x double, y double, z double")
    got = clustering.silhouette(df, ["id"], FEATURES, "lab", block=block).first()
    want = _brute_silhouette([r[2:] for r in rows], [r[1] for r in rows])
    assert abs(got["silhouette"] - want) < 1e-9
    assert got["n_rows"] == 61 and got["n_labels"] == 4


def test_silhouette_single_label_is_null(spark):
    df = spark.createDataFrame([(1, "a", 0.0, 0.0, 0.0), (2, "a", 1.0, 0.0, 0.0)], "id int, lab string, x double, y double, z double")
    assert clustering.silhouette(df, ["id"], FEATURES, "lab").first()["silhouette"] is None


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(i, float(v), 3.0, 1.0) for i, v in enumerate([1, 2, 3, 10])], "id int, x double, y double, z double")
    out = clustering.standardize(df, ["id"], FEATURES).orderBy("id").collect()
    assert all(r.y == 0.0 for r in out)
    assert abs(np.std([r.x for r in out]) - 1.0) < 1e-12


@pytest.fixture(scope="module")
def small_features(spark, sf_small):
    return DistrictPipeline(spark, sf_small).feature_table


def test_kmeans_laws(spark, small_features):
    std = exploration.standardize_features(small_features)
    fit = clustering.fit_kmeans(std, exploration.KEY, exploration.CLUSTER_FEATURES, k=4, n_init=3, order_by="total_permits")
    rows = std.join(fit.assignments, exploration.KEY).collect()
    x = np.array([[r[c] for c in exploration.CLUSTER_FEATURES] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    centers = np.array(fit.centers)
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == lab).all()
    for j in range(len(centers)):
        assert np.allclose(x[lab == j].mean(axis=0), centers[j], atol=1e-9)
    order = centers[:, exploration.CLUSTER_FEATURES.index("total_permits")]
    assert list(order) == sorted(order)
    assert abs(fit.inertia - d.min(axis=1).sum()) < 1e-6
    every = exploration.kmeans_districts(small_features, n_init=2)
    assert every.count() == small_features.count()


def test_pca_matches_numpy(spark, small_features):
    std = exploration.standardize_features(small_features)
    res = clustering.pca_project(std, exploration.KEY, exploration.CLUSTER_FEATURES)
    x = np.array([[r[c] for c in exploration.CLUSTER_FEATURES] for r in std.collect()])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = np.argsort(w)[::-1][:2]
    for j, idx in enumerate(top):
        vec = v[:, idx]
        vec = vec if vec[np.argmax(np.abs(vec))] > 0 else -vec
        assert np.allclose(vec, res.loadings[j], atol=1e-6)
        assert abs(w[idx] / w.sum() - res.explained[j]) < 1e-9
    scores = np.array([[r.pc1, r.pc2] for r in res.scores.collect()])
    assert abs(scores[:, 0].mean()) < 1e-9 and abs(np.corrcoef(scores.T)[0, 1]) < 1e-6
