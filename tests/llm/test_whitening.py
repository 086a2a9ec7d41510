"""Whitened vectors against NumPy on made-up embeddings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from districtlens.llm import jobs
from districtlens.llm.whitening import whiten


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_same_as_numpy(spark, weigh_copies):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 20).astype(np.int64) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 500, axis=0), x[5:9]])  # one vector holds most rows
    table = spark.createDataFrame([(i, row.tolist(), "y") for i, row in enumerate(x)] + [(900, None, "n"), (901, [], "n")], "vec_id long, x array<long>, n string")
    found = whiten(table.withColumn("low", F.lit(3)), 5, weigh_copies).orderBy("vec_id").collect()
    assert [row.vec_id for row in found] == list(range(len(x))) and found[0].low == 3
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    wanted = (x - sums / n) @ directions / np.sqrt(values)
    whitened = np.array([row.whitened for row in found])
    signs = np.sign((whitened * wanted).sum(axis=0))
    assert np.allclose(whitened * signs, wanted, atol=1e-8)
    assert [row.deviation for row in found] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert np.allclose(found[0].explained, values / np.trace(np.cov(fit.T, bias=True)))
    assert {row.n for row in found} == {n} and found[0].identity_error < 1e-8


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, x array<long>")
    assert [(row.n, row.deviation, row.whitened) for row in whiten(table).collect()] == [(1, 0, []), (1, 0, [])]
    assert whiten(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whiten(table.unionAll(spark.createDataFrame([(3, [4])], table.schema)))


def test_rows_with_gaps_are_dropped(spark, tmp_path):
    rows = [(i, [float(i % 7), i / 9, 0.5]) for i in range(40)]
    rows += [(50, None), (51, [1.0, None, 2.0]), (52, [float("nan"), 1.0, 2.0]), (53, [1.0, float("-inf"), 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {row.vec_id for row in found} == set(range(40)) and {row.component for row in found} == {1, 2}
    assert len(found) == 80
