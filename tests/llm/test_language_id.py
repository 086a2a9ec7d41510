"""The language network: its gradients, and its accuracy on texts it has not seen."""

import numpy as np
from pyspark.sql import functions as F

from districtlens.llm import language_id, jobs


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.Network.fresh("abc", 4, rng)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    codes, labels = rng.integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        states = np.concatenate([network.read(codes, way) for way in ("forward", "backward")], axis=-1)
        return -np.log(network.label(states)[:, np.arange(5), labels]).mean()

    for name, slope in network.gradients(codes, labels).items():
        weight, place = network.weights[name], np.unravel_index(np.abs(slope).argmax(), slope.shape)
        at = weight[place]
        weight[place] = at + 1e-2
        above = loss()
        weight[place] = at - 1e-2
        below = loss()
        weight[place] = at
        assert abs((above - below) / 2e-2 - slope[place]) < 1e-3 * max(1, abs(slope[place]))


def test_held_out_accuracy(spark, sf_mid):
    found = jobs.predicted_languages(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    held_out = found.where("held_out").agg(F.count("*").alias("n"), F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    n, accuracy = held_out.first()
    assert n > 100 and accuracy >= 0.97


def test_texts_without_language(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", "en"), (4, "the cat and the dog " * 9, "en"), (5, "le chat " * 9, "fr")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in language_id.identify_language(documents, documents).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [found[i].lang_pred for i in (4, 5)] == ["en", "fr"]
    nothing = language_id.identify_language(documents, documents.where("lang IS NULL"))
    assert nothing.where("lang_pred = 'und' AND score = 0").count() == 5
    assert language_id.identify_language(documents.limit(0), documents).count() == 0
