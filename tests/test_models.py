"""Laws of the fitted models on the small tables: bounded metrics, a learnable label, determinism."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from districtlens.plans import modeling
from districtlens.plans.stages import DistrictPipeline


@pytest.fixture(scope="module")
def features(spark, sf_small):
    return DistrictPipeline(spark, sf_small).feature_table


def test_logistic_laws_and_determinism(spark, features):
    first = {r.feature_set: r for r in modeling.holdout_table(features, ["Logistic Regression"]).collect()}
    again = {r.feature_set: r for r in modeling.holdout_table(features, ["Logistic Regression"]).collect()}
    for fs, row in first.items():
        for metric in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            assert 0.0 <= row[metric] <= 1.0
        assert row == again[fs]
    assert first[modeling.ALL].roc_auc >= 0.85


def test_forest_importances_sum_to_one(spark, features):
    rows = modeling.feature_importance(spark, features).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert "total_permits" not in {r.feature for r in rows}


def test_scores_agree_with_predictions(spark, features):
    scored = modeling.score_districts(features).collect()
    assert len(scored) == features.count()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1 if r.probability > 0.5 else 0) for r in scored)


def test_forest_learns_the_label(features):
    rows = {r.feature_set: r for r in modeling.holdout_table(features, ["Random Forest"]).collect()}
    assert rows[modeling.ALL].roc_auc >= 0.85
    assert all(0.0 <= r[metric] <= 1.0 for r in rows.values() for metric in modeling.METRICS[2:])


def test_cross_validation_and_matrices_agree_with_the_metrics(features):
    table, sets = modeling.prepared(features)
    fits = modeling.holdout_fits(sets) | modeling.fold_fits(sets)
    scored = modeling.held_out_rows(modeling.with_splits(table), fits, ["Logistic Regression"])
    folds = {r.feature_set: r for r in modeling.fold_metrics(scored).collect()}
    assert folds[modeling.ALL].cv_roc_auc_mean >= 0.85 and all(0 <= r.cv_roc_auc_std < 0.5 for r in folds.values())
    cells = {(r.feature_set, r.actual, r.predicted): r.n_rows for r in modeling.matrices_of(scored).collect()}
    assert len(cells) == 8
    for r in modeling.holdout_metrics(scored).collect():
        right, wrong = (sum(cells[r.feature_set, a, p] for a, p in pairs) for pairs in (((0, 0), (1, 1)), ((0, 1), (1, 0))))
        assert abs(r.accuracy - right / (right + wrong)) < 1e-12


def test_ablation(features):
    rows = {r.left_out: r for r in modeling.feature_ablation(features).collect()}
    assert len(rows) == 19 and rows["none"].auc_loss == 0
    whole = {r.feature_set: r.roc_auc for r in modeling.holdout_table(features, ["Logistic Regression"]).collect()}
    assert abs(rows["none"].roc_auc - whole[modeling.NO_LEAKAGE]) < 1e-12
    constant = features.withColumn("avg_floors", F.lit(3.0))
    some = {r.left_out: r for r in modeling.feature_ablation(constant, {"floors": ["avg_floors"]}).collect()}
    assert set(some) == {"none", "floors"} and abs(some["floors"].auc_loss) <= 0.001
    with pytest.raises(ValueError, match="total_permits"):
        modeling.feature_ablation(features, {"permits": ["total_permits"]})


def test_forecast_doesnt_see_later_labels(features):
    def forecasts(table):
        return {(r.borough, r.community_board, r.forecast_year): r for r in modeling.next_year_forecast(table).collect()}

    latest = features.agg(F.max("permit_year")).first()[0]
    hidden = F.when(F.col("permit_year") == latest, 1 - F.col("high_development")).otherwise(F.col("high_development"))
    found, changed = forecasts(features), forecasts(features.withColumn("high_development", hidden))
    assert {year for _, _, year in found} == {latest, latest + 1}
    for key, row in found.items():
        assert 0 <= row.probability <= 1 and row.prediction == int(row.probability > 0.5)
        if key[2] == latest:
            assert changed[key].probability == row.probability
            assert row.actual is None or changed[key].actual == 1 - row.actual
    one_class = forecasts(features.withColumn("high_development", F.lit(0)))
    assert {(r.probability, r.prediction) for r in one_class.values()} == {(None, None)}
