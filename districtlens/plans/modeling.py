"""The modelling step: model matrix, hold-out and cross-validated comparison of three classifiers.

Rows are dealt out by a hash of their key over a set number of partitions, sorted
and cached before fitting; every fit then sees the same rows in the same order and
a seed gives the same model.
All logistic and boosted fits share their Spark jobs; forests run on threads as
concurrent jobs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from districtlens.operators import modeling as m
from districtlens.operators.cleaning import impute_median
from districtlens.operators.joint_fits import Fit, boosted_trees, held_out_scores, logistic_regressions, prepare
from districtlens.plans.features import clear_non_finite
from districtlens.session import cut_lineage
from districtlens.sources.readers import write_stage

KEY = ["borough", "community_board", "permit_year"]
LABEL = "high_development"
MODEL_PARTITIONS = 2
NUMERIC_FEATURES = [
    "total_permits", "new_buildings", "major_alterations", "avg_approval_lag", "permit_growth_yoy", "permits_3yr_avg",
    "avg_lot_area", "avg_bldg_area", "avg_floors", "avg_building_age", "pct_vacant", "avg_assessed_value",
    "avg_value_per_sqft", "avg_far_proxy", "avg_dist_to_subway_m", "pct_within_800m_subway", "num_lots",
    "borough_median_price", "borough_price_appreciation", "borough_num_sales",
]
LEAKY = ["total_permits", "new_buildings", "major_alterations", "permits_3yr_avg"]
MODELS = ["Logistic Regression", "Random Forest", "Gradient Boosting"]
ALL = "All Features"
NO_LEAKAGE = "No Leakage Features"
HOLDOUT = "hold-out"
METRICS = ["feature_set", "model", "accuracy", "precision", "recall", "f1", "roc_auc"]
JOINT = {
    "Logistic Regression": lambda task, seed: logistic_regressions(task),
    "Gradient Boosting": lambda task, seed: boosted_trees(task, seed=seed),
}


def model_features(features: DataFrame) -> DataFrame:
    """Key, label and the twenty numeric features plus permit_year as doubles; infinities cleared, nulls imputed."""
    cols = features.select(
        *KEY, F.col(LABEL).cast(IntegerType()).alias(LABEL),
        *[F.col(c).cast(DoubleType()).alias(c) for c in NUMERIC_FEATURES],
    )
    finite = clear_non_finite(cols)
    # The table has one row per district and year, so the medians are small aggregates.
    return impute_median(finite, NUMERIC_FEATURES, bounded=True)


def feature_sets(matrix: DataFrame, categories: list[str], exclude: list[str] = LEAKY) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add one-hot borough columns and name the two feature sets."""
    with_dummies = matrix.select("*", *m.one_hot_columns("borough", categories))
    dummies = [f"borough_{v}" for v in categories]
    all_features = ["permit_year_f", *NUMERIC_FEATURES, *dummies]
    out = with_dummies.withColumn("permit_year_f", F.col("permit_year").cast(DoubleType()))
    return out, {ALL: all_features, NO_LEAKAGE: [c for c in all_features if c not in exclude]}


def spread(table: DataFrame) -> DataFrame:
    """Rows dealt out by a hash of their key and sorted, so that a seeded fit always sees the same partitions."""
    return table.repartition(MODEL_PARTITIONS, *KEY).sortWithinPartitions(*KEY).cache()


def prepared(features: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Model matrix, spread over partitions and cached, with its feature sets."""
    matrix = model_features(features)
    categories = m.one_hot_categories(matrix, "borough")
    table, sets = feature_sets(matrix, categories)
    table = spread(table)
    table.count()
    return table, sets


def with_splits(table: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add the seeded hold-out mark `is_test` and the cross-validation `fold`, computed once for every fit."""
    split = m.stratified_folds(m.stratified_holdout(table, KEY, LABEL, seed=seed), KEY, LABEL, n_folds, seed)
    split = spread(split)
    split.count()
    return split


def holdout_fits(sets: dict[str, list[str]]) -> dict[tuple[str, str], Fit]:
    """A fit on the training rows of the hold-out split for each feature set."""
    return {(name, HOLDOUT): Fit(tuple(features), F.col("is_test") == 0) for name, features in sets.items()}


def fold_fits(sets: dict[str, list[str]], n_folds: int = 5) -> dict[tuple[str, str], Fit]:
    """A fit for each feature set and fold, on the rows of the other folds."""
    return {(name, f"fold {k}"): Fit(tuple(features), F.col("fold") != k) for name, features in sets.items() for k in range(n_folds)}


def held_out_rows(split: DataFrame, fits: dict[tuple[str, str], Fit], models: list[str], seed: int = 42) -> DataFrame:
    """Class-1 probability and prediction of every model for the rows that each fit did not learn from.

    `fits` are named by feature set and part of the data. Forests are fitted one by one on threads, while the
    other two models are fitted for all parts at once.
    """
    spark = split.sparkSession
    names = spark.createDataFrame([(k, *name) for k, name in enumerate(fits)], "fit int, feature_set string, part string")

    def forest(job: tuple[int, Fit]) -> DataFrame:
        k, fit = job
        model = m.fit_forest(split.where(fit.train), fit.features, LABEL, seed)
        scores = m.forest_scores(model, split.where(~fit.train).select(LABEL, *fit.features), fit.features)
        return scores.select(F.lit(k).alias("fit"), F.lit("Random Forest").alias("model"), LABEL, "probability")

    with ThreadPoolExecutor(max_workers=4) as pool:
        forests = pool.map(forest, enumerate(fits.values())) if "Random Forest" in models else []
        joint = [name for name in models if name in JOINT]
        task = prepare(split, KEY, LABEL, list(fits.values())) if joint else None
        parts = [
            held_out_scores(task, JOINT[name](task, seed)).select("fit", F.lit(name).alias("model"), LABEL, "probability")
            for name in joint
        ]
        parts += forests
    scored = reduce(DataFrame.unionAll, parts).join(F.broadcast(names), "fit").drop("fit")
    return cut_lineage(scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)))


def part_metrics(scored: DataFrame) -> DataFrame:
    """Metrics of every model, feature set and part of the data."""
    by = ["feature_set", "model", "part"]
    areas = m.roc_auc(scored, LABEL, "probability", by).select(*by, "roc_auc")
    return m.classification_metrics(scored, LABEL, "prediction", by).drop("n_rows").join(areas, by, "left")


def holdout_metrics(scored: DataFrame) -> DataFrame:
    return part_metrics(scored.where(F.col("part") == HOLDOUT)).select(*METRICS)


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Mean and population standard deviation of the ROC areas over the folds."""
    return part_metrics(scored.where(F.col("part") != HOLDOUT)).groupBy("feature_set", "model").agg(
        F.avg("roc_auc").alias("cv_roc_auc_mean"), F.stddev_pop("roc_auc").alias("cv_roc_auc_std")
    )


def holdout_table(features: DataFrame, models: list[str], seed: int = 42) -> DataFrame:
    """Hold-out metrics of the given models on both feature sets."""
    table, sets = prepared(features)
    return holdout_metrics(held_out_rows(with_splits(table, seed=seed), holdout_fits(sets), models, seed))


def matrices_of(scored: DataFrame) -> DataFrame:
    """Confusion matrix of every model and feature set on the hold-out rows, four rows each."""
    by = ["feature_set", "model"]
    rows = scored.where(F.col("part") == HOLDOUT)
    cells = rows.select(*by).distinct().select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("actual")
    ).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("predicted"))
    counts = rows.groupBy(*by, F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted")).agg(F.count("*").alias("n_rows"))
    return cells.join(counts, [*by, "actual", "predicted"], "left").fillna(0, ["n_rows"])


def confusion_matrices(features: DataFrame, seed: int = 42) -> DataFrame:
    """Hold-out counts by actual and predicted class for every model on both feature sets."""
    table, sets = prepared(features)
    return matrices_of(held_out_rows(with_splits(table, seed=seed), holdout_fits(sets), MODELS, seed))


def cross_validate(features: DataFrame, models: list[str] = MODELS, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Per model and feature set: mean and population std of the fold ROC areas, refitting per fold."""
    table, sets = prepared(features)
    return fold_metrics(held_out_rows(with_splits(table, n_folds, seed), fold_fits(sets, n_folds), models, seed))


def feature_importance(
    spark: SparkSession,
    features: DataFrame,
    seed: int = 42,
    ready: tuple[DataFrame, dict[str, list[str]]] | None = None,
) -> DataFrame:
    """No Leakage features ranked by the class-weighted forest's impurity importance (rank 1 largest, ties by name)."""
    table, sets = ready or prepared(features)
    pairs = m.forest_importances(table, sets[NO_LEAKAGE], LABEL, seed=seed)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int").withColumn(
        "feature", F.regexp_replace("feature", "^permit_year_f$", "permit_year")
    )


def score_districts(features: DataFrame, feature_set: str = NO_LEAKAGE, seed: int = 42) -> DataFrame:
    """Every district-year scored by a forest fitted on all rows: class-1 probability and predicted class."""
    table, sets = prepared(features)
    names = sets[feature_set]
    scored = m.forest_scores(m.fit_forest(table, names, LABEL, seed), table.select(*KEY, LABEL, *names), names)
    return scored.select(
        *KEY, LABEL, "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast(IntegerType()).alias("prediction")
    )


def feature_groups(names: list[str]) -> dict[str, list[str]]:
    """Each feature as a group of its own, and all borough indicators as one."""
    groups: dict[str, list[str]] = {}
    for name in names:
        indicator = name.startswith("borough_") and name not in NUMERIC_FEATURES
        groups.setdefault("borough" if indicator else name.removesuffix("_f"), []).append(name)
    return groups


def feature_ablation(features: DataFrame, groups: dict[str, list[str]] | None = None, seed: int = 42) -> DataFrame:
    """ROC area of the logistic regression on the hold-out rows without each group of features, and the loss.

    All models are fitted together. `groups` names lists of No Leakage features; the row `none` leaves nothing out.
    """
    table, sets = prepared(features)
    names = sets[NO_LEAKAGE]
    left_out = {"none": []} | (feature_groups(names) if groups is None else groups)
    unknown = sorted({name for group in left_out.values() for name in group} - set(names))
    if unknown:
        raise ValueError(f"not among the features: {unknown}")
    fits = {(name, HOLDOUT): Fit(tuple(f for f in names if f not in group), F.col("is_test") == 0) for name, group in left_out.items()}
    scored = held_out_rows(with_splits(table, seed=seed), fits, ["Logistic Regression"], seed)
    areas = m.roc_auc(scored, LABEL, "probability", ["feature_set"]).select(F.col("feature_set").alias("left_out"), "roc_auc")
    whole = areas.where("left_out = 'none'").select(F.col("roc_auc").alias("whole"))
    return areas.crossJoin(F.broadcast(whole)).select("left_out", "roc_auc", (F.col("whole") - F.col("roc_auc")).alias("auc_loss"))


def lagged_examples(table: DataFrame) -> DataFrame:
    """Every district-year with the label of the year after it: `forecast_year` and `actual`, null if not known."""
    district = ["borough", "community_board"]
    labels = table.select(*district, F.col("permit_year").alias("forecast_year"), F.col(LABEL).alias("actual"))
    rows = table.drop(LABEL).withColumn("forecast_year", F.col("permit_year") + 1)
    return rows.join(labels, [*district, "forecast_year"], "left")


def next_year_forecast(features: DataFrame, seed: int = 42) -> DataFrame:
    """Chance of each district to be in the top quartile in the latest known year and in the next one.

    Each year's forest learns only from examples whose label lies before it. Without both classes among them the
    forecast is null.
    """
    table, sets = prepared(features)
    names = sets[ALL]
    examples = spread(lagged_examples(table))
    latest = examples.agg(F.max("permit_year")).first()[0] or 0
    parts = []
    for year in (latest, latest + 1):
        train = examples.where((F.col("forecast_year") < year) & F.col("actual").isNotNull())
        rows = examples.where(F.col("forecast_year") == year)
        if train.select("actual").distinct().count() == 2:
            scored = m.forest_scores(m.fit_forest(train, names, "actual", seed), rows, names)
        else:
            scored = rows.withColumn("probability", F.lit(None).cast(DoubleType()))
        parts.append(scored.select("borough", "community_board", "forecast_year", "probability", "actual"))
    return parts[0].unionAll(parts[1]).select(
        "borough",
        F.col("community_board").cast("string").alias("community_board"),
        "forecast_year",
        "probability",
        F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast(IntegerType())).alias("prediction"),
        "actual",
    )


def best_first(comparison: DataFrame) -> DataFrame:
    return comparison.orderBy(F.asc("feature_set"), F.desc("roc_auc"))


def model_comparison(spark: SparkSession, features: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Every model on both feature sets: hold-out metrics joined to cross-validated scores, best first.

    Writes the comparison, the feature importances and the hold-out confusion
    matrices under `out_dir`.
    """
    table, sets = prepared(features)
    scored = held_out_rows(with_splits(table, seed=seed), holdout_fits(sets) | fold_fits(sets), MODELS, seed)
    comparison = holdout_metrics(scored).join(fold_metrics(scored), ["feature_set", "model"], "left")
    write_stage(comparison, os.path.join(out_dir, "model_comparison"))
    write_stage(feature_importance(spark, features, seed, (table, sets)), os.path.join(out_dir, "feature_importance"))
    write_stage(matrices_of(scored), os.path.join(out_dir, "confusion_matrices"))
    return best_first(spark.read.parquet(os.path.join(out_dir, "model_comparison")))
