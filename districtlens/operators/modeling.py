"""Model matrix, stratified splits, class weights, evaluation and random forests.

Splits are seeded by a hash of each row's key, so they do not depend on how
the table is partitioned or ordered. Metrics are aggregations (conditional
counts; the ROC area as a rank sum over distinct scores), not driver loops.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType


def one_hot_categories(df: DataFrame, column: str, limit: int = 1000) -> list[str]:
    """Sorted distinct non-null values of a column; an error if there are more than `limit`, as each makes a column."""
    found = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(found) > limit:
        raise ValueError(f"{column} has more than {limit} values; normalise it before making a column of each")
    return sorted(row[0] for row in found)


def one_hot_columns(column: str, categories: Sequence[str], prefix: str | None = None) -> list:
    """One 0/1 column per category, none dropped; null gives all zeros."""
    prefix = prefix if prefix is not None else f"{column}_"
    return [F.when(F.col(column) == F.lit(v), 1).otherwise(0).cast(IntegerType()).alias(f"{prefix}{v}") for v in categories]


def one_hot_long(df: DataFrame, key: Sequence[str], column: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Long form (key, column_name, indicator) for every row and category."""
    prefix = prefix if prefix is not None else f"{column}_"
    cats = F.array(*[F.lit(v) for v in categories])
    return df.select(*key, F.col(column).alias("_val"), F.explode(cats).alias("_cat")).select(
        *key,
        F.concat(F.lit(prefix), F.col("_cat")).alias("column_name"),
        F.when(F.col("_val") == F.col("_cat"), 1).otherwise(0).cast(IntegerType()).alias("indicator"),
    )


def seeded_rank(df: DataFrame, key: Sequence[str], label: str, seed: int, buckets: int = 64) -> DataFrame:
    """Rank rows within their class (0-based) by a seeded hash of the key, ties by key.

    A window partitioned by a binary class would have two partitions, so the
    rank is built in two steps: rows are ranked inside (class, hash prefix)
    buckets, whose order follows the hash, and each bucket adds the row count
    of the buckets before it (a table of at most `buckets` rows per class).
    """
    shift = 64 - max(1, (buckets - 1).bit_length())
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", shift))
    local = Window.partitionBy(label, "_bucket").orderBy("_h", *key)
    ranked = hashed.withColumn("_local", F.row_number().over(local) - 1)
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = ranked.join(F.broadcast(offsets), [label, "_bucket"])
    return joined.withColumn("_rank", F.col("_offset") + F.col("_local")).drop("_h", "_bucket", "_local", "_offset")


def holdout_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor of each class's share, the remainder by largest fraction (ties by class)."""
    n = sum(class_counts.values())
    total = math.ceil(test_share * n - 1e-12)
    base = {c: math.floor(test_share * m + 1e-12) for c, m in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(test_share * class_counts[c] - base[c]), c))
    for c in order[: max(0, left)]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, key: Sequence[str], label: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add `is_test`: ceil(test_share x n) rows, shared between classes by largest remainder."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, test_share)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = seeded_rank(df, key, label, seed)
    return ranked.withColumn("is_test", F.when(F.col("_rank") < quota[F.col(label)], 1).otherwise(0).cast(IntegerType())).drop("_rank")


def stratified_folds(df: DataFrame, key: Sequence[str], label: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add `fold` 0..n_folds-1; within each class fold sizes differ by at most one."""
    ranked = seeded_rank(df, key, label, seed)
    return ranked.withColumn("fold", (F.col("_rank") % n_folds).cast(IntegerType())).drop("_rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x class count), one row per class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.agg(F.sum("n_rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "n_rows", (F.col("_n") / (F.col("_k") * F.col("n_rows"))).cast(DoubleType()).alias("weight")
    )


def with_class_weights(df: DataFrame, label: str, weight_col: str = "_weight") -> DataFrame:
    w = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def classification_metrics(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 (0 on a zero denominator), with the row count, for each group."""
    a, p = F.col(actual), F.col(predicted)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("eq"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a != 1) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p != 1)).alias("fn"),
    )

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    return counts.select(
        *by,
        ratio(F.col("eq"), F.col("n")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        F.col("n").cast(LongType()).alias("n_rows"),
    )


def prefix_sum_before(
    df: DataFrame, order_col: str, value_col: str, out: str, buckets: int = 64, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of `value_col` over all rows of a group with a smaller `order_col` (distinct values assumed).

    Rows are cut into ranges of `order_col` that hold about as many rows each,
    however close their values lie; a window inside each range gives the local
    running sum, and a small table of range totals gives each range's offset.
    No window spans the whole table.
    """
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = df.agg(F.percentile_approx(order_col, shares, 100 * buckets).alias("_bounds"))
    below = F.size(F.filter("_bounds", lambda bound: bound < F.col(order_col)))
    ranged = df.crossJoin(F.broadcast(bounds)).withColumn("_range", below.cast("long")).drop("_bounds")
    local = Window.partitionBy(*by, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
    totals = ranged.groupBy(*by, "_range").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    joined = with_local.join(F.broadcast(offsets), [*by, "_range"])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")


def roc_auc(df: DataFrame, actual: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area of each group (ties count one half): rank sum over distinct scores; null when a class is absent.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts; only that reduced table is ordered, range by range.
    """
    per_score = df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) != 1).alias("_neg")
    )
    cum = prefix_sum_before(per_score, score, "_neg", "_neg_below", by=by)
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    return agg.select(
        *by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast(LongType()).alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast(LongType()).alias("n_neg"),
    )


def confusion_matrix(spark: SparkSession, df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts for the four (actual, predicted) pairs of 0 and 1, zero-filled."""
    cells = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast(IntegerType()).alias("actual"), F.col(predicted).cast(IntegerType()).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return cells.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n_rows", F.lit(0)).cast(LongType()).alias("n_rows")
    )


# ---------------------------------------------------------------- random forest


def _assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep").transform(df)


def fit_forest(train: DataFrame, features: Sequence[str], label: str, seed: int = 42) -> RandomForestClassificationModel:
    """Class-weighted forest of 300 bootstrap trees: square-root feature share per split, Gini, at least 3 rows a leaf.

    Trees grow to MLlib's limit of 30 levels.
    """
    weighted = with_class_weights(_assembled(train, features), label)
    return RandomForestClassifier(
        featuresCol="_features", labelCol=label, weightCol="_weight", numTrees=300, maxDepth=30,
        minInstancesPerNode=3, featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, seed=seed,
    ).fit(weighted.withColumn(label, F.col(label).cast(DoubleType())))


def forest_scores(model: RandomForestClassificationModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """`df` without its features, with the `probability` of class 1."""
    scored = model.transform(_assembled(df, features))
    return scored.select(*[c for c in df.columns if c not in features], vector_to_array("probability")[1].alias("probability"))


def forest_importances(df: DataFrame, features: Sequence[str], label: str, seed: int = 42) -> list[tuple[str, float]]:
    """Impurity importances of the class-weighted forest fitted on all rows, normalised to sum to 1."""
    imp = fit_forest(df, features, label, seed).featureImportances.toArray()
    total = float(sum(imp))
    return [(f, (float(v) / total) if total > 0 else 0.0) for f, v in zip(features, imp)]
