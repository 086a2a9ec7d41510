"""Standardisation, k-means, silhouette and PCA for district-year feature rows.

Fitting uses MLlib (`KMeans`, `PCA`), which distributes every pass over the
rows and keeps only k x d centres or a d x d covariance on the driver. After
MLlib's k-means, a few Lloyd passes written as DataFrame aggregations make the
partition exact: every row sits in its nearest centre (ties to the lower
number) and every centre is the mean of its rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

# The silhouette kernel runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK = 256


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def standardize(df: DataFrame, key: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Z-scores with the population standard deviation over rows complete in every feature.

    A constant feature becomes 0. Means and deviations come from one
    aggregate row, applied through a broadcast.
    """
    rows = complete_rows(df, features).select(*key, *[F.col(c).cast(DoubleType()).alias(c) for c in features])
    stats = rows.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features]
    )
    joined = rows.crossJoin(F.broadcast(stats))
    return joined.select(
        *key,
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(c)
            for c in features
        ],
    )


def _sq_dist(features: Sequence[str], center: Sequence[float]) -> Column:
    total = None
    for c, v in zip(features, center):
        d = F.col(c) - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def assign_nearest(df: DataFrame, features: Sequence[str], centers: list[list[float]], out: str = "cluster") -> DataFrame:
    """Add the index of the nearest centre (squared Euclidean), ties to the lower index, and that distance."""
    with_d = df.withColumn("_d", F.array(*[_sq_dist(features, c) for c in centers]))
    with_best = with_d.withColumn("_sqdist", F.array_min("_d"))
    # array_position finds the first match, so ties go to the lower index.
    return with_best.withColumn(out, (F.array_position("_d", F.col("_sqdist")) - 1).cast(IntegerType())).drop("_d")


def _same_centers(a: list[list[float]], b: list[list[float]], tol: float = 1e-12) -> bool:
    if len(a) != len(b):
        return False
    return all(abs(x - y) <= tol * (1.0 + abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


@dataclass
class KMeansResult:
    centers: list[list[float]]
    inertia: float
    assignments: DataFrame  # key columns, cluster, _sqdist


def fit_kmeans(
    std: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    order_by: str | None = None,
    parallelism: int = 8,
) -> KMeansResult:
    """Best of `n_init` seeded MLlib k-means runs, refined to an exact Lloyd fixed point.

    Clusters are numbered by their centre's `order_by` coordinate ascending
    (first feature by default).
    """
    features = list(features)
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(std).select(*key, *features, "_features")
    vec = vec.cache()

    def one_start(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-4, featuresCol="_features", initMode="k-means||").fit(vec)
        return model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

    # Seeded starts are independent Spark jobs; running them on threads keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=min(n_init, parallelism)) as pool:
        starts = list(pool.map(one_start, range(n_init)))
    centers = min(starts, key=lambda r: (r[0], r[1]))[2]
    base = vec.drop("_features")
    seen = set()
    while str(centers) not in seen:  # rounding could make two partitions of equal cost alternate
        seen.add(str(centers))
        assigned = assign_nearest(base, features, centers)
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in features]).collect()
        new_centers = [list(centers[j]) for j in range(len(centers))]
        for r in means:
            new_centers[r["cluster"]] = [float(r[c]) for c in features]
        # Drop centres that lost every row so numbering stays dense.
        used = {r["cluster"] for r in means}
        new_centers = [c for j, c in enumerate(new_centers) if j in used]
        if _same_centers(new_centers, centers):
            break
        centers = new_centers
    pos = features.index(order_by) if order_by else 0
    order = sorted(range(len(centers)), key=lambda j: (centers[j][pos], j))
    centers = [centers[j] for j in order]
    assigned = assign_nearest(base, features, centers).select(*key, "cluster", "_sqdist")
    inertia = assigned.agg(F.sum("_sqdist")).first()[0] or 0.0
    vec.unpersist()
    return KMeansResult(centers=centers, inertia=float(inertia), assignments=assigned)


def silhouette(
    points: DataFrame, key: Sequence[str], features: Sequence[str], label: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Mean silhouette with plain Euclidean distance; one row (silhouette, n_rows, n_labels).

    Exact silhouette needs every pairwise distance, but no pair rows are
    emitted: points are packed into blocks of about `block` members, each
    point meets each block once, and a vectorised kernel over Arrow batches
    sums the distances per label inside that row. Rows grow as n x n / block.
    """
    key, features = list(key), list(features)
    labels = points.select(label).where(F.col(label).isNotNull()).distinct()
    indexed_labels = labels.withColumn("_li", (F.dense_rank().over(_whole_window(label)) - 1).cast(IntegerType()))
    pts = points.where(F.col(label).isNotNull()).join(F.broadcast(indexed_labels), label).select(
        *key, "_li", F.array(*[F.col(c).cast(DoubleType()) for c in features]).alias("_v")
    )
    n_labels_df = indexed_labels.agg(F.count(F.lit(1)).alias("_L"))
    sizes = pts.groupBy("_li").agg(F.count(F.lit(1)).alias("_size"))
    n_points = pts.count()
    n_blocks = max(1, -(-n_points // block))
    members = (
        pts.withColumn("_blk", F.pmod(F.xxhash64(*key), F.lit(n_blocks)))
        .groupBy("_blk")
        .agg(F.collect_list(F.struct("_li", "_v")).alias("_m"))
        .select(
            "_blk",
            F.transform("_m", lambda m: m["_li"]).alias("_ml"),
            F.flatten(F.transform("_m", lambda m: m["_v"])).alias("_mv"),
        )
    )
    n_lab = n_labels_df.first()["_L"]
    key_fields = [points.schema[k] for k in key]
    schema = StructType(key_fields + [StructField("_li", IntegerType()), StructField("_sums", ArrayType(DoubleType()))])
    # Each point meets each block once; the kernel sums its distances to the block per label.
    partial = pts.crossJoin(members).mapInPandas(_block_distance_kernel(key, len(features), n_lab), schema)
    per_label = partial.select(*key, "_li", F.posexplode("_sums").alias("_lj", "_s")).groupBy(*key, "_li", "_lj").agg(
        F.sum("_s").alias("_sum")
    )
    with_sizes = per_label.join(F.broadcast(sizes.withColumnRenamed("_li", "_lj")), "_lj").join(
        F.broadcast(sizes.select(F.col("_li"), F.col("_size").alias("_own"))), "_li"
    )
    per_point = with_sizes.groupBy(*key, "_li").agg(
        F.max(F.when(F.col("_lj") == F.col("_li"), F.col("_sum"))).alias("_own_sum"),
        F.first("_own").alias("_own"),
        F.min(F.when(F.col("_lj") != F.col("_li"), F.col("_sum") / F.col("_size"))).alias("_b"),
    )
    a = F.col("_own_sum") / (F.col("_own") - 1)
    s = (
        F.when(F.col("_own") <= 1, F.lit(0.0))
        .when(F.greatest(a, F.col("_b")) == 0, F.lit(0.0))
        .otherwise((F.col("_b") - a) / F.greatest(a, F.col("_b")))
    )
    scored = per_point.select(s.alias("_s"))
    return scored.agg(F.avg("_s").alias("silhouette"), F.count(F.lit(1)).cast(LongType()).alias("n_rows")).crossJoin(
        n_labels_df
    ).select(
        F.when(F.col("_L") >= 2, F.col("silhouette")).alias("silhouette"),
        "n_rows",
        F.col("_L").cast(LongType()).alias("n_labels"),
    )


def _block_distance_kernel(key: list[str], dim: int, n_labels: int):
    """Per Arrow batch of (point, block) rows: the point's summed Euclidean distance to the block's members per label.

    Rows of the same block share one member matrix, so each block is one
    vectorised distance computation for all of its points in the batch.
    """

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            pieces = []
            for _, grp in pdf.groupby("_blk", sort=False):
                members = np.asarray(grp["_mv"].iloc[0], dtype="float64").reshape(-1, dim)
                labels = np.asarray(grp["_ml"].iloc[0], dtype="int64")
                pts = np.stack([np.asarray(v, dtype="float64") for v in grp["_v"]])
                diff = pts[:, None, :] - members[None, :, :]
                dist = np.sqrt((diff * diff).sum(axis=2))
                onehot = np.zeros((len(labels), n_labels))
                onehot[np.arange(len(labels)), labels] = 1.0
                out = grp[key + ["_li"]].copy()
                out["_sums"] = list(dist @ onehot)
                pieces.append(out)
            yield pd.concat(pieces, ignore_index=True)

    return run


def _whole_window(*order):
    """An ordering over a handful of distinct label values."""
    return Window.orderBy(*order)


@dataclass
class PCAResult:
    loadings: list[list[float]]  # one list of d loadings per component
    explained: list[float]
    scores: DataFrame


def pca_project(std: DataFrame, key: Sequence[str], features: Sequence[str], k: int = 2) -> PCAResult:
    """Leading principal components of already centred rows, each signed so its largest loading is positive."""
    features = list(features)
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(std)
    model = PCA(k=k, inputCol="_features", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()  # d x k
    loadings = []
    for j in range(pc.shape[1]):
        col = [float(x) for x in pc[:, j]]
        big = max(range(len(col)), key=lambda i: (abs(col[i]), -i))
        if col[big] < 0:
            col = [-x for x in col]
        loadings.append(col)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    projections = []
    for j, load in enumerate(loadings):
        expr = None
        for c, w in zip(features, load):
            term = F.col(c) * F.lit(w)
            expr = term if expr is None else expr + term
        projections.append(expr.alias(f"pc{j + 1}"))
    scores = std.select(
        *key, *projections, *[F.lit(explained[j]).alias(f"explained_ratio_{j + 1}") for j in range(len(explained))]
    )
    return PCAResult(loadings=loadings, explained=explained, scores=scores)


def cluster_profiles(df: DataFrame, cluster: str, columns: Sequence[str], places: int = 2) -> DataFrame:
    """Mean of each column per cluster, rounded half to even, as (feature, cluster, value) rows."""
    means = df.where(F.col(cluster).isNotNull()).groupBy(cluster).agg(*[F.avg(c).alias(c) for c in columns])
    long = means.select(
        F.col(cluster).cast(IntegerType()).alias("cluster"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(DoubleType()).alias("v")) for c in columns])).alias("_p"),
    )
    return long.select("_p.feature", "cluster", F.bround("_p.v", places).alias("value"))


def cluster_crosstab(df: DataFrame, cluster: str, group: str) -> DataFrame:
    """Rows per (cluster, group) for every cluster and group present, zero-filled."""
    rows = df.where(F.col(cluster).isNotNull() & F.col(group).isNotNull())
    counts = rows.groupBy(cluster, group).agg(F.count(F.lit(1)).alias("n_rows"))
    clusters = rows.select(cluster).distinct()
    groups = rows.select(group).distinct()
    # Both sides are the distinct cluster ids and group values: a handful of rows each.
    grid = clusters.crossJoin(F.broadcast(groups))
    return grid.join(counts, [cluster, group], "left").select(
        F.col(cluster).cast(IntegerType()).alias("cluster"), F.col(group).alias(group), F.coalesce("n_rows", F.lit(0)).cast(LongType()).alias("n_rows")
    )


def cluster_rate(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Percent of rows labelled 1 per cluster, with the row count."""
    return df.where(F.col(cluster).isNotNull()).groupBy(cluster).agg(
        (F.avg(label) * 100).alias("pct_high"), F.count(F.lit(1)).alias("n_rows")
    ).select(F.col(cluster).cast(IntegerType()).alias("cluster"), "pct_high", "n_rows")
