"""Clustering and dimension reduction of district-years, and the exploration job as a whole."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from districtlens.operators import clustering
from districtlens.operators.profiling import transpose_table
from districtlens.sources.readers import write_stage

KEY = ["borough", "community_board", "permit_year"]
CLUSTER_FEATURES = [
    "total_permits", "pct_vacant", "avg_assessed_value", "avg_dist_to_subway_m", "pct_within_800m_subway",
    "avg_building_age", "avg_floors", "permits_3yr_avg", "borough_median_price",
]
LABEL = "high_development"


def standardize_features(features: DataFrame) -> DataFrame:
    """The nine clustering features of complete district-years as z-scores (population std)."""
    return clustering.standardize(features, KEY, CLUSTER_FEATURES)


def kmeans_districts(features: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Cluster of every district-year (null when a clustering feature is missing)."""
    std = standardize_features(features)
    fit = clustering.fit_kmeans(std, KEY, CLUSTER_FEATURES, k=k, n_init=n_init, seed=seed, order_by="total_permits")
    return features.select(*KEY).join(fit.assignments.select(*KEY, "cluster"), KEY, "left")


def kmeans_sweep(spark: SparkSession, features: DataFrame, ks=range(2, 9), n_init: int = 10, seed: int = 42) -> DataFrame:
    """Inertia and plain-distance silhouette of k-means partitions for each k."""
    std = standardize_features(features).cache()

    def one_k(k: int):
        fit = clustering.fit_kmeans(std, KEY, CLUSTER_FEATURES, k=k, n_init=n_init, seed=seed, order_by="total_permits")
        labelled = std.join(fit.assignments.select(*KEY, "cluster"), KEY)
        sil = clustering.silhouette(labelled, KEY, CLUSTER_FEATURES, "cluster").first()["silhouette"]
        return (k, fit.inertia, sil)

    # Each k is an independent sequence of small jobs; threads let them share the executors.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(one_k, list(ks)))
    std.unpersist()
    schema = StructType(
        [StructField("k", IntegerType()), StructField("inertia", DoubleType()), StructField("silhouette", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def borough_silhouette(features: DataFrame) -> DataFrame:
    """How well boroughs separate in standardised feature space (mean silhouette, boroughs as labels)."""
    return clustering.silhouette(standardize_features(features), KEY, CLUSTER_FEATURES, "borough")


def pca_districts(features: DataFrame) -> DataFrame:
    """Projection of standardised district-years on their two leading principal components."""
    return clustering.pca_project(standardize_features(features), KEY, CLUSTER_FEATURES, k=2).scores


def with_clusters(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Standardised rows' unscaled features and label, with their cluster."""
    kept = clustering.complete_rows(features, CLUSTER_FEATURES)
    return kept.join(clusters.where(F.col("cluster").isNotNull()), KEY)


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    return clustering.cluster_profiles(labelled, "cluster", CLUSTER_FEATURES + [LABEL])


def cluster_crosstab(labelled: DataFrame) -> DataFrame:
    return clustering.cluster_crosstab(labelled, "cluster", "borough")


def cluster_target_rate(labelled: DataFrame) -> DataFrame:
    return clustering.cluster_rate(labelled, "cluster", LABEL)


def district_clustering(
    spark: SparkSession, features: DataFrame, out_dir: str, k: int = 4, ks=range(2, 9), n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Standardise, sweep k, fit k clusters, project to two components and profile the clusters.

    Writes the sweep, profiles, cross-tab and cluster rates under `out_dir`;
    returns one row per district-year with its cluster and component scores.
    """
    features = features.cache()
    write_stage(kmeans_sweep(spark, features, ks=ks, n_init=n_init, seed=seed), os.path.join(out_dir, "kmeans_sweep"))
    clusters = kmeans_districts(features, k=k, n_init=n_init, seed=seed)
    write_stage(clusters, os.path.join(out_dir, "cluster_assignments"))
    clusters = spark.read.parquet(os.path.join(out_dir, "cluster_assignments"))
    labelled = with_clusters(features, clusters)
    write_stage(cluster_profiles(labelled), os.path.join(out_dir, "cluster_profiles"))
    means = labelled.groupBy("cluster").agg(*(F.bround(F.avg(c), 2).alias(c) for c in [*CLUSTER_FEATURES, LABEL]))
    write_stage(transpose_table(means, "cluster", "feature"), os.path.join(out_dir, "cluster_profile_table"))
    write_stage(cluster_crosstab(labelled), os.path.join(out_dir, "cluster_crosstab"))
    write_stage(cluster_target_rate(labelled), os.path.join(out_dir, "cluster_target_rate"))
    scores = pca_districts(features)
    return clusters.join(scores.select(*KEY, "pc1", "pc2"), KEY, "left")
