"""Exploration reports: each chart of the exploration step as the table it draws.

Inputs are the clean tables and the feature table; every report is a small
aggregate, so the heavy lifting is one scan with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from districtlens.config import TRANSIT_BANDS
from districtlens.operators.profiling import extreme_correlations, pairwise_correlations
from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, exact_percentile, percentile_table
from districtlens.session import stored

CORRELATION_FEATURES = [
    "total_permits", "new_buildings", "major_alterations", "permit_growth_yoy", "permits_3yr_avg", "avg_lot_area",
    "avg_bldg_area", "avg_floors", "avg_building_age", "pct_vacant", "avg_assessed_value", "avg_value_per_sqft",
    "avg_dist_to_subway_m", "pct_within_800m_subway", "borough_median_price", "borough_price_appreciation",
    "high_development",
]
COMPARISON_MEASURES = ["total_permits", "pct_vacant", "avg_assessed_value", "pct_within_800m_subway"]
KEY = ["borough", "community_board", "permit_year"]


def class_balance(features: DataFrame, label: str = "high_development") -> DataFrame:
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def target_rate_by(features: DataFrame, group: str, label: str = "high_development") -> DataFrame:
    return features.where(F.col(group).isNotNull()).groupBy(group).agg(
        (F.avg(label) * 100).alias("pct_high"), F.count(F.lit(1)).alias("n_rows")
    )


def permits_by_borough_year(clean_permits: DataFrame) -> DataFrame:
    rows = clean_permits.where(F.col("borough").isNotNull() & F.col("permit_year").isNotNull())
    return rows.groupBy("borough", "permit_year").agg(F.count(F.lit(1)).alias("permits"))


def permits_by_type_year(clean_permits: DataFrame) -> DataFrame:
    rows = clean_permits.where(F.col("permit_year").isNotNull() & F.col("permit_type").isNotNull())
    return rows.groupBy("permit_year", "permit_type").agg(F.count(F.lit(1)).alias("permits"))


def borough_comparison(features: DataFrame, measures: list[str] = COMPARISON_MEASURES) -> DataFrame:
    """Mean of each measure per borough, ranked (1 + boroughs with a strictly larger mean)."""
    means = features.groupBy("borough").agg(*[F.avg(m).alias(m) for m in measures])
    long = means.select(
        "borough",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(DoubleType()).alias("mean_value")) for m in measures])).alias("_p"),
    ).select("borough", "_p.measure", "_p.mean_value")
    w = Window.partitionBy("measure").orderBy(F.col("mean_value").desc_nulls_last())
    return long.select(
        "borough", "measure", "mean_value",
        F.when(F.col("mean_value").isNotNull(), F.rank().over(w)).cast(IntegerType()).alias("rank"),
    )


def land_use_top(clean_lots: DataFrame, k: int = 10) -> DataFrame:
    counts = clean_lots.groupBy("landuse_desc").agg(F.count(F.lit(1)).alias("n_lots"))
    top = counts.orderBy(F.desc("n_lots"), F.asc("landuse_desc")).limit(k)
    w = Window.orderBy(F.desc("n_lots"), F.asc("landuse_desc"))
    return top.withColumn("rank", F.row_number().over(w))


def vacancy_by_borough(clean_lots: DataFrame) -> DataFrame:
    return clean_lots.where(F.col("borough").isNotNull()).groupBy("borough").agg(
        F.sum("is_vacant").cast("long").alias("vacant_count"),
        F.avg("is_vacant").alias("vacant_share"),
        F.count(F.lit(1)).alias("n_lots"),
    )


def distance_band(dist: F.Column) -> F.Column:
    """Band 1 to 4 of a distance in metres; 0, negative and null get none."""
    expr = None
    lower = 0.0
    for band, upper, _ in TRANSIT_BANDS:
        cond = (dist > lower) & (dist <= upper) if upper != float("inf") else dist > lower
        expr = F.when(cond, band) if expr is None else expr.when(cond, band)
        lower = upper
    return expr


def permits_by_transit_band(spark: SparkSession, features: DataFrame) -> DataFrame:
    bands = spark.createDataFrame([(b, label) for b, _, label in TRANSIT_BANDS], "band int, band_label string")
    stats = features.select(distance_band(F.col("avg_dist_to_subway_m")).alias("band"), "total_permits").where(
        F.col("band").isNotNull()
    ).groupBy("band").agg(F.avg("total_permits").alias("mean_permits"), F.count(F.lit(1)).alias("n_rows"))
    return bands.join(F.broadcast(stats), "band", "left").select(
        "band", "band_label", "mean_permits", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def target_rate_by_transit_zone(features: DataFrame, share: float = 0.5) -> DataFrame:
    zone = F.when(F.col("pct_within_800m_subway") > share, 1).otherwise(0).cast(IntegerType())
    return features.select(zone.alias("tod_zone"), "high_development").groupBy("tod_zone").agg(
        F.avg("high_development").alias("high_rate"), F.count(F.lit(1)).alias("n_rows")
    )


def price_trend(clean_sales: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Exact median of individual sale prices per borough and year, with the sale count."""
    keys = ["borough", "sale_year"]
    rows = clean_sales.where(F.col("borough").isNotNull() & F.col("sale_year").isNotNull())
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sales"))
    med = exact_percentile(rows, "sale_price", 0.5, by=keys, alias="median_sale_price", max_group_rows=max_group_rows)
    return counts.join(med, keys, "left").select(*keys, "median_sale_price", "n_sales")


def approx_price_trend(clean_sales: DataFrame, relative_rank_error: float = 0.01) -> DataFrame:
    keys = ["borough", "sale_year"]
    rows = clean_sales.where(F.col("borough").isNotNull() & F.col("sale_year").isNotNull())
    accuracy = int(max(10000, 10 / relative_rank_error))
    return rows.groupBy(*keys).agg(
        F.percentile_approx(F.col("sale_price"), F.lit(0.5), accuracy).cast(DoubleType()).alias("median_sale_price"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def approx_sales_medians(clean_sales: DataFrame, relative_rank_error: float = 0.01) -> DataFrame:
    keys = ["borough", "neighborhood", "sale_year"]
    rows = clean_sales.where(F.col("borough").isNotNull() & F.col("neighborhood").isNotNull() & F.col("sale_year").isNotNull())
    accuracy = int(max(10000, 10 / relative_rank_error))
    return rows.groupBy(*keys).agg(
        F.percentile_approx(F.col("sale_price"), F.lit(0.5), accuracy).cast(DoubleType()).alias("median_sale_price"),
        F.percentile_approx(F.col("price_per_sqft"), F.lit(0.5), accuracy).cast(DoubleType()).alias("median_price_per_sqft"),
        F.count("sale_price").alias("num_sales"),
    )


def price_histogram(
    spark: SparkSession,
    clean_sales: DataFrame,
    bins: int = 40,
    trim_quantile: float = 0.95,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Equal-width histogram of price per square foot per borough over its own range, after trimming.

    Keeps prices per square foot from 1 to the exact global `trim_quantile`.
    The last bin includes the maximum; a constant borough spans +-0.5. All bins
    are returned, empty ones as 0. The cleaned prices are written once, as the
    quantile, the ranges and the counts each read them.
    """
    prices = stored(clean_sales.select("borough", "price_per_sqft"), "sale-prices")
    cap = exact_percentile(prices, "price_per_sqft", trim_quantile, alias="_cap", max_group_rows=max_group_rows).first()["_cap"]
    kept = prices.where(
        F.col("borough").isNotNull() & (F.col("price_per_sqft") >= 1) & (F.col("price_per_sqft") <= F.lit(cap).cast("double"))
    ).select("borough", F.col("price_per_sqft").alias("v"))
    ranges = kept.groupBy("borough").agg(F.min("v").alias("_mn"), F.max("v").alias("_mx")).select(
        "borough",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    )
    binned = kept.join(F.broadcast(ranges), "borough").select(
        "borough",
        F.least(F.lit(bins), (F.floor(F.lit(bins) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1)).cast(IntegerType()).alias("bin"),
    )
    counts = binned.groupBy("borough", "bin").agg(F.count(F.lit(1)).alias("n_sales"))
    spine = ranges.select("borough", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return spine.join(counts, ["borough", "bin"], "left").select(
        "borough",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
    )


def distance_vs_permits(features: DataFrame) -> DataFrame:
    return features.where(F.col("avg_dist_to_subway_m").isNotNull() & F.col("total_permits").isNotNull()).select(
        *KEY, "avg_dist_to_subway_m", "total_permits"
    )


def appreciation_vs_permits(features: DataFrame) -> DataFrame:
    return features.where(F.col("borough_price_appreciation").isNotNull() & F.col("total_permits").isNotNull()).select(
        *KEY, "high_development", "borough_price_appreciation", "total_permits"
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    return pairwise_correlations(features, CORRELATION_FEATURES)


def target_correlations(correlations: DataFrame, target: str = "high_development", k: int = 5) -> DataFrame:
    with_target = correlations.where((F.col("feature_a") == target) | (F.col("feature_b") == target)).select(
        F.when(F.col("feature_a") == target, F.col("feature_b")).otherwise(F.col("feature_a")).alias("feature"), "corr"
    )
    return extreme_correlations(with_target, k)


def approx_lot_caps(lots_before_caps: DataFrame, columns: list[str], q: float = 0.99, relative_rank_error: float = 1e-3) -> DataFrame:
    """Approximate p99 caps (rank within `relative_rank_error * n`), rows above them and nulls."""
    accuracy = int(max(10000, 10 / relative_rank_error))
    agg = lots_before_caps.agg(
        *[F.percentile_approx(F.col(c), F.lit(q), accuracy).alias(f"_t{i}") for i, c in enumerate(columns)],
    )
    joined = lots_before_caps.crossJoin(F.broadcast(agg))
    counts = joined.agg(
        *[F.first(f"_t{i}").alias(f"_t{i}") for i in range(len(columns))],
        *[F.count_if(F.col(c) > F.col(f"_t{i}")).alias(f"_a{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_t{i}").cast(DoubleType()).alias("threshold"),
            F.col(f"_a{i}").alias("rows_capped"),
            F.col(f"_n{i}").alias("rows_null"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def lot_cap_thresholds(lots_before_caps: DataFrame, columns: list[str], q: float = 0.99, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Exact p99 cap of each column over kept lots, rows strictly above it, and nulls."""
    t = percentile_table(lots_before_caps, columns, q, max_group_rows=max_group_rows).select(
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(columns)]
    )
    joined = lots_before_caps.crossJoin(F.broadcast(t))
    counts = joined.agg(
        *[F.count_if(F.col(c) > F.col(f"_t{i}")).alias(f"_a{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    ).crossJoin(t)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_t{i}").cast(DoubleType()).alias("threshold"),
            F.col(f"_a{i}").alias("rows_capped"),
            F.col(f"_n{i}").alias("rows_null"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")



def permit_lag_by_district(clean_permits: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Median and 90th-percentile approval lag per district and year, to show where permits stall.

    Filings without an issuance date count as permits but have no lag.
    """
    keys = ["borough", "community_board", "permit_year"]
    rows = clean_permits.select(*keys, "approval_lag_days").dropna(subset=keys)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_permits"), F.count("approval_lag_days").alias("n_lags"))
    for q, name in ((0.5, "median_lag_days"), (0.9, "p90_lag_days")):
        lags = exact_percentile(rows, "approval_lag_days", q, by=keys, alias=name, max_group_rows=max_group_rows)
        counts = counts.join(lags, keys, "left")
    return counts


def sales_volume_by_class(clean_sales: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Sales and median price per borough, building class category and year, to separate condo and house markets."""
    keys = ["borough", "building_class_category", "sale_year"]
    rows = clean_sales.select(*keys, "sale_price")
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_sales"))
    medians = exact_percentile(
        rows, "sale_price", 0.5, by=keys, alias="median_sale_price", max_group_rows=max_group_rows
    )
    return counts.join(medians, keys, "left")


def vacant_land_supply(lots_near_transit: DataFrame) -> DataFrame:
    """Vacant land of each district, and how many of its vacant lots are near a station.

    Takes lots with their `within_800m_subway` flag; districts without vacant lots stay.
    """
    vacant = F.col("is_vacant") == 1
    lots = lots_near_transit.where("borough IS NOT NULL AND cd IS NOT NULL")
    return lots.groupBy("borough", F.col("cd").alias("community_board")).agg(
        F.count("*").alias("n_lots"),
        F.count_if(vacant).alias("vacant_lots"),
        (F.count_if(vacant) / F.count("*")).alias("vacant_share"),
        F.sum(F.when(vacant, F.col("lotarea")).otherwise(0.0)).alias("vacant_area_sqft"),
        F.count_if(vacant & (F.col("within_800m_subway") == 1)).alias("vacant_near_transit"),
    )
