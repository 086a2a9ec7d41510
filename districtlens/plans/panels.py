"""District-year and neighborhood-year panels built from the clean tables.

Every panel aggregates first (partial aggregation map-side, then one shuffle
on the group key) and only then applies windows or joins, so the windows and
joins work on tables bounded by districts x years, not by raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from districtlens.functions.parsing import strip_blanks
from districtlens.operators.panel import label_top_quantile, latest_non_null, pct_change, rolling_mean
from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, exact_percentile

DISTRICT_YEAR = ["borough", "community_board", "permit_year"]
DISTRICT = ["borough", "community_board"]


def permit_counts(clean: DataFrame) -> DataFrame:
    """Per borough, board and year: permit, new-building and alteration counts and mean lag."""
    rows = clean.where(F.col("borough").isNotNull() & F.col("community_board").isNotNull() & F.col("permit_year").isNotNull())
    return rows.groupBy(*DISTRICT_YEAR).agg(
        F.count("permit_type").alias("total_permits"),
        F.sum("is_new_building").cast("long").alias("new_buildings"),
        F.count_if(F.col("is_new_building") == 0).alias("major_alterations"),
        F.avg("approval_lag_days").alias("avg_approval_lag"),
    )


def permit_panel(clean: DataFrame) -> DataFrame:
    """District-year counts with growth over the previous row and a three-row rolling mean."""
    counts = permit_counts(clean)
    return counts.select(
        *DISTRICT_YEAR,
        "total_permits",
        "new_buildings",
        "major_alterations",
        "avg_approval_lag",
        pct_change("total_permits", DISTRICT, "permit_year").alias("permit_growth_yoy"),
        rolling_mean("total_permits", DISTRICT, "permit_year").alias("permits_3yr_avg"),
    )


def top_quartile_districts(panel: DataFrame, q: float = 0.75) -> DataFrame:
    """Which district-years were in the top quartile of permit activity of their year."""
    # The panel has one row per district and year, so each year's group is small by construction.
    labelled = label_top_quantile(
        panel.select(*DISTRICT_YEAR, "total_permits"), "total_permits", "permit_year", q=q, bounded=True
    )
    return labelled.select(*DISTRICT_YEAR, "total_permits", "high_development")


def panel_comparison(default: DataFrame, changed: DataFrame, name: str) -> DataFrame:
    """Permits and top-quartile labels of two panels side by side, for every district-year in either.

    A panel without the district-year has 0 permits and no label. `name` says what was done to the second one.
    """
    sides = [
        top_quartile_districts(panel).select(
            *DISTRICT_YEAR, F.col("total_permits").alias(f"permits_{side}"), F.col("high_development").alias(f"high_{side}")
        )
        for side, panel in (("default", default), (name, changed))
    ]
    counts = [F.coalesce(f"permits_{side}", F.lit(0)).cast("long").alias(f"permits_{side}") for side in ("default", name)]
    return sides[0].join(sides[1], DISTRICT_YEAR, "full").select(*DISTRICT_YEAR, *counts, "high_default", f"high_{name}")


def sales_panel(clean_sales: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Per borough, neighborhood (exact text) and year: exact medians, sale count, change over previous row.

    Both medians come from one exact-quantile pass over an unpivoted
    (group, measure, value) table, so a neighborhood holding a third of all
    sales is narrowed by sketches rather than sorted in one task.
    """
    keys = ["borough", "neighborhood", "sale_year"]
    rows = clean_sales.where(F.col("borough").isNotNull() & F.col("neighborhood").isNotNull() & F.col("sale_year").isNotNull())
    counts = rows.groupBy(*keys).agg(F.count("sale_price").alias("num_sales"))
    long = rows.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("median_sale_price").alias("m"), F.col("sale_price").alias("v")),
                F.struct(F.lit("median_price_per_sqft").alias("m"), F.col("price_per_sqft").alias("v")),
            )
        ).alias("p"),
    ).select(*keys, F.col("p.m").alias("measure"), F.col("p.v").alias("v"))
    medians = exact_percentile(long, "v", 0.5, by=[*keys, "measure"], alias="med", max_group_rows=max_group_rows)
    wide = medians.groupBy(*keys).agg(
        F.max(F.when(F.col("measure") == "median_sale_price", F.col("med"))).alias("median_sale_price"),
        F.max(F.when(F.col("measure") == "median_price_per_sqft", F.col("med"))).alias("median_price_per_sqft"),
    )
    panel = counts.join(wide, keys, "left")
    return panel.select(
        *keys,
        F.col("median_sale_price").cast(DoubleType()).alias("median_sale_price"),
        F.col("median_price_per_sqft").cast(DoubleType()).alias("median_price_per_sqft"),
        "num_sales",
        pct_change("median_sale_price", ["borough", "neighborhood"], "sale_year").alias("price_appreciation_yoy"),
    )


def district_profile(lots_with_proximity: DataFrame) -> DataFrame:
    """Per borough and district: means of lot measures, vacancy and transit access, and lot count."""
    rows = lots_with_proximity.where(F.col("borough").isNotNull() & F.col("cd").isNotNull())
    return rows.groupBy("borough", F.col("cd").alias("community_board")).agg(
        F.avg("lotarea").alias("avg_lot_area"),
        F.avg("bldgarea").alias("avg_bldg_area"),
        F.avg("numfloors").alias("avg_floors"),
        F.avg("building_age").alias("avg_building_age"),
        F.avg("is_vacant").alias("pct_vacant"),
        F.avg("assesstot").alias("avg_assessed_value"),
        F.avg("value_per_sqft").alias("avg_value_per_sqft"),
        F.avg("far_proxy").alias("avg_far_proxy"),
        F.avg("dist_to_subway_m").alias("avg_dist_to_subway_m"),
        F.avg("within_800m_subway").alias("pct_within_800m_subway"),
        F.count("bbl").alias("num_lots"),
    )


def borough_sales_year(panel: DataFrame) -> DataFrame:
    """Per borough and year: median of neighborhood medians, mean appreciation, total sales."""
    keys = ["borough", "sale_year"]
    # One value per neighborhood and year: a borough-year group is bounded by its neighborhoods.
    medians = exact_percentile(panel, "median_sale_price", 0.5, by=keys, alias="borough_median_price", bounded=True)
    others = panel.where(F.col("borough").isNotNull() & F.col("sale_year").isNotNull()).groupBy(*keys).agg(
        F.avg("price_appreciation_yoy").alias("borough_price_appreciation"),
        F.sum("num_sales").cast("long").alias("borough_num_sales"),
    )
    return others.join(medians, keys, "left").select(
        *keys, "borough_median_price", "borough_price_appreciation", "borough_num_sales"
    )


BOROUGH_SALES_MEASURES = ["borough_median_price", "borough_price_appreciation", "borough_num_sales"]


def latest_borough_sales(borough_year: DataFrame) -> DataFrame:
    """Each borough's latest non-null value of each sales measure (years may differ per column)."""
    return latest_non_null(borough_year, ["borough"], "sale_year", BOROUGH_SALES_MEASURES)


def merged_spellings(clean_sales: DataFrame) -> DataFrame:
    """Sales with one spelling per neighborhood: upper case, single blanks, none around it."""
    single = F.regexp_replace(strip_blanks("neighborhood"), "[ \\t]+", " ")
    return clean_sales.withColumn("neighborhood", F.upper(single))


def neighborhood_merge_effect(panel: DataFrame, merged_panel: DataFrame) -> DataFrame:
    """Borough prices and appreciation from a sales panel as it is and from one of `merged_spellings`."""
    keys = ["borough", "sale_year"]
    sides = []
    for name, count, side in (("default", "n_spellings", panel), ("merged", "n_neighborhoods", merged_panel)):
        sales = borough_sales_year(side).select(
            *keys,
            F.col("borough_median_price").alias(f"median_{name}"),
            F.col("borough_price_appreciation").alias(f"appreciation_{name}"),
        )
        sides.append(sales.join(side.groupBy(*keys).agg(F.count("*").alias(count)), keys))
    return sides[0].join(sides[1], keys).select(
        *keys, "n_spellings", "n_neighborhoods", "median_default", "median_merged", "appreciation_default", "appreciation_merged"
    )
