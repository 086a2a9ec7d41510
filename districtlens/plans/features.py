"""The district-year feature table: panel, district profile, borough sales with fallback, label, imputation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FractionalType

from districtlens.functions.normalize import pad_key
from districtlens.functions.parsing import null_non_finite
from districtlens.operators.cleaning import impute_median
from districtlens.operators.panel import label_top_quantile
from districtlens.plans.panels import BOROUGH_SALES_MEASURES
from districtlens.sources.schemas import FEATURE_TABLE

log = logging.getLogger(__name__)

PERMIT_MEASURES = [
    "total_permits", "new_buildings", "major_alterations", "avg_approval_lag", "permit_growth_yoy", "permits_3yr_avg",
]
DISTRICT_MEASURES = [
    "avg_lot_area", "avg_bldg_area", "avg_floors", "avg_building_age", "pct_vacant", "avg_assessed_value",
    "avg_value_per_sqft", "avg_far_proxy", "avg_dist_to_subway_m", "pct_within_800m_subway", "num_lots",
]
FEATURE_COLUMNS = [f.name for f in FEATURE_TABLE.fields]


def merge_district_years(
    permit_panel: DataFrame,
    district_profile: DataFrame,
    borough_year: DataFrame,
    latest: DataFrame,
) -> DataFrame:
    """Left-join the district profile and the borough sales onto the permit panel.

    Sales measures still null after the join take the borough's latest known
    value, which may come from a later year. All right sides are aggregated
    tables (districts, borough-years, boroughs), so the joins never touch raw rows.
    """
    s = borough_year.withColumnRenamed("sale_year", "permit_year")
    fallback = latest.select("borough", *[F.col(c).alias(f"_latest_{c}") for c in BOROUGH_SALES_MEASURES])
    merged = (
        permit_panel.join(district_profile, ["borough", "community_board"], "left")
        .join(s, ["borough", "permit_year"], "left")
        .join(fallback, ["borough"], "left")
    )
    return merged.select(
        "borough",
        pad_key("community_board", 3).alias("community_board"),
        "permit_year",
        *PERMIT_MEASURES,
        *[c for c in DISTRICT_MEASURES if c != "num_lots"],
        F.col("num_lots").cast(DoubleType()).alias("num_lots"),
        *[F.coalesce(F.col(c), F.col(f"_latest_{c}")).alias(c) for c in BOROUGH_SALES_MEASURES],
    )


def clear_non_finite(df: DataFrame) -> DataFrame:
    """Every floating column: NaN and infinities become null."""
    return df.select(
        *[
            null_non_finite(F.col(f.name)).alias(f.name) if isinstance(f.dataType, FractionalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def null_columns_report(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Null counts of the given columns, one aggregate pass; logged by the feature job."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns if row[c]}


def feature_table(
    permit_panel: DataFrame,
    district_profile: DataFrame,
    borough_year: DataFrame,
    latest: DataFrame,
    label_quantile: float = 0.75,
    report_nulls: bool = False,
) -> DataFrame:
    """One row per permit-panel row with 24 columns (see `FEATURE_TABLE`)."""
    merged = merge_district_years(permit_panel, district_profile, borough_year, latest)
    if report_nulls:
        nulls = null_columns_report(merged, [c for c in merged.columns])
        if nulls:
            log.warning("columns holding nulls after the joins: %s", nulls)
    # District-year tables are bounded by districts x years, not by the raw feeds.
    labelled = label_top_quantile(merged, "total_permits", "permit_year", q=label_quantile, bounded=True)
    finite = clear_non_finite(labelled)
    imputed = impute_median(finite, PERMIT_MEASURES + DISTRICT_MEASURES, bounded=True)
    return imputed.select(*FEATURE_COLUMNS)
