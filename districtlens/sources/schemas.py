"""Declared schemas of the four raw feeds and of the stages handed between jobs.

Raw fields are read as text (the feeds send numbers and dates as strings);
only ids and the landing time are typed. One typed coercion happens in the
clean jobs, never through schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


PERMIT_FILINGS = StructType(
    [
        StructField("record_id", LongType(), False),
        StructField("landed_at", TimestampNTZType(), False),
        StructField("borough", StringType(), True),
        StructField("bin__", LongType(), True),
        *_text(
            "block", "lot", "community_board", "filing_date", "issuance_date",
            "permit_type", "permit_subtype", "job_type",
        ),
    ]
)

TAX_LOTS = StructType(
    [
        StructField("bbl", LongType(), False),
        *_text(
            "borough", "block", "lot", "cd", "zonedist1", "landuse", "lotarea", "bldgarea",
            "numfloors", "yearbuilt", "assesstot", "latitude", "longitude",
        ),
    ]
)

TRANSIT_STOPS = StructType(
    _text("stop_id", "stop_name", "line", "borough", "gtfs_latitude", "gtfs_longitude")
)

PROPERTY_SALES = StructType(
    _text(
        "borough", "neighborhood", "building_class_category", "tax_class_at_present", "block",
        "lot", "zip_code", "residential_units", "commercial_units", "total_units",
        "land_square_feet", "gross_square_feet", "year_built", "sale_price", "sale_date",
    )
)

RAW_SCHEMAS: dict[str, StructType] = {
    "permit_filings": PERMIT_FILINGS,
    "tax_lots": TAX_LOTS,
    "transit_stops": TRANSIT_STOPS,
    "property_sales": PROPERTY_SALES,
}

CLEAN_PERMITS = StructType(
    [
        StructField("record_id", LongType(), True),
        StructField("borough", StringType(), True),
        StructField("bin", LongType(), True),
        StructField("block", LongType(), True),
        StructField("lot", LongType(), True),
        StructField("community_board", IntegerType(), True),
        StructField("filing_date", TimestampNTZType(), True),
        StructField("issuance_date", TimestampNTZType(), True),
        StructField("permit_type", StringType(), True),
        StructField("permit_subtype", StringType(), True),
        StructField("job_type", StringType(), True),
        StructField("permit_year", IntegerType(), True),
        StructField("permit_month", IntegerType(), True),
        StructField("approval_lag_days", LongType(), True),
        StructField("is_new_building", IntegerType(), True),
    ]
)

FEATURE_TABLE = StructType(
    [
        StructField("borough", StringType(), True),
        StructField("community_board", StringType(), True),
        StructField("permit_year", IntegerType(), True),
        StructField("total_permits", LongType(), True),
        StructField("new_buildings", LongType(), True),
        StructField("major_alterations", LongType(), True),
        *[
            StructField(n, DoubleType(), True)
            for n in (
                "avg_approval_lag", "permit_growth_yoy", "permits_3yr_avg", "avg_lot_area",
                "avg_bldg_area", "avg_floors", "avg_building_age", "pct_vacant",
                "avg_assessed_value", "avg_value_per_sqft", "avg_far_proxy",
                "avg_dist_to_subway_m", "pct_within_800m_subway", "num_lots",
                "borough_median_price", "borough_price_appreciation",
            )
        ],
        StructField("borough_num_sales", LongType(), True),
        StructField("high_development", IntegerType(), True),
    ]
)
