"""Extracts and clean jobs for the four raw feeds.

Each function is `DataFrame -> DataFrame` over a raw feed read with its
declared schema. Row-level work is narrow (parse, filter, derive) and fuses
into one whole-stage-codegen span next to the Parquet scan; the only shuffles
are the deduplication of permits and the global quantile passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.functions.normalize import (
    clip_lower,
    code_is,
    decode_digit,
    digit_name,
    indicator,
    label_code,
    normalize_alias,
    safe_ratio,
)
from districtlens.functions.parsing import parse_date, parse_int32, parse_integer, parse_number
from districtlens.operators.cleaning import (
    assert_domain,
    cap_at_quantile,
    dedup_keep_first,
    within_box,
)
from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, exact_percentile

PERMIT_RAW_COLUMNS = [
    "borough", "bin__", "block", "lot", "community_board", "filing_date", "issuance_date",
    "permit_type", "permit_subtype", "job_type",
]
LOT_RAW_COLUMNS = [
    "bbl", "borough", "block", "lot", "cd", "zonedist1", "landuse", "lotarea", "bldgarea",
    "numfloors", "yearbuilt", "assesstot", "latitude", "longitude",
]
STOP_RAW_COLUMNS = ["stop_id", "stop_name", "line", "borough", "gtfs_latitude", "gtfs_longitude"]
SALES_RAW_COLUMNS = [
    "borough", "neighborhood", "building_class_category", "tax_class_at_present", "block", "lot",
    "zip_code", "residential_units", "commercial_units", "total_units", "land_square_feet",
    "gross_square_feet", "year_built", "sale_price", "sale_date",
]
LOT_NUMERIC = ["lotarea", "bldgarea", "numfloors", "yearbuilt", "assesstot", "latitude", "longitude"]
LOT_CAPPED = ["assesstot", "value_per_sqft", "bldgarea", "far_proxy"]
SALES_NUMERIC = ["land_square_feet", "gross_square_feet", "year_built", "sale_price"]


# ---------------------------------------------------------------- extracts


def permit_extract_rows(raw: DataFrame, city: CityConfig = DEFAULT_CITY, date_formats: Sequence[str] = ()) -> DataFrame:
    """Filings of the requested types filed on or after the cut-off; raw text kept.

    The type test is exact, so it is pushed into the Parquet scan.
    """
    filed = parse_date("filing_date", date_formats)
    return raw.where(
        F.col("permit_type").isin(*city.permit_types) & (filed >= F.lit(city.permit_cutoff).cast("timestamp_ntz"))
    )


def extract_permits(raw: DataFrame, limit: int = 300_000, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Newest filings first (ties by record id), one row per record, capped at `limit`."""
    rows = permit_extract_rows(raw, city).dropDuplicates(["record_id"])
    ordered = rows.orderBy(parse_date("filing_date").desc(), F.col("record_id").asc())
    return ordered.limit(limit).select("record_id", *PERMIT_RAW_COLUMNS)


def extract_lots(raw: DataFrame, limit: int = 100_000) -> DataFrame:
    """The fourteen snapshot columns for the `limit` lots with the smallest bbl."""
    return raw.select(*LOT_RAW_COLUMNS).orderBy("bbl").limit(limit)


def extract_stations(raw: DataFrame, limit: int = 600) -> DataFrame:
    """The stop columns for the `limit` smallest stop ids (text order)."""
    return raw.select(*STOP_RAW_COLUMNS).orderBy("stop_id").limit(limit)


def extract_sales(raw: DataFrame, limit: int = 200_000) -> DataFrame:
    """Newest sales first, ties broken on every column, capped at `limit`."""
    order = [parse_date("sale_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SALES_RAW_COLUMNS]
    return raw.select(*SALES_RAW_COLUMNS).orderBy(*order).limit(limit)


# ---------------------------------------------------------------- permits


def permits_with_borough(
    raw: DataFrame, city: CityConfig = DEFAULT_CITY, date_formats: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Extract rows (no cap) with a non-null borough, typed and derived, before deduplication.

    `extra` names further raw columns to carry along.
    """
    rows = permit_extract_rows(raw, city, date_formats).where(F.col("borough").isNotNull())
    filing = parse_date("filing_date", date_formats)
    issuance = parse_date("issuance_date")
    lag = F.datediff(issuance, filing).cast(LongType())
    return rows.select(
        F.col("record_id"),
        normalize_alias("borough", city.borough_aliases).alias("borough"),
        F.col("bin__").alias("bin"),
        parse_integer("block").alias("block"),
        parse_integer("lot").alias("lot"),
        parse_int32("community_board").alias("community_board"),
        filing.alias("filing_date"),
        issuance.alias("issuance_date"),
        F.col("permit_type"),
        F.col("permit_subtype"),
        F.col("job_type"),
        F.year(filing).alias("permit_year"),
        F.month(filing).alias("permit_month"),
        clip_lower(lag, 0).alias("approval_lag_days"),
        indicator(F.col("permit_type") == F.lit(city.new_building_type)).alias("is_new_building"),
        *extra,
    )


def clean_permits(
    raw: DataFrame,
    city: CityConfig = DEFAULT_CITY,
    date_formats: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean permit filings.

    Parse dates, drop rows without borough, normalise boroughs, derive year,
    month, approval lag and new-building flag, and keep one row per
    (bin, filing_date, permit_type) -- the lowest record id. Redelivered copies
    of a record are identical, so the same aggregation removes them.
    `date_formats` are further formats of the filing date. With `columns`, only
    these and the key are read from the feed and carried through the shuffle.
    """
    typed = permits_with_borough(raw, city, date_formats)
    if columns is not None:
        typed = typed.select(*dict.fromkeys(["record_id", "bin", "filing_date", "permit_type", *columns]))
    return dedup_keep_first(typed, ["bin", "filing_date", "permit_type"], "record_id")


# ---------------------------------------------------------------- lots


def lots_typed(raw: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Numbers coerced, text columns as given; no rows dropped."""
    return raw.select(
        "bbl", "borough", "block", "lot", "cd", "zonedist1", "landuse",
        *[parse_number(c).alias(c) for c in LOT_NUMERIC],
    )


def lot_rules(city: CityConfig = DEFAULT_CITY, keep_undated_vacant: bool = False):
    """The lot filters in order, as (rule name, predicate) pairs.

    Vacant lots mostly have no build year; `keep_undated_vacant` lets them pass that rule.
    """
    dated = F.col("yearbuilt") > F.lit(city.min_year_built)
    if keep_undated_vacant:
        dated = dated | (code_is("landuse", city.vacant_landuse) == 1)
    return [
        ("yearbuilt_over_1800", dated),
        ("lotarea_over_0", F.col("lotarea") > 0),
        (
            "null_position_or_key",
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("bbl").isNotNull(),
        ),
        ("bounding_box", within_box(F.col("latitude"), F.col("longitude"), city.lat_range, city.lon_range)),
    ]


def lots_before_caps(raw: DataFrame, city: CityConfig = DEFAULT_CITY, keep_undated_vacant: bool = False) -> DataFrame:
    """Kept lots with labels and ratios derived from uncapped values."""
    typed = lots_typed(raw, city)
    for _, pred in lot_rules(city, keep_undated_vacant):
        typed = typed.where(pred)
    return typed.select(
        "bbl",
        normalize_alias("borough", city.borough_aliases).alias("borough"),
        "block",
        "lot",
        parse_int32("cd").alias("cd"),
        "zonedist1",
        "landuse",
        *LOT_NUMERIC,
        label_code("landuse", city.landuse_labels).alias("landuse_desc"),
        code_is("landuse", city.vacant_landuse).alias("is_vacant"),
        clip_lower(F.lit(float(city.as_of_year)) - F.col("yearbuilt"), 0.0).cast(DoubleType()).alias("building_age"),
        safe_ratio("assesstot", "lotarea").alias("value_per_sqft"),
        safe_ratio("bldgarea", "lotarea").alias("far_proxy"),
    )


def clean_lots(
    raw: DataFrame, city: CityConfig = DEFAULT_CITY, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Clean the tax-lot snapshot; the four skewed measures are capped at their own exact p99."""
    kept = lots_before_caps(raw, city)
    return cap_at_quantile(kept, LOT_CAPPED, city.lot_cap_quantile, max_group_rows=max_group_rows)


# ---------------------------------------------------------------- stations


def clean_stations(raw: DataFrame) -> DataFrame:
    """Rename fields, coerce coordinates, drop stops without a position. Borough codes stay as sent."""
    return raw.select(
        "stop_id",
        F.col("stop_name").alias("name"),
        "line",
        "borough",
        parse_number("gtfs_latitude").alias("latitude"),
        parse_number("gtfs_longitude").alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# ---------------------------------------------------------------- sales


def sales_typed(raw: DataFrame) -> DataFrame:
    """Numbers and the sale date coerced; no rows dropped."""
    return raw.select(
        *[
            parse_number(c).alias(c) if c in SALES_NUMERIC else (parse_date(c).alias(c) if c == "sale_date" else F.col(c))
            for c in SALES_RAW_COLUMNS
        ]
    )


def sales_market_rows(raw: DataFrame) -> DataFrame:
    return sales_typed(raw).where(F.col("sale_price") > 1)


def sales_price_cap(market: DataFrame, city: CityConfig = DEFAULT_CITY, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """One-row table holding the exact trimming quantile of market prices."""
    return exact_percentile(market, "sale_price", city.sales_trim_quantile, alias="_price_cap", max_group_rows=max_group_rows)


def clean_sales(
    raw: DataFrame,
    city: CityConfig = DEFAULT_CITY,
    validate: bool = True,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Clean property sales.

    In order: keep prices above 1, keep prices up to the exact p99 of those,
    drop rows without neighborhood or date; then derive year and quarter,
    decode the borough digit and price per square foot. A borough that does
    not decode fails the job, naming the values.
    """
    market = sales_market_rows(raw)
    # One number, computed once and fixed as a literal so later jobs do not recompute it.
    cap = sales_price_cap(market, city, max_group_rows).first()["_price_cap"]
    trimmed = market.where(F.col("sale_price") <= F.lit(cap).cast("double"))
    kept = trimmed.where(F.col("neighborhood").isNotNull() & F.col("sale_date").isNotNull())
    decoded = decode_digit("borough", city.borough_digits)
    if validate:
        named = digit_name("borough", city.borough_digits)
        assert_domain(kept, named, F.col("borough"), list(city.borough_digits.values()), "property_sales.borough")
    return kept.select(
        decoded.alias("borough"),
        *[F.col(c) for c in SALES_RAW_COLUMNS if c not in ("borough", "sale_date", "sale_price", *SALES_NUMERIC)],
        *[F.col(c) for c in SALES_NUMERIC if c != "sale_price"],
        F.col("sale_price"),
        F.col("sale_date"),
        F.year("sale_date").alias("sale_year"),
        F.quarter("sale_date").alias("sale_quarter"),
        safe_ratio("sale_price", "gross_square_feet").alias("price_per_sqft"),
    )
