"""Rows that the clean jobs drop, each with the rule that dropped it.

The rules are those of the cleaning audit, so the two agree row for row. A quarantined row keeps its source
columns as they came, to be repaired and loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.functions.normalize import digit_name
from districtlens.functions.parsing import parse_date, parse_number
from districtlens.operators.cleaning import first_failed
from districtlens.plans import cleaning
from districtlens.sources.readers import JSON_TIME_FORMAT

RAW_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT}


def _boxed(raw: DataFrame, key: Column) -> DataFrame:
    """Raw rows with `record_key` and all their columns as one JSON text, in which a null differs from empty text."""
    return raw.select(key.cast("string").alias("record_key"), F.to_json(F.struct(*raw.columns), RAW_JSON).alias("raw"), "*")


def _dropped(rows: DataFrame, job: str) -> DataFrame:
    return rows.where(F.col("rule").isNotNull()).select(F.lit(job).alias("job"), "rule", "record_key", "raw")


def rejected_permits(raw: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Filings of the requested types without a readable date or borough, and those that repeat an earlier record.

    A record delivered twice counts once. A repeat is a record that the clean table doesn't hold: as record ids
    are unique, this takes a plain join and no window over the building ids that many filings share.
    """
    filed = parse_date("filing_date")
    in_scope = F.col("permit_type").isin(*city.permit_types) & (
        filed.isNull() | (filed >= F.lit(city.permit_cutoff).cast("timestamp_ntz"))
    )
    rows = _boxed(raw.where(in_scope).dropDuplicates(["record_id"]), F.col("record_id"))
    rule = first_failed([("no_filing_date", filed.isNotNull()), ("null_borough", F.col("borough").isNotNull())])
    routed = rows.withColumn("rule", rule)
    kept = cleaning.clean_permits(raw, city).select("record_id")
    repeated = routed.where(F.col("rule").isNull()).join(kept, "record_id", "left_anti")
    return _dropped(routed, "clean_permits").unionAll(
        _dropped(repeated.withColumn("rule", F.lit("duplicate_filing")), "clean_permits")
    )


def rejected_lots(raw: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    typed = _boxed(raw, F.col("bbl")).withColumns({name: parse_number(name) for name in cleaning.LOT_NUMERIC})
    return _dropped(typed.withColumn("rule", first_failed(cleaning.lot_rules(city))), "clean_lots")


def rejected_stations(raw: DataFrame) -> DataFrame:
    placed = parse_number("gtfs_latitude").isNotNull() & parse_number("gtfs_longitude").isNotNull()
    rows = _boxed(raw, F.col("stop_id")).withColumn("rule", first_failed([("null_position", placed)]))
    return _dropped(rows, "clean_stations")


def rejected_sales(raw: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Sales dropped by price or for want of a neighborhood or date, and those whose borough fails the clean job."""
    cap = cleaning.sales_price_cap(cleaning.sales_market_rows(raw), city).first()["_price_cap"]
    price = parse_number("sale_price")
    rules = [
        ("price_over_1", price > 1),
        ("price_over_p99", price <= F.lit(cap).cast("double")),
        ("null_neighborhood_or_date", F.col("neighborhood").isNotNull() & parse_date("sale_date").isNotNull()),
        ("unknown_borough", digit_name("borough", city.borough_digits).isNotNull()),
    ]
    return _dropped(_boxed(raw, F.lit(None)).withColumn("rule", first_failed(rules)), "clean_sales")


def rejected_records(permits: DataFrame, lots: DataFrame, stops: DataFrame, sales: DataFrame) -> DataFrame:
    """Every dropped row of the four feeds once: `job`, `rule`, `record_key` (null for sales) and `raw`."""
    parts = [rejected_permits(permits), rejected_lots(lots), rejected_stations(stops), rejected_sales(sales)]
    return reduce(DataFrame.unionAll, parts)
