"""Parcel history: filings and sales linked to their tax lots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.functions.parsing import parse_integer


def lot_key(borough: str, block: str, lot: str, city: CityConfig = DEFAULT_CITY) -> Column:
    """Lot number from a borough name, block and lot; null if any part is missing or out of range."""
    digits = F.create_map(*(F.lit(x) for digit, name in city.borough_digits.items() for x in (name, digit)))
    block_number, lot_number = (parse_integer(F.col(part).cast("string")) for part in (block, lot))
    whole = F.try_element_at(digits, F.col(borough)) * F.lit(1_000_000_000).cast("long") + block_number * 10_000 + lot_number
    return F.when(block_number.between(1, 99_999) & lot_number.between(1, 9_999), whole)


def parcel_history(lots: DataFrame, clean_permits: DataFrame, clean_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was filed and sold on every tax lot, and how many filings and sales match no lot.

    The first table has one row per lot, also without matches; of several sales on the last day it shows the
    highest price. The second has `source`, `n_rows` and `n_unmatched`. Filings and sales are counted by lot
    before they are joined.
    """
    permits = clean_permits.groupBy(lot_key("borough", "block", "lot").alias("bbl")).agg(
        F.count("*").alias("n_permits"),
        F.count_if(F.col("is_new_building") == 1).alias("n_new_buildings"),
        F.max("filing_date").alias("last_filing_date"),
    )
    sales = clean_sales.groupBy(lot_key("borough", "block", "lot").alias("bbl")).agg(
        F.count("*").alias("n_sales"), F.max(F.struct("sale_date", "sale_price")).alias("last")
    )
    known = lots.select(F.col("bbl").cast("long").alias("bbl")).distinct()
    history = known.join(permits, "bbl", "left").join(sales, "bbl", "left").select(
        "bbl",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_permits", "n_new_buildings")),
        "last_filing_date",
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
        F.col("last.sale_date").alias("last_sale_date"),
        F.col("last.sale_price").alias("last_sale_price"),
    )
    matches = None
    for source, counted, name in (("permit_filings", permits, "n_permits"), ("property_sales", sales, "n_sales")):
        found = counted.join(known.withColumn("known", F.lit(True)), "bbl", "left")
        totals = found.agg(
            F.lit(source).alias("source"),
            F.coalesce(F.sum(name), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col(name))), F.lit(0)).cast("long").alias("n_unmatched"),
        )
        matches = totals if matches is None else matches.unionAll(totals)
    return history, matches
