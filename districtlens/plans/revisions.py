"""How much the permit panel owes to late filings and to gaps in the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.config import BOROUGH_NAMES, DEFAULT_CITY, CityConfig
from districtlens.functions.normalize import normalize_alias
from districtlens.functions.parsing import parse_int32
from districtlens.operators.cleaning import dedup_keep_first
from districtlens.operators.panel import label_top_quantile
from districtlens.plans import cleaning
from districtlens.plans.panels import DISTRICT_YEAR, panel_comparison, permit_counts
from districtlens.plans.parcels import lot_key


def _known_after(months: int) -> Column:
    """Start of the day that lies so many months after the end of the permit year."""
    return F.add_months(F.make_date(F.col("permit_year") + 1, F.lit(1), F.lit(1)), months).cast("timestamp_ntz")


def late_filing_revisions(
    raw: DataFrame, months: Sequence[int] = (0, 3, 6, 12, 24), city: CityConfig = DEFAULT_CITY
) -> DataFrame:
    """Each district-year's permits and label as known some months after year end, beside the final ones.

    A state of knowledge holds the records that had landed by then, with duplicates removed among these alone, so
    a record that lands later can take a permit away as well as add one. Years whose state lies after the last
    landing are left out. All states come from one aggregate over the filings: copies of a filing share its date
    and so its year, which leaves one cut-off for each number of months.
    """
    filings = cleaning.permits_with_borough(raw, city, extra=["landed_at"])
    record = F.struct("record_id", "borough", "community_board")
    states = {m: F.col("landed_at") < _known_after(m) for m in months}
    kept = filings.groupBy("bin", "filing_date", "permit_type", "permit_year").agg(
        F.min(record).alias("final"), *(F.min(F.when(landed, record)).alias(f"after_{m}") for m, landed in states.items())
    )
    views = F.array(
        F.struct(F.lit(None).cast("int").alias("months_after"), F.col("final").alias("record")),
        *(F.struct(F.lit(m).alias("months_after"), F.col(f"after_{m}").alias("record")) for m in months),
    )
    rows = kept.select("permit_year", F.inline(views)).select("permit_year", "months_after", "record.*")
    rows = rows.where("borough IS NOT NULL AND community_board IS NOT NULL")
    counts = rows.groupBy(*DISTRICT_YEAR, "months_after").agg(F.count("*").alias("permits"))
    # One row per district, year and state: each group of a threshold holds a city's districts.
    counts = counts.withColumn("state", F.concat_ws("/", "permit_year", F.coalesce("months_after", F.lit(-1))))
    labelled = label_top_quantile(counts, "permits", "state", label="high", bounded=True).drop("state")

    last_landing = raw.agg(F.max("landed_at")).first()[0]
    reached = F.filter(
        F.array(*(F.struct(F.lit(m).alias("months_after"), _known_after(m).alias("at")) for m in months)),
        lambda state: state["at"] <= F.lit(last_landing).cast("timestamp_ntz"),
    )
    final = labelled.where("months_after IS NULL").drop("months_after")
    final = final.select(*DISTRICT_YEAR, "permits", "high", F.inline(reached)).drop("at")
    known = labelled.where("months_after IS NOT NULL").select("*", F.explode(reached).alias("state"))
    known = known.where("state.months_after = months_after").drop("state")
    keys = [*DISTRICT_YEAR, "months_after"]
    both = known.toDF(*keys, "permits_known", "high_known").join(
        final.select(*keys, F.col("permits").alias("permits_final"), F.col("high").alias("high_final")), keys, "full"
    )
    counted = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("permits_known", "permits_final")]
    return both.select(*keys, *counted, "high_known", "high_final")


def repaired_permits(raw: DataFrame, lots: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Clean permits after filling gaps from other fields of the filing and from its tax lot.

    A missing or unknown borough comes from the first digit of the community board, a missing board from the
    district of the tax lot. Filings without a building, which carry no number or a placeholder, are duplicates
    only if they are for the same lot.
    """
    board, borough = parse_int32("community_board"), normalize_alias("borough", city.borough_aliases)
    by_digit = F.element_at(F.array(*(F.lit(city.borough_digits[digit]) for digit in range(1, 6))), F.floor(board / 100).cast("int"))
    unknown = borough.isNull() | ~borough.isin(*BOROUGH_NAMES)
    rows = raw.withColumn("borough", F.when(board.between(101, 599) & unknown, by_digit).otherwise(borough))
    filings = cleaning.permits_with_borough(rows, city).withColumn("bbl", lot_key("borough", "block", "lot", city))

    # Only filings that lack a board and name a lot are joined; the others would all meet in one null key.
    lacking = F.col("community_board").isNull() & F.col("bbl").isNotNull()
    districts = lots.groupBy(F.col("bbl").cast("long").alias("bbl")).agg(F.min(parse_int32("cd")).alias("cd"))
    found = filings.where(lacking).join(districts, "bbl", "left").withColumn("community_board", F.col("cd")).drop("cd")
    filings = filings.where(~lacking).unionByName(found).drop("bbl")

    no_building = F.col("bin").isNull() | (F.col("bin").cast("long") % 1_000_000 == 0)
    filings = filings.withColumn("site", F.when(no_building, F.struct("borough", "block", "lot")))
    return dedup_keep_first(filings, ["bin", "filing_date", "permit_type", "site"], "record_id").drop("site")


def permit_panel_repair(raw: DataFrame, lots: DataFrame, city: CityConfig = DEFAULT_CITY) -> DataFrame:
    """Permits and labels of every district-year with and without the repairs of `repaired_permits`."""
    default, repaired = cleaning.clean_permits(raw, city), repaired_permits(raw, lots, city)
    return panel_comparison(permit_counts(default), permit_counts(repaired), "repaired")
