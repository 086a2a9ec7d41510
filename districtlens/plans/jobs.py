"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Extracts, clean tables, panels and the feature table are published: each run
writes a new version. Reports over clean rows write nothing: they take the
cleaning plan itself, so that Spark reads only the columns they need. Jobs that
need the feature table run the merge job through `DistrictPipeline`, which writes
its stages once under a fresh run folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import DEFAULT_CITY, BOROUGH_NAMES
from districtlens.functions.normalize import decode_digit, normalize_alias
from districtlens.functions.parsing import parse_date, parse_int32, parse_integer, parse_number
from districtlens.operators import profiling
from districtlens.operators.panel import monthly_counts
from districtlens.operators import modeling as modeling_ops
from districtlens.plans import cleaning, exploration, hotspots, modeling, panels, parcels, quarantine, reports, revisions, transit
from districtlens.plans.stages import DistrictPipeline
from districtlens.session import new_run_dir
from districtlens.sources.readers import read_csv_stage, read_raw, write_csv_stage, write_stage
from districtlens.sources.schemas import CLEAN_PERMITS
from districtlens.sources.versions import publish, published

RAW = ("permit_filings", "tax_lots", "transit_stops", "property_sales")


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


# ---------------------------------------------------------------- extracts


@published
def extract_permits(spark: SparkSession, data_dir: str, limit: int = 300_000) -> DataFrame:
    """Raw permit extract: NB and A1 filings from 2015 on, newest first, capped."""
    return cleaning.extract_permits(_raw(spark, data_dir, "permit_filings"), limit)


@published
def extract_lots(spark: SparkSession, data_dir: str, limit: int = 100_000) -> DataFrame:
    """Raw lot extract: the fourteen snapshot columns of the smallest bbl values."""
    return cleaning.extract_lots(_raw(spark, data_dir, "tax_lots"), limit)


@published
def extract_stations(spark: SparkSession, data_dir: str, limit: int = 600) -> DataFrame:
    """Raw station extract: stop columns of the smallest stop ids."""
    return cleaning.extract_stations(_raw(spark, data_dir, "transit_stops"), limit)


@published
def extract_sales(spark: SparkSession, data_dir: str, limit: int = 200_000) -> DataFrame:
    """Raw sales extract: newest sales first, capped."""
    return cleaning.extract_sales(_raw(spark, data_dir, "property_sales"), limit)


# ---------------------------------------------------------------- clean tables


@published
def clean_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_permits(_raw(spark, data_dir, "permit_filings"))


@published
def clean_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lots(_raw(spark, data_dir, "tax_lots"))


@published
def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stations(_raw(spark, data_dir, "transit_stops"))


@published
def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(_raw(spark, data_dir, "property_sales"))


def _permits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean permits with the given columns and those of the key, not written anywhere."""
    return cleaning.clean_permits(_raw(spark, data_dir, "permit_filings"), columns=columns)


def _lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lots for reports that use none of the capped measures."""
    return cleaning.lots_before_caps(_raw(spark, data_dir, "tax_lots"))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stations(_raw(spark, data_dir, "transit_stops"))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(_raw(spark, data_dir, "property_sales"))


# ---------------------------------------------------------------- spatial


def state_plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.state_plane_points(_lots(spark, data_dir), _stations(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.nearest_station(_lots(spark, data_dir), _stations(spark, data_dir))


@published
def transit_proximity(spark: SparkSession, data_dir: str, radius_m: float = 800.0) -> DataFrame:
    return transit.transit_proximity(clean_lots(spark, data_dir), clean_stations(spark, data_dir), radius_m=radius_m)


def lot_cap_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.lots_before_caps(_raw(spark, data_dir, "tax_lots"))
    return reports.lot_cap_thresholds(kept, cleaning.LOT_CAPPED)


def approx_lot_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.lots_before_caps(_raw(spark, data_dir, "tax_lots"))
    return reports.approx_lot_caps(kept, cleaning.LOT_CAPPED)


# ---------------------------------------------------------------- panels and the feature table


@published
def permit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.permit_panel(
        _permits(spark, data_dir, "borough", "community_board", "permit_year", "is_new_building", "approval_lag_days")
    )


def top_quartile_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts were in the top quartile of permit activity in each year."""
    return panels.top_quartile_districts(permit_panel(spark, data_dir))


@published
def sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.sales_panel(_sales(spark, data_dir))


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistrictPipeline(spark, data_dir).district_profile


def borough_sales_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistrictPipeline(spark, data_dir).borough_sales_year


def latest_borough_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistrictPipeline(spark, data_dir).latest_borough_sales


@published
def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge job end to end, writing every stage; returns the district-year feature table."""
    return DistrictPipeline(spark, data_dir).run()


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistrictPipeline(spark, data_dir).feature_table


# ---------------------------------------------------------------- permit trends


def monthly_permit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(_permits(spark, data_dir), "filing_date", "permit_type", "permits")


def permits_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.permits_by_borough_year(_permits(spark, data_dir, "borough", "permit_year"))


def permits_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.permits_by_type_year(_permits(spark, data_dir, "permit_year"))


# ---------------------------------------------------------------- lots and prices


def land_use_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.land_use_top(_lots(spark, data_dir))


def vacancy_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vacancy_by_borough(_lots(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_trend(_sales(spark, data_dir))


def approx_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_price_trend(_sales(spark, data_dir))


def approx_sales_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_sales_medians(_sales(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_histogram(spark, _sales(spark, data_dir))


# ---------------------------------------------------------------- feature-table reports


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_balance(_features(spark, data_dir))


def target_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate_by(_features(spark, data_dir), "borough")


def borough_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_comparison(_features(spark, data_dir))


def permits_by_transit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.permits_by_transit_band(spark, _features(spark, data_dir))


def target_rate_by_transit_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate_by_transit_zone(_features(spark, data_dir))


def distance_vs_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_vs_permits(_features(spark, data_dir))


def appreciation_vs_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.appreciation_vs_permits(_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_correlations(_features(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_correlations(reports.feature_correlations(_features(spark, data_dir)))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    columns = profiling.numeric_columns(features, exclude=("borough", "community_board"))
    return profiling.describe_numeric(features, columns, bounded=True)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_summary(_features(spark, data_dir), "high_development", "permit_year", "borough")


# ---------------------------------------------------------------- data quality


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the four raw feeds and of the feature table."""
    parts = [profiling.null_profile(_raw(spark, data_dir, t), t) for t in RAW]
    parts.append(profiling.null_profile(_features(spark, data_dir), "feature_table"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coerced raw column: values missing, failing to parse, and parsing."""
    permits = profiling.parse_outcomes(
        _raw(spark, data_dir, "permit_filings"),
        "permit_filings",
        {
            "filing_date": parse_date("filing_date"),
            "issuance_date": parse_date("issuance_date"),
            "block": parse_integer("block"),
            "lot": parse_integer("lot"),
            "community_board": parse_int32("community_board"),
        },
    )
    lot_cols = ["lotarea", "bldgarea", "numfloors", "yearbuilt", "assesstot", "latitude", "longitude", "landuse"]
    lots = profiling.parse_outcomes(
        _raw(spark, data_dir, "tax_lots"),
        "tax_lots",
        {**{c: parse_number(c) for c in lot_cols}, "cd": parse_int32("cd")},
    )
    stops = profiling.parse_outcomes(
        _raw(spark, data_dir, "transit_stops"),
        "transit_stops",
        {c: parse_number(c) for c in ("gtfs_latitude", "gtfs_longitude")},
    )
    sale_cols = ["sale_price", "land_square_feet", "gross_square_feet", "year_built"]
    sales = profiling.parse_outcomes(
        _raw(spark, data_dir, "property_sales"),
        "property_sales",
        {**{c: parse_number(c) for c in sale_cols}, "sale_date": parse_date("sale_date")},
    )
    return permits.unionByName(lots).unionByName(stops).unionByName(sales)


def borough_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough values outside the five names after normalisation, per source, with row counts."""
    city = DEFAULT_CITY
    names = list(BOROUGH_NAMES)

    def violations(df: DataFrame, source: str, normalised) -> DataFrame:
        v = normalised.alias("borough_value")
        return (
            df.select(v)
            .where(F.col("borough_value").isNotNull() & ~F.col("borough_value").isin(*names))
            .groupBy("borough_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "borough_value", "rows")
        )

    return (
        violations(_raw(spark, data_dir, "permit_filings"), "permit_filings", normalize_alias("borough", city.borough_aliases))
        .unionByName(violations(_raw(spark, data_dir, "tax_lots"), "tax_lots", normalize_alias("borough", city.borough_aliases)))
        .unionByName(violations(_raw(spark, data_dir, "property_sales"), "property_sales", decode_digit("borough", city.borough_digits)))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering and leaving each rule of the four clean jobs."""
    city = DEFAULT_CITY
    # Permits: the extract keeps one row per record id; then null borough; then duplicate filings.
    extract = cleaning.permit_extract_rows(_raw(spark, data_dir, "permit_filings"), city)
    permit_counts = extract.agg(
        F.count_distinct("record_id").alias("_c0"),
        F.count_distinct(F.when(F.col("borough").isNotNull(), F.col("record_id"))).alias("_c1"),
    ).crossJoin(cleaning.clean_permits(_raw(spark, data_dir, "permit_filings"), city).agg(F.count(F.lit(1)).alias("_c2")))
    permits = profiling.rule_audit(permit_counts, "clean_permits", ["null_borough", "duplicate_filing"])

    typed_lots = cleaning.lots_typed(_raw(spark, data_dir, "tax_lots"), city)
    rules = cleaning.lot_rules(city)
    cum = F.lit(True)
    lot_aggs = [F.count(F.lit(1)).alias("_c0")]
    for k, (_, pred) in enumerate(rules, start=1):
        cum = cum & F.coalesce(pred, F.lit(False))
        lot_aggs.append(F.count_if(cum).alias(f"_c{k}"))
    lots = profiling.rule_audit(typed_lots.agg(*lot_aggs), "clean_lots", [r for r, _ in rules])

    stops_typed = _raw(spark, data_dir, "transit_stops").select(
        parse_number("gtfs_latitude").alias("lat"), parse_number("gtfs_longitude").alias("lon")
    )
    stops = profiling.rule_audit(
        stops_typed.agg(F.count(F.lit(1)).alias("_c0"), F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("_c1")),
        "clean_stations",
        ["null_position"],
    )

    typed_sales = cleaning.sales_typed(_raw(spark, data_dir, "property_sales"))
    market = typed_sales.where(F.col("sale_price") > 1)
    cap = cleaning.sales_price_cap(market, city)
    with_cap = typed_sales.crossJoin(F.broadcast(cap))
    over1 = F.coalesce(F.col("sale_price") > 1, F.lit(False))
    under_cap = over1 & F.coalesce(F.col("sale_price") <= F.col("_price_cap"), F.lit(False))
    complete = under_cap & F.col("neighborhood").isNotNull() & F.col("sale_date").isNotNull()
    sales = profiling.rule_audit(
        with_cap.agg(
            F.count(F.lit(1)).alias("_c0"), F.count_if(over1).alias("_c1"), F.count_if(under_cap).alias("_c2"), F.count_if(complete).alias("_c3")
        ),
        "clean_sales",
        ["price_over_1", "price_over_p99", "null_neighborhood_or_date"],
    )
    return permits.unionByName(lots).unionByName(stops).unionByName(sales)


@published
def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning drops, with the rule that dropped it, to be repaired and loaded again."""
    return quarantine.rejected_records(*(_raw(spark, data_dir, name) for name in RAW))


def permit_date_recovery(spark: SparkSession, data_dir: str, formats: Sequence[str] = ("MM/dd/yyyy",)) -> DataFrame:
    """What further date formats add to each district's yearly permits, and which labels they change."""
    raw = _raw(spark, data_dir, "permit_filings")
    default, recovered = (panels.permit_counts(cleaning.clean_permits(raw, date_formats=more)) for more in ((), formats))
    return panels.panel_comparison(default, recovered, "recovered")


def late_filing_revisions(spark: SparkSession, data_dir: str, months: Sequence[int] = (0, 3, 6, 12, 24)) -> DataFrame:
    """How late filings change each district's yearly permits and label, to tell when a label can be trusted."""
    return revisions.late_filing_revisions(_raw(spark, data_dir, "permit_filings"), months)


def permit_panel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """What filings without a borough, district or building add to the permit panel once repaired."""
    return revisions.permit_panel_repair(_raw(spark, data_dir, "permit_filings"), _raw(spark, data_dir, "tax_lots"))


def cleaning_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and shares of the derived flags."""
    pipe = DistrictPipeline(spark, data_dir)

    def total(df: DataFrame, flag: str, col: str) -> DataFrame:
        return df.agg(F.sum(col).cast("long").alias("n_flagged"), F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(flag).alias("flag"),
            F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged"),
            "n_rows",
            F.when(F.col("n_rows") > 0, F.coalesce("n_flagged", F.lit(0)) * 100.0 / F.col("n_rows")).alias("pct_flagged"),
        )

    return (
        total(pipe.clean_permits, "new_building", "is_new_building")
        .unionByName(total(pipe.clean_lots, "vacant_lot", "is_vacant"))
        .unionByName(total(pipe.lots_with_proximity, "near_transit", "within_800m_subway"))
        .unionByName(total(pipe.feature_table, "high_development", "high_development"))
    )


# ---------------------------------------------------------------- stage hand-over


@published
def csv_stage_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean permit table as a headered CSV stage and read it back with its schema."""
    path = os.path.join(new_run_dir(spark, "csv-stage"), "clean_permits_csv")
    write_csv_stage(clean_permits(spark, data_dir), path)
    return read_csv_stage(spark, path, CLEAN_PERMITS)


# ---------------------------------------------------------------- clustering


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.standardize_features(_features(spark, data_dir))


def kmeans_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = DistrictPipeline(spark, data_dir)
    clusters = exploration.kmeans_districts(pipe.feature_table)
    return pipe.written("cluster_assignments", clusters)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.kmeans_sweep(spark, _features(spark, data_dir))


def borough_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.borough_silhouette(_features(spark, data_dir))


def pca_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.pca_districts(_features(spark, data_dir))


def district_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering part of the exploration step end to end; its tables are written under a run folder."""
    return exploration.district_clustering(spark, _features(spark, data_dir), new_run_dir(spark, "clustering"))


# ---------------------------------------------------------------- modelling


def one_hot_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    categories = modeling_ops.one_hot_categories(features, "borough")
    return modeling_ops.one_hot_long(features, modeling.KEY, "borough", categories)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_features(_features(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = modeling.model_features(_features(spark, data_dir))
    return modeling_ops.stratified_holdout(matrix, modeling.KEY, modeling.LABEL).select(*modeling.KEY, modeling.LABEL, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = modeling.model_features(_features(spark, data_dir))
    return modeling_ops.stratified_folds(matrix, modeling.KEY, modeling.LABEL).select(*modeling.KEY, modeling.LABEL, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling_ops.class_weights(modeling.model_features(_features(spark, data_dir)), modeling.LABEL)


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_table(_features(spark, data_dir), ["Logistic Regression"])


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_table(_features(spark, data_dir), ["Random Forest"])


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_table(_features(spark, data_dir), ["Gradient Boosting"])


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.cross_validate(_features(spark, data_dir))


@published
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = DistrictPipeline(spark, data_dir)
    return pipe.written("feature_importance", modeling.feature_importance(spark, pipe.feature_table))


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts will be in the top quartile next year, with the latest known year forecast as a check."""
    return modeling.next_year_forecast(_features(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the development model loses without each feature."""
    return modeling.feature_ablation(_features(spark, data_dir))


def score_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.score_districts(_features(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling step end to end, best model first; its tables are written under a run folder and published."""
    compared = modeling.model_comparison(spark, _features(spark, data_dir), new_run_dir(spark, "modelling"))
    return modeling.best_first(publish(compared, "model_comparison"))


def model_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of error each trained model makes, on both feature sets."""
    return modeling.confusion_matrices(_features(spark, data_dir))


# ---------------------------------------------------------------- districts, classes and vacant land


def permit_lag_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.permit_lag_by_district(
        _permits(spark, data_dir, "borough", "community_board", "permit_year", "approval_lag_days")
    )


def sales_volume_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_volume_by_class(_sales(spark, data_dir))


def vacant_land_supply(spark: SparkSession, data_dir: str, radius_m: float = 800.0) -> DataFrame:
    lots = cleaning.lots_before_caps(_raw(spark, data_dir, "tax_lots"), keep_undated_vacant=True)
    return reports.vacant_land_supply(transit.transit_proximity(lots, _stations(spark, data_dir), radius_m))


def transit_access_change(spark: SparkSession, data_dir: str, radius_m: float = 800.0) -> DataFrame:
    """What the stations of the busiest line add to transit access, as if they were new."""
    stations = _stations(spark, data_dir)
    new_stops = transit.busiest_line_stops(stations)
    return transit.transit_access_change(_lots(spark, data_dir), stations, new_stops, radius_m)


def parcel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was filed and sold on every tax lot; the counts without a lot are published as `parcel_matches`."""
    history, matches = parcels.parcel_history(
        _raw(spark, data_dir, "tax_lots"), cleaning.clean_permits(_raw(spark, data_dir, "permit_filings")), _sales(spark, data_dir)
    )
    publish(matches, "parcel_matches")
    return history


def permit_hotspots(spark: SparkSession, data_dir: str, cell_m: float = 800.0) -> DataFrame:
    """Where filings cluster on a grid; the counts without a lot are published as `hotspot_matches`."""
    permits = publish(_permits(spark, data_dir, "borough", "block", "lot", "permit_year"), "placed_permits")
    scores, matches = hotspots.permit_hotspots(permits, _lots(spark, data_dir), cell_m)
    publish(matches, "hotspot_matches")
    return scores


def neighborhood_merge_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How spellings of a neighborhood that are counted apart distort borough prices."""
    merged = publish(panels.sales_panel(panels.merged_spellings(_sales(spark, data_dir))), "merged_sales_panel")
    return panels.neighborhood_merge_effect(sales_panel(spark, data_dir), merged)


# ---------------------------------------------------------------- the exploration step


def exploration_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every exploration report once over one set of written stages; write each under a run folder.

    Returns one row per report with its row count and location.
    """
    return write_exploration_reports(DistrictPipeline(spark, data_dir), new_run_dir(spark, "exploration"))


def write_exploration_reports(pipe: DistrictPipeline, out_dir: str) -> DataFrame:
    """Write every exploration report of a pipeline's stages under `out_dir`."""
    spark, features = pipe.spark, pipe.feature_table
    correlations = reports.feature_correlations(features)
    numeric = profiling.numeric_columns(features, exclude=("borough", "community_board"))
    built = {
        "dataset_summary": profiling.table_summary(features, "high_development", "permit_year", "borough"),
        "describe_features": profiling.describe_numeric(features, numeric, bounded=True),
        "null_profile": profiling.null_profile(features, "feature_table"),
        "class_balance": reports.class_balance(features),
        "target_rate_by_borough": reports.target_rate_by(features, "borough"),
        "monthly_permit_series": monthly_counts(pipe.clean_permits, "filing_date", "permit_type", "permits"),
        "permits_by_borough_year": reports.permits_by_borough_year(pipe.clean_permits),
        "permits_by_type_year": reports.permits_by_type_year(pipe.clean_permits),
        "borough_comparison": reports.borough_comparison(features),
        "land_use_top": reports.land_use_top(pipe.clean_lots),
        "vacancy_by_borough": reports.vacancy_by_borough(pipe.clean_lots),
        "permits_by_transit_band": reports.permits_by_transit_band(spark, features),
        "target_rate_by_transit_zone": reports.target_rate_by_transit_zone(features),
        "distance_vs_permits": reports.distance_vs_permits(features),
        "price_trend": reports.price_trend(pipe.clean_sales),
        "price_histogram": reports.price_histogram(spark, pipe.clean_sales),
        "appreciation_vs_permits": reports.appreciation_vs_permits(features),
        "feature_correlations": correlations,
        "target_correlations": reports.target_correlations(correlations),
    }
    manifest = []
    for name, df in built.items():
        path = os.path.join(out_dir, name)
        write_stage(df, path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    clustered = exploration.district_clustering(spark, features, os.path.join(out_dir, "clustering"))
    write_stage(clustered, os.path.join(out_dir, "district_clustering"))
    manifest.append(("district_clustering", spark.read.parquet(os.path.join(out_dir, "district_clustering")).count(), os.path.join(out_dir, "district_clustering")))
    return spark.createDataFrame(manifest, "report string, n_rows bigint, path string")
