"""Generic row-level cleaning operators: deduplication, filters, caps, imputation, validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.functions.normalize import clip_upper
from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, percentile_table
from districtlens.session import new_run_dir


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key (null equal to null), the row with the smallest `order_col` surviving.

    Written as a hash aggregate of `min(struct(order_col, ...))` rather than a
    `row_number` window: the aggregate combines map-side, so a hot key (such as
    a placeholder building id on a tenth of all rows) is reduced in every task
    before the shuffle instead of landing whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = df.groupBy(*keys).agg(F.min(F.struct(order_col, *others)).alias("_row"))
    return packed.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in [order_col, *others]]).select(
        *df.columns
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column."""
    return df.na.drop(how="any", subset=list(columns))


def first_failed(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule that a row doesn't meet, null if it meets all; an unknown result counts as not met."""
    return F.coalesce(*(F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in rules))


def within_box(lat: Column, lon: Column, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> Column:
    """Inclusive bounding-box test; nulls fail."""
    return lat.between(*lat_range) & lon.between(*lon_range)


def cap_at_quantile(
    df: DataFrame, columns: Sequence[str], q: float, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Cap each column at its own exact global `q`-quantile; nulls stay null.

    The thresholds come from one distributed pass and are fixed as literals,
    so later jobs on the result do not recompute them.
    """
    thresholds = percentile_table(df, columns, q, max_group_rows=max_group_rows).first()
    return df.select(
        *[
            clip_upper(F.col(c), F.lit(thresholds[c]).cast("double")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, bounded: bool = False
) -> DataFrame:
    """Fill nulls with the column's exact median over all rows; an all-null column stays null."""
    if not columns:
        return df
    medians = percentile_table(df, columns, 0.5, max_group_rows=max_group_rows, bounded=bounded)
    m = medians.select(*[F.col(c).alias(f"_med_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(m))
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_med_{c}").cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def domain_violations(df: DataFrame, value: Column, raw: Column, allowed: Sequence[str]) -> DataFrame:
    """Rows whose normalised `value` is null or outside `allowed`, counted by raw text."""
    bad = value.isNull() | ~value.isin(*allowed)
    return df.where(bad).groupBy(raw.alias("value")).agg(F.count(F.lit(1)).alias("rows"))


class DomainError(ValueError):
    """Raised when a column holds values outside its allowed set."""


def assert_domain(df: DataFrame, value: Column, raw: Column, allowed: Sequence[str], what: str, show: int = 20) -> None:
    """Fail if any row is outside the allowed set.

    All offending values are written as a table with their row counts; the error names its folder, how many
    there are, and the most frequent ones.
    """
    path = new_run_dir(df.sparkSession, "domain-violations")
    domain_violations(df, value, raw, allowed).write.parquet(path)
    bad = df.sparkSession.read.parquet(path)
    total = bad.count()
    if total:
        top = bad.orderBy(F.desc("rows"), F.asc_nulls_first("value")).limit(show).collect()
        named = ", ".join(f"{r['value']!r} ({r['rows']} rows)" for r in top)
        raise DomainError(f"{what}: {total} values outside {list(allowed)}, listed in {path}: {named}")
