"""Panel (entity by period) operators: row-over-row change, rolling means, yearly labels, fallbacks.

Windows are always partitioned by the entity, and they run over aggregated
panels (one row per entity and period), so a window partition is one entity's
history, never a fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, exact_percentile


def pct_change(value: str, entity: Sequence[str], order: str) -> Column:
    """Change over the entity's previous row: value / previous - 1.

    Null on the entity's first row and when the previous value is null or 0.
    Previous means previous row, whatever the gap in `order`.
    """
    w = Window.partitionBy(*entity).orderBy(order)
    prev = F.lag(F.col(value)).over(w)
    return F.when(prev != 0, F.col(value) / prev - 1)


def rolling_mean(value: str, entity: Sequence[str], order: str, rows: int = 3) -> Column:
    """Mean over this row and up to `rows - 1` previous rows of the entity (one row is enough)."""
    w = Window.partitionBy(*entity).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(F.col(value)).over(w)


def label_top_quantile(
    df: DataFrame,
    value: str,
    period: str,
    q: float = 0.75,
    label: str = "high_development",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    bounded: bool = False,
) -> DataFrame:
    """Add `label` = 1 when `value` is at least its period's exact interpolated `q`-quantile.

    Ties at the threshold are all 1; rows whose period or value is null get 0.
    The per-period thresholds are a small table joined back on the period.
    """
    thresholds = exact_percentile(
        df, value, q, by=[period], alias="_threshold", max_group_rows=max_group_rows, bounded=bounded
    )
    joined = df.join(F.broadcast(thresholds), on=period, how="left")
    flag = F.when(F.col(value) >= F.col("_threshold"), 1).otherwise(0).cast(IntegerType())
    return joined.withColumn(label, flag).drop("_threshold").select(*df.columns, label)


def latest_non_null(df: DataFrame, entity: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Per entity, each column's value at the latest `order` where that column is non-null.

    Columns are resolved independently, so one row can mix periods; a column
    null in every period stays null. `max_by` over a null-masked ordering key
    is an ordinary hash aggregate (partial, then final).
    """
    return df.groupBy(*entity).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    )


def month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Every month end from the month of the earliest to the latest `date_col`; empty input gives no rows."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(
        F.explode(
            F.sequence(F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))


def monthly_counts(df: DataFrame, date_col: str, count_col: str, alias: str = "permits") -> DataFrame:
    """Count of non-null `count_col` per calendar month of `date_col`, empty months as 0."""
    dated = df.where(F.col(date_col).isNotNull())
    counts = dated.groupBy(F.last_day(F.to_date(date_col)).alias("month_end")).agg(F.count(count_col).alias(alias))
    spine = month_spine(dated, date_col)
    return (
        spine.join(counts, "month_end", "left")
        .select("month_end", F.coalesce(F.col(alias), F.lit(0)).cast("long").alias(alias))
    )
