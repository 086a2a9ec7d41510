"""Profiling and data-quality operators.

Each profile is one aggregation pass over its table (conditional counts and
moments computed together), then reshaped on the single result row inside
Spark with `explode`; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from districtlens.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, exact_percentile


def _explode_structs(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null cells per column, with the share of the table's rows; every row counts."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows")).otherwise(F.lit(0.0)).alias("null_share"),
        )
        for i, c in enumerate(cols)
    ]
    return _explode_structs(agg, structs)


def parse_outcomes(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """Per coerced column: values missing (null text), failing to parse, and parsing.

    `rules` maps a raw column name to its parsed expression.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, parsed) in enumerate(rules.items()):
        raw = F.col(c)
        aggs += [
            F.count_if(raw.isNull()).alias(f"_m{i}"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"_f{i}"),
            F.count_if(parsed.isNotNull()).alias(f"_p{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"_m{i}").alias("n_missing"),
            F.col(f"_f{i}").alias("n_failed"),
            F.col(f"_p{i}").alias("n_parsed"),
        )
        for i, c in enumerate(rules)
    ]
    return _explode_structs(agg, structs)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def unpivot_values(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (column name, value as double) of the given columns."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(DoubleType()).alias(value)) for c in columns])).alias("_p")
    ).select(f"_p.{name}", f"_p.{value}")


def describe_numeric(
    df: DataFrame, columns: Sequence[str], max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, bounded: bool = False
) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column over its non-null values."""
    long = unpivot_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    out = moments
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        out = out.join(exact_percentile(long, "value", q, by=["column_name"], alias=name, max_group_rows=max_group_rows, bounded=bounded), "column_name", "left")
    return out.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair (a later than b in `columns`), each over its own complete rows.

    Every row is expanded to one (pair, a, b) entry per pair, then one grouped
    aggregate computes each pair's co-moments: `regr_sxy`, `regr_sxx` and
    `regr_syy` skip entries where either side is null, so each pair uses its
    own complete rows. A constant column or fewer than two rows gives null,
    never a division error. The grouped form keeps the generated code small
    however many pairs there are.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b).alias("feature_b"),
                F.col(a).cast(DoubleType()).alias("ya"),
                F.col(b).cast(DoubleType()).alias("xb"),
            )
            for a, b in pairs
        ]
    )
    long = df.select(F.explode(entries).alias("_p")).select("_p.*")
    moments = long.groupBy("feature_a", "feature_b").agg(
        F.regr_count("ya", "xb").alias("n"),
        F.regr_sxy("ya", "xb").alias("sxy"),
        F.regr_sxx("ya", "xb").alias("sxx"),
        F.regr_syy("ya", "xb").alias("syy"),
    )
    raw = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return moments.select(
        "feature_a",
        "feature_b",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)).alias("corr"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"),
    )


def extreme_correlations(corr_with_target: DataFrame, k: int = 5) -> DataFrame:
    """The `k` lowest and `k` highest non-null correlations; a feature in both lists counts as lowest.

    Runs on a table of one row per feature (a few dozen rows).
    """
    rows = corr_with_target.where(F.col("corr").isNotNull())
    asc = Window.orderBy(F.col("corr").asc(), F.col("feature").asc())
    desc = Window.orderBy(F.col("corr").desc(), F.col("feature").desc())
    ranked = rows.withColumn("_lo", F.row_number().over(asc)).withColumn("_hi", F.row_number().over(desc))
    return ranked.where((F.col("_lo") <= k) | (F.col("_hi") <= k)).select(
        "feature", "corr", F.when(F.col("_lo") <= k, F.lit("lowest")).otherwise(F.lit("highest")).alias("side")
    )


def transpose_table(df: DataFrame, key: str, name: str = "column_name", limit: int = 1000) -> DataFrame:
    """Turn a small table of statistics: each column becomes a row called `name`, each value of `key` a column.

    Numbers become doubles; if any column isn't a number, all values become text. Transposing the result by
    `name`, called `key` again, gives the table back. Null or repeated keys, and more than `limit` of them, are errors.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields if f.name != key}
    common = "double" if all(isinstance(kind, NumericType) for kind in kinds.values()) else "string"
    keys = [row[0] for row in df.select(F.col(key).cast("string")).limit(limit + 1).collect()]
    if None in keys or len(set(keys)) < len(keys) or len(keys) > limit:
        raise ValueError(f"{key} must be filled, unique and at most {limit} rows long to become column names")
    cast = df.select(F.col(key).cast("string").alias(key), *(F.col(c).cast(common).alias(c) for c in kinds))
    return cast.unpivot(key, list(kinds), name, "value").groupBy(name).pivot(key, sorted(keys)).agg(F.first("value"))


def table_summary(df: DataFrame, label: str, year: str, group: str) -> DataFrame:
    """One-row summary: size, column types, class balance, year range, distinct groups, null cells."""
    fields = df.schema.fields
    n_numeric = sum(isinstance(f.dataType, NumericType) for f in fields)
    n_text = sum(isinstance(f.dataType, StringType) for f in fields)
    total_nulls = sum((F.count_if(F.col(f.name).isNull()) for f in fields), F.lit(0))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(fields)).alias("n_columns"),
        F.lit(n_numeric).alias("n_numeric_columns"),
        F.lit(n_text).alias("n_text_columns"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.min(year).cast("int").alias("first_year"),
        F.max(year).cast("int").alias("last_year"),
        F.count_distinct(F.col(group)).alias("n_boroughs"),
        total_nulls.cast("long").alias("total_nulls"),
    ).select(
        "n_rows", "n_columns", "n_numeric_columns", "n_text_columns", "n_positive",
        F.when(F.col("n_rows") > 0, F.col("n_positive") / F.col("n_rows")).alias("positive_share"),
        "first_year", "last_year", "n_boroughs", "total_nulls",
    )


def rule_audit(counts_row: DataFrame, job: str, rules: Sequence[str]) -> DataFrame:
    """Turn one row of cumulative counts (`_c0` = input rows, `_ck` after rule k) into audit rows."""
    structs = []
    for k, rule in enumerate(rules, start=1):
        before, after = F.col(f"_c{k - 1}"), F.col(f"_c{k}")
        structs.append(
            F.struct(
                F.lit(job).alias("job"),
                F.lit(k).alias("step"),
                F.lit(rule).alias("rule"),
                before.cast("long").alias("rows_before"),
                after.cast("long").alias("rows_after"),
                (before - after).cast("long").alias("rows_dropped"),
                F.when(before > 0, (before - after) * 100.0 / before).otherwise(F.lit(0.0)).alias("pct_dropped"),
            )
        )
    return _explode_structs(counts_row, structs)
