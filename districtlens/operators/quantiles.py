"""Exact and approximate quantiles, global or per group, at any scale.

`exact_percentile` returns the linearly interpolated quantile (the pandas and
Spark `percentile` definition: p75 of 1, 2, 3, 10 is 4.75). Spark's built-in
`percentile` keeps every distinct value of a group in one task, which is fine
for small groups but not for a group holding a third of a 100 TB table. So:

* groups up to `max_group_rows` values go straight to `percentile`;
* larger groups, and only those, are narrowed first. Their few bounds are sent
  to the values, which are never shuffled by group. Each round, a mergeable
  `percentile_approx` sketch over a grid of probabilities brackets the target
  ranks, one counting pass checks the bracket and the rows outside it are
  dropped. A round shrinks a group by about `grid / 3`, so three rounds take
  10^12 values to a few thousand. The survivors are ranked exactly with a
  window over the bracket's distinct values only.

All passes are distributed aggregations with map-side combine; nothing passes
through the driver but one small row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from districtlens.session import cut_lineage, stored

DEFAULT_MAX_GROUP_ROWS = 1_000_000
DEFAULT_GRID = 1000
MAX_ROUNDS = 8


def _key_filter(by: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return cond


def exact_percentile(
    df: DataFrame,
    value_col: str,
    q: float,
    by: Sequence[str] = (),
    alias: str | None = None,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    grid: int = DEFAULT_GRID,
    bounded: bool = False,
) -> DataFrame:
    """Exact interpolated `q`-quantile of the non-null values of `value_col`.

    Returns one row per group of `by` (groups with a null key or no non-null
    value are absent). With no `by`, returns exactly one row, null when there
    is no value.

    `bounded=True` declares that groups are small by construction (for
    example one row per district and year, whatever the size of the raw
    feeds); the size check is skipped and the result stays lazy.
    """
    alias = alias or value_col
    by = list(by)
    vals = df.select(*by, F.col(value_col).cast(DoubleType()).alias("_v")).where(
        F.col("_v").isNotNull() & _key_filter(by)
    )
    if bounded:
        largest = None
    else:
        sizes = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        largest = sizes.agg(F.max("_n").alias("m")).first()["m"]
    if largest is None or largest <= max_group_rows:
        # A global aggregate over no rows still yields one (null) row.
        return vals.groupBy(*by).agg(F.percentile("_v", F.lit(q)).alias(alias))
    # Several passes follow: they read the values alone instead of computing them again from the source.
    vals = stored(vals, "quantile-values")
    sizes = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    if not by:
        return _narrowed_percentile(vals, sizes, q, by, max_group_rows, grid).select(F.col("_q").alias(alias))
    # Groups above the limit number at most all rows / max_group_rows, so their keys fit a broadcast.
    large = cut_lineage(sizes.where(F.col("_n") > max_group_rows))
    keys = F.broadcast(large.select(*by))
    small = vals.join(keys, by, "left_anti").groupBy(*by).agg(F.percentile("_v", F.lit(q)).alias(alias))
    narrowed = _narrowed_percentile(vals.join(keys, by, "left_semi"), large, q, by, max_group_rows, grid)
    return small.unionByName(narrowed.withColumnRenamed("_q", alias))


def _narrowed_percentile(
    vals: DataFrame, sizes: DataFrame, q: float, by: list[str], max_group_rows: int, grid: int
) -> DataFrame:
    pos = F.lit(q) * (F.col("_n") - 1)
    state = sizes.select(
        *by,
        "_n",
        F.floor(pos).cast("long").alias("_r1"),
        F.least(F.floor(pos).cast("long") + 1, F.col("_n") - 1).alias("_r2"),
        (pos - F.floor(pos)).alias("_frac"),
        F.lit(0).cast("long").alias("_off"),
        F.col("_n").alias("_c"),
        F.lit(False).alias("_stuck"),
    )
    state = cut_lineage(state)
    cand = vals
    probs = [i / grid for i in range(grid + 1)]
    accuracy = max(10 * grid, 10000)
    key = [F.col(k) for k in by]
    for _ in range(MAX_ROUNDS):
        big = state.where((F.col("_c") > max_group_rows) & ~F.col("_stuck"))
        if big.limit(1).count() == 0:
            break
        big_keys = big.select(*by, "_r1", "_r2", "_off", "_c")
        sketch = (
            cand.join(F.broadcast(big_keys.select(*by)), by, "left_semi") if by else cand
        ).groupBy(*key).agg(F.percentile_approx("_v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_grid"))
        lo_idx = F.greatest(F.floor((F.col("_r1") - F.col("_off")) * grid / F.col("_c")) - 2, F.lit(0))
        hi_idx = F.least(F.ceil((F.col("_r2") - F.col("_off") + 1) * grid / F.col("_c")) + 2, F.lit(grid))
        bracket = big_keys.join(sketch, by) if by else big_keys.crossJoin(sketch)
        bracket = bracket.select(
            *by,
            F.element_at("_grid", (lo_idx + 1).cast("int")).alias("_lo"),
            F.element_at("_grid", (hi_idx + 1).cast("int")).alias("_hi"),
        )
        bracket = cut_lineage(bracket)
        tagged = cand.join(F.broadcast(bracket), by, "left") if by else cand.crossJoin(bracket)
        counts = tagged.where(F.col("_lo").isNotNull()).groupBy(*key).agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if(F.col("_v").between(F.col("_lo"), F.col("_hi"))).alias("_inside"),
            F.first("_lo").alias("_lo"),
            F.first("_hi").alias("_hi"),
        )
        upd = state.join(counts, by, "left") if by else state.crossJoin(counts)
        ok = (
            F.col("_below").isNotNull()
            & (F.col("_off") + F.col("_below") <= F.col("_r1"))
            & (F.col("_off") + F.col("_below") + F.col("_inside") > F.col("_r2"))
            & (F.col("_inside") < F.col("_c"))
        )
        state = cut_lineage(
            upd.select(
                *by, "_n", "_r1", "_r2", "_frac",
                F.when(ok, F.col("_off") + F.col("_below")).otherwise(F.col("_off")).alias("_off"),
                F.when(ok, F.col("_inside")).otherwise(F.col("_c")).alias("_c"),
                (F.col("_stuck") | (F.col("_below").isNotNull() & ~ok)).alias("_stuck"),
                F.when(ok, F.col("_lo")).alias("_lo"),
                F.when(ok, F.col("_hi")).alias("_hi"),
            )
        )
        keep = state.select(*by, "_lo", "_hi")
        joined = cand.join(F.broadcast(keep), by, "left") if by else cand.crossJoin(keep)
        cand = cut_lineage(
            joined.where(F.col("_lo").isNull() | F.col("_v").between(F.col("_lo"), F.col("_hi"))).select(*by, "_v")
        )
        state = state.drop("_lo", "_hi")
    # Exact pick among the remaining candidates: distinct values with counts, ranked per group.
    distinct_vals = cand.groupBy(*key, F.col("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*key).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct_vals.withColumn("_cum", F.sum("_cnt").over(w))
    ranked = ranked.join(F.broadcast(state), by) if by else ranked.crossJoin(state)
    first_rank = F.col("_off") + F.col("_cum") - F.col("_cnt")
    last_rank = F.col("_off") + F.col("_cum") - 1
    picked = ranked.groupBy(*key).agg(
        F.max(F.when((first_rank <= F.col("_r1")) & (last_rank >= F.col("_r1")), F.col("_v"))).alias("_v1"),
        F.max(F.when((first_rank <= F.col("_r2")) & (last_rank >= F.col("_r2")), F.col("_v"))).alias("_v2"),
        F.first("_frac").alias("_frac"),
    )
    return picked.select(*by, (F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1"))).alias("_q"))


def percentile_table(
    df: DataFrame,
    columns: Sequence[str],
    q: float,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    bounded: bool = False,
) -> DataFrame:
    """One-row DataFrame with the global exact `q`-quantile of each column (null when all null)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast(DoubleType()).alias("_val")) for c in columns])
        ).alias("_p")
    ).select("_p._col", "_p._val")
    per_col = exact_percentile(long, "_val", q, by=["_col"], alias="_q", max_group_rows=max_group_rows, bounded=bounded)
    return per_col.agg(
        *[F.max(F.when(F.col("_col") == F.lit(c), F.col("_q"))).alias(c) for c in columns]
    )


def approx_percentile(
    df: DataFrame,
    value_col: str,
    q: float,
    by: Sequence[str] = (),
    alias: str | None = None,
    relative_rank_error: float = 1e-3,
) -> DataFrame:
    """Approximate quantile whose rank is within `relative_rank_error * n` of the exact one.

    Uses Spark's mergeable Greenwald-Khanna sketch; its rank error is at most
    n / accuracy, so accuracy is set ten times tighter than asked.
    """
    alias = alias or value_col
    accuracy = int(max(10000, 10 / relative_rank_error))
    agg = F.percentile_approx(F.col(value_col).cast(DoubleType()), F.lit(q), accuracy).alias(alias)
    by = list(by)
    if not by:
        return df.agg(agg)
    return df.where(_key_filter(by)).groupBy(*by).agg(agg)
