"""Nearest-neighbour join on planar points.

Two physical strategies, chosen by a size check on the right (station) side:

* **Broadcast kernel** (right side up to `max_broadcast_rows`): the right
  points are collected once (their number has been checked) and shipped with a
  Python function that computes every distance of an Arrow batch of left
  points with NumPy in blocks. The left side is never shuffled, so the work is
  one narrow stage however many lots there are. (Spark's higher-order array
  functions express the same scan but evaluate their lambdas interpreted, which
  is tens of times slower for 500+ points per row.)
* **Grid cells** (right side larger): both sides are keyed by square cells; a
  left point is joined to the stations of its own and the eight neighbouring
  cells. A match at distance d <= cell size is final, because any closer
  station would lie in those nine cells. Unresolved points retry with cells
  twice as large, so there is no distance limit. The equi-join on cell keys is
  a normal shuffle join that adaptive execution can split when a cell is hot.

Both strategies return every right point at the minimum distance (ties give
several rows) and keep left rows with no right point at all (null match).
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from districtlens.config import LambertConic
from districtlens.functions.geometry import project_lambert

# The NumPy kernels run in Python workers; ship this module's code with them so the
# workers need only NumPy, pandas and PyArrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_BROADCAST_ROWS = 200_000
DEFAULT_START_CELL = 5_000.0
KERNEL_CHUNK = 2048


def with_planar(df: DataFrame, lon: str, lat: str, x: str = "x_ft", y: str = "y_ft", proj: LambertConic | None = None) -> DataFrame:
    """Add planar coordinates projected from longitude/latitude degrees."""
    px, py = project_lambert(F.col(lon), F.col(lat), proj)
    return df.withColumns({x: px, y: py})


def nearest_neighbors(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_cols: Sequence[str],
    x: str = "x_ft",
    y: str = "y_ft",
    dist_col: str = "dist",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    start_cell: float = DEFAULT_START_CELL,
    ties: bool = True,
) -> DataFrame:
    """For each left row, the right row(s) at the smallest planar distance.

    Returns `left_key`, `right_cols` and `dist_col`.
    """
    left_key, right_cols = list(left_key), list(right_cols)
    n_right = right.count()
    if n_right <= max_broadcast_rows:
        return _broadcast_nearest(left, right, left_key, right_cols, x, y, dist_col, ties)
    return _grid_nearest(left, right, left_key, right_cols, x, y, dist_col, start_cell, ties)


def with_nearest_distance(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    x: str = "x_ft",
    y: str = "y_ft",
    dist_col: str = "dist",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    start_cell: float = DEFAULT_START_CELL,
) -> DataFrame:
    """Every left row once, with all its columns and the distance to its nearest right point.

    In the broadcast case this is one narrow stage over the left partitions
    (no shuffle), and only the two coordinates pass through the Arrow batches.
    In the grid case the distances are joined back on `left_key`, which must be unique.
    """
    left_key = list(left_key)
    n_right = right.count()
    if n_right <= max_broadcast_rows:
        sx, sy, _ = _collect_points(right, x, y, [])
        return left.withColumn(dist_col, _distance_to_nearest(sx, sy)(F.col(x), F.col(y)))
    dists = _grid_nearest(left, right, left_key, [], x, y, dist_col, start_cell, ties=False)
    return left.join(dists, left_key, "left")


def _collect_points(right: DataFrame, x: str, y: str, right_cols: list[str]):
    """The size-checked right side as coordinate arrays plus its attribute rows, in a fixed order."""
    order = right_cols or [x, y]
    rows = right.select(x, y, *right_cols).orderBy(*order).collect()
    sx = np.array([r[0] for r in rows], dtype="float64")
    sy = np.array([r[1] for r in rows], dtype="float64")
    return sx, sy, [(i, *r[2:]) for i, r in enumerate(rows)]


def _nearest_block(sx, sy, lx, ly):
    """Squared distances of a block of left points to every right point, and each row's minimum."""
    dx = sx[None, :] - lx[:, None]
    dy = sy[None, :] - ly[:, None]
    d2 = dx * dx + dy * dy
    with np.errstate(invalid="ignore"):
        best = d2.min(axis=1) if d2.shape[1] else np.full(len(lx), np.nan)
    return d2, best


def _distance_to_nearest(sx, sy, chunk: int = KERNEL_CHUNK):
    """Column function of two coordinates: distance to the nearest right point (null if none)."""

    @F.arrow_udf(DoubleType())
    def distance(px: pa.Array, py: pa.Array) -> pa.Array:
        lx, ly = (p.to_numpy(zero_copy_only=False).astype("float64") for p in (px, py))
        best = np.full(len(lx), np.nan)
        for s in range(0, len(lx), chunk):
            best[s : s + chunk] = _nearest_block(sx, sy, lx[s : s + chunk], ly[s : s + chunk])[1]
        return pa.array(np.sqrt(best), mask=np.isnan(best))

    return distance


def _winners_kernel(sx, sy, key: list[str], x: str, y: str, chunk: int = KERNEL_CHUNK):
    """Per Arrow batch: one row per (left key, nearest right index) with the squared distance.

    Ties give one row each; a left point with no right point gives index -1.
    """

    def run(batches):
        for pdf in batches:
            lx = pdf[x].to_numpy(dtype="float64", na_value=np.nan)
            ly = pdf[y].to_numpy(dtype="float64", na_value=np.nan)
            parts = []
            for s in range(0, len(pdf), chunk):
                d2, best = _nearest_block(sx, sy, lx[s : s + chunk], ly[s : s + chunk])
                r, c = np.nonzero(d2 == best[:, None])
                none = np.flatnonzero(np.isnan(best))
                rows = np.concatenate([r, none])
                sel = pdf.iloc[rows + s][key].reset_index(drop=True)
                sel["_sidx"] = np.concatenate([c, np.full(len(none), -1)]).astype("int64")
                sel["_d2"] = pd.array(np.concatenate([best[r], np.full(len(none), np.nan)]), dtype="Float64")
                parts.append(sel)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return run


def _broadcast_nearest(left, right, left_key, right_cols, x, y, dist_col, ties):
    """Nearest right points by a vectorised NumPy kernel over Arrow batches of the left side.

    The right side has passed the size check; its coordinates travel with the
    function (a broadcast), and each left partition is processed where it lies.
    """
    sx, sy, attrs = _collect_points(right, x, y, right_cols)
    spark = left.sparkSession
    key_fields = [left.schema[k] for k in left_key]
    schema = StructType(key_fields + [StructField("_sidx", LongType()), StructField("_d2", DoubleType(), True)])
    pairs = left.select(*left_key, x, y).mapInPandas(_winners_kernel(sx, sy, left_key, x, y), schema)
    right_schema = StructType([StructField("_sidx", LongType())] + [right.schema[c] for c in right_cols])
    table = spark.createDataFrame(attrs, right_schema) if attrs else spark.createDataFrame([], right_schema)
    joined = pairs.join(F.broadcast(table), "_sidx", "left")
    out = joined.select(*left_key, *right_cols, F.sqrt("_d2").cast(DoubleType()).alias(dist_col))
    if not ties:
        return out.select(*left_key, dist_col).dropDuplicates(left_key)
    return out


def _grid_nearest(left, right, left_key, right_cols, x, y, dist_col, start_cell, ties):
    from districtlens.session import cut_lineage

    pending = left.select(*left_key, F.col(x).alias("_lx"), F.col(y).alias("_ly"))
    stations = right.select(F.col(x).alias("_x"), F.col(y).alias("_y"), *right_cols)
    both = stations.select("_x", "_y").unionByName(pending.select(F.col("_lx").alias("_x"), F.col("_ly").alias("_y")))
    extent = both.agg(
        (F.max("_x") - F.min("_x")).alias("w"), (F.max("_y") - F.min("_y")).alias("h")
    ).first()
    cell = float(start_cell)
    resolved: list[DataFrame] = []
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    while True:
        # Once one cell is wider than all points together, the nine-cell search is exhaustive.
        final = cell > max(extent["w"] or 0.0, extent["h"] or 0.0) + 1.0
        s = stations.withColumns({"_cx": F.floor(F.col("_x") / cell), "_cy": F.floor(F.col("_y") / cell)})
        probes = pending.withColumn("_o", F.explode(offsets)).withColumns(
            {
                "_cx": F.floor(F.col("_lx") / cell) + F.col("_o.dx"),
                "_cy": F.floor(F.col("_ly") / cell) + F.col("_o.dy"),
            }
        )
        cand = probes.join(s, ["_cx", "_cy"]).withColumn(
            "_d2",
            (F.col("_x") - F.col("_lx")) * (F.col("_x") - F.col("_lx"))
            + (F.col("_y") - F.col("_ly")) * (F.col("_y") - F.col("_ly")),
        )
        best = cand.groupBy(*left_key).agg(F.min("_d2").alias("_best"))
        ok_best = best if final else best.where(F.sqrt("_best") <= F.lit(cell))
        ok_best = cut_lineage(ok_best)
        if ties:
            hits = cand.join(ok_best, left_key).where(F.col("_d2") == F.col("_best")).select(
                *left_key, *right_cols, F.sqrt("_best").cast(DoubleType()).alias(dist_col)
            )
        else:
            hits = ok_best.select(*left_key, F.sqrt("_best").cast(DoubleType()).alias(dist_col))
        resolved.append(hits)
        pending = cut_lineage(pending.join(ok_best.select(*left_key), left_key, "left_anti"))
        if final or pending.limit(1).count() == 0:
            break
        cell *= 2.0
    if final:
        # Left rows with no station at all keep a null match.
        none = pending.select(*left_key, *[F.lit(None).alias(c) for c in (right_cols if ties else [])], F.lit(None).cast(DoubleType()).alias(dist_col))
        resolved.append(none)
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
