"""Whitening of embeddings: uncorrelated coordinates of variance one along the main directions.

Identical vectors are grouped first. Each distinct one counts once, or as often as it occurs, in a covariance
that is summed up from one matrix product per task, and is whitened once for all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.llm.tables import join_groups, stored


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _added_up(vectors: DataFrame, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of an array that ``part`` makes of a block of vectors ``x`` and their ``weight``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch["x"], size), batch["weight"].to_numpy()).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    sums = vectors.select("x", "weight").mapInArrow(partial, f"cell long, value {kind}")
    return np.array([row.value for row in sums.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight n, weighted sums S and covariance (divisor n) of the arrays ``x`` with their ``weight``.

    Arrays must be of one length. Rows are centred as (n * x - S) / n before they are multiplied, so values far
    from zero lose no digits; whole numbers are summed up exactly.
    """
    kind = dict(vectors.dtypes)["x"][len("array<") : -1]
    n, least, size = vectors.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != size:
        raise ValueError(f"vectors have from {least} to {size} entries")
    sums = _added_up(vectors, kind, lambda x, weight: weight @ x, size)

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred * weight[:, None]).T @ centred

    return n, sums, _added_up(vectors, "double", products, size).reshape(size, size) / n


def _exact_squares(x: np.ndarray) -> np.ndarray:
    """Sum of squares of each row of whole numbers; an error if one doesn't fit 64 bits."""
    safe = np.abs(x).max(initial=0) < (2**63 / x.shape[1]) ** 0.5
    return np.square(x if safe else x.astype(object)).sum(axis=1)


def whiten(vectors: DataFrame, components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """Replace the vector ``x`` of every row by its whitened coordinates along the main components.

    ``x`` is an array of longs, of one length in all rows; rows where it is null or empty are left out. The
    covariance counts each distinct vector once, or with ``weigh_copies`` as often as it occurs. Returns the
    other columns with ``whitened`` (an array by falling variance, at most ``components`` long), ``n`` (the
    total weight), ``deviation`` (the sum of squares of n * x - S, where S are the weighted sums), ``explained``
    (an array with each component's share of the variance) and ``identity_error`` (the largest difference
    between the covariance of the whitened vectors and the identity); any with these names are replaced.
    Directions without variance are left out, so that equal vectors in all rows give empty arrays.
    """
    added = ("whitened", "n", "deviation", "explained", "identity_error")
    rows = vectors.where(F.size("x") > 0).select(
        F.struct(*(name for name in vectors.columns if name not in ("x", *added))).alias("row"),
        "x",
        *(F.xxhash64(F.lit(seed), "x").alias(name) for seed, name in enumerate(("low", "high"))),
    )
    distinct = stored(rows.groupBy("low", "high", "x").agg(F.count("*").alias("copies")), "distinct-vectors")
    fit = distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    if fit.isEmpty():
        n, sums, spread = 0, np.zeros(1), np.zeros((1, 1))
    else:
        n, sums, spread = covariance(fit)
    values, directions = np.linalg.eigh(spread)
    order = np.argsort(-values)[:components]
    order = order[values[order] > len(values) * np.finfo(float).eps * values.max()]
    scale = directions[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * _matrix(batch["x"], len(sums)) - sums
            found = (centred / n) @ scale
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            columns = {name: batch[name] for name in ("low", "high", "copies", "weight")}
            columns["deviation"] = pa.array(_exact_squares(centred), pa.int64())
            yield pa.record_batch(columns | {"whitened": pa.ListArray.from_arrays(ends, found.ravel())})

    schema = "low long, high long, copies long, weight long, deviation long, whitened array<double>"
    whitened = stored(fit.mapInArrow(project, schema), "whitened-vectors")
    error = 0.0
    if len(order):
        found = covariance(whitened.select(F.col("whitened").alias("x"), "weight"))[2]
        error = float(np.abs(found - np.eye(len(order))).max())
    joined = join_groups(rows.drop("x"), whitened.drop("weight"), ["low", "high"], "copies")
    explained = [float(value) for value in values[order] / max(np.trace(spread), np.finfo(float).tiny)]
    return joined.select(
        "row.*",
        "whitened",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
