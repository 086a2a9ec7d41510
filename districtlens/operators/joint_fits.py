"""Many classifiers trained over one table in the same Spark jobs.

Cross-validation, feature sets and ablations fit the same kind of model again and again on parts of one table.
Here every task adds up what all of these fits need from its rows, so a Newton step of all logistic
regressions, or a level of the trees of all boosted models, is one job. One array of sums per partition goes to
the driver, whose size depends on the fits, features and bins and not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from districtlens.session import cut_lineage

Predictor = Callable[[np.ndarray], np.ndarray]
SAVED_ROUNDS = 25  # rounds of boosting after which the margins of all rows are written down


@dataclass(frozen=True)
class Fit:
    """One model to train: the features it may use and the rows it learns from."""

    features: tuple[str, ...]
    train: Column


class Block(NamedTuple):
    """Rows of one partition: hash of the key, label, all features, which fits each row trains, and margins so far."""

    key: np.ndarray
    label: np.ndarray
    inputs: np.ndarray
    train: np.ndarray
    margin: np.ndarray | float = 0.0


@dataclass(frozen=True)
class Task:
    """A table prepared for several fits."""

    rows: DataFrame
    blocks: RDD
    features: tuple[str, ...]
    fits: tuple[Fit, ...]

    @property
    def used(self) -> np.ndarray:
        """Whether each fit uses each feature."""
        return np.array([[name in fit.features for name in self.features] for fit in self.fits])


def _block(rows: Iterator[Row]) -> Iterator[Block]:
    found = [np.array(column) for column in zip(*rows, strict=True)]
    if found:
        key, label, inputs, train = found
        yield Block(key.astype(np.int64).view(np.uint64), label.astype(float), inputs.astype(float), train)


def prepare(table: DataFrame, key: Sequence[str], label: str, fits: Sequence[Fit]) -> Task:
    """Pack the features and training marks of all fits; ``label`` is 0 or 1 and ``key`` tells the rows apart.

    The table should have its rows in a set order in set partitions, so that the same seed gives the same models.
    """
    features = tuple(dict.fromkeys(name for fit in fits for name in fit.features))
    rows = table.select(
        *key,
        label,
        F.array(*(F.col(name).cast("double") for name in features)).alias("fit_inputs"),
        F.array(*(F.coalesce(fit.train, F.lit(False)) for fit in fits)).alias("fit_rows"),
    )
    rows = cut_lineage(rows)
    blocks = rows.select(F.xxhash64(*key), label, "fit_inputs", "fit_rows").rdd.mapPartitions(_block)
    return Task(rows, blocks.persist(StorageLevel.MEMORY_AND_DISK), features, tuple(fits))


def _summed(blocks: RDD, part: Callable[[Block], np.ndarray]) -> np.ndarray:
    return blocks.map(part).treeReduce(np.add)


def _chances(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


def logistic_regressions(task: Task, strength: float = 1.0, steps: int = 100) -> Predictor:
    """Fit a logistic regression with balanced class weights for each fit by Newton's method.

    Features are standardised on the rows of the fit; those constant there get no weight. The penalty is half the
    sum of squared coefficients over ``strength``, without the intercept.
    """
    used = task.used

    def totals(block: Block) -> np.ndarray:
        train = block.train.astype(float)
        return np.column_stack([train.sum(axis=0), block.label @ train, train.T @ block.inputs])

    found = _summed(task.blocks, totals)
    n, ones, means = found[:, 0], found[:, 1], found[:, 2:] / np.maximum(found[:, :1], 1)

    def squares(block: Block) -> np.ndarray:
        return np.array([block.train[:, k] @ (block.inputs - means[k]) ** 2 for k in range(len(means))])

    spread = np.sqrt(_summed(task.blocks, squares) / np.maximum(n, 1)[:, None])
    varies = used & (spread > 1e-10 * np.abs(means))
    scale = np.where(varies, 1 / np.where(varies, spread, 1), 0)
    weights = n / (2 * np.maximum([n - ones, ones], 1))  # by class and fit
    penalty = np.append(np.full(len(task.features), 1 / strength), 1e-9)

    def design(x: np.ndarray, k: int) -> np.ndarray:
        return np.column_stack([(x - means[k]) * scale[k], np.ones(len(x))])

    def step(block: Block) -> np.ndarray:
        y, out = block.label, []
        for k, own in enumerate(beta):
            z = design(block.inputs, k)
            margin = z @ own
            weight = block.train[:, k] * np.where(y == 1, weights[1, k], weights[0, k])
            p = _chances(margin)
            loss = weight @ (np.logaddexp(0, margin) - y * margin)
            hessian = (z * (weight * p * (1 - p))[:, None]).T @ z
            out.append(np.concatenate([[loss], z.T @ (weight * (p - y)), hessian.ravel()]))
        return np.array(out)

    size = len(penalty)
    beta, last, least = np.zeros((len(used), size)), None, np.full(len(used), np.inf)
    for _ in range(steps):
        sums = _summed(task.blocks, step)
        loss = sums[:, 0] + (penalty * beta**2).sum(axis=1) / 2
        worse = loss > least + 1e-9 * np.abs(least)
        move = np.zeros_like(beta)
        for k in range(len(beta)):
            if worse[k]:
                move[k] = (last[k] - beta[k]) / 2  # the last step went too far
            else:
                gradient = sums[k, 1 : size + 1] + penalty * beta[k]
                move[k] = -np.linalg.solve(sums[k, size + 1 :].reshape(size, size) + np.diag(penalty), gradient)
        last = np.where(worse[:, None], last if last is not None else beta, beta)
        least = np.where(worse, least, loss)
        beta = beta + move
        if np.abs(move).max() < 1e-8:
            break
    return lambda x: np.column_stack([_chances(design(x, k) @ own) for k, own in enumerate(beta)])


class Trees:
    """Some rounds of trees of one depth for several fits, with features cut into bins."""

    def __init__(self, fits: int, rounds: int, depth: int, bins: int) -> None:
        self.depth, self.bins = depth, bins
        self.feature = np.zeros((rounds, fits, 2**depth - 1), np.int16)
        self.cut = np.full(self.feature.shape, bins, np.int16)  # rows up to this bin go left
        self.leaf = np.zeros((rounds, fits, 2**depth))

    def places(self, binned: np.ndarray, turn: int, level: int) -> np.ndarray:
        """Node of every row and fit after ``level`` splits, counted from 0 within the level."""
        fits = np.arange(self.feature.shape[1])
        rows = np.arange(len(binned))[:, None]
        node = np.zeros((len(binned), len(fits)), np.int64)
        for above in range(level):
            at = node + 2**above - 1
            node = 2 * node + (binned[rows, self.feature[turn, fits, at]] > self.cut[turn, fits, at])
        return node

    def margins(self, binned: np.ndarray, turns: int) -> np.ndarray:
        fits = np.arange(self.feature.shape[1])
        total = np.zeros((len(binned), len(fits)))
        for turn in range(turns):
            total += self.leaf[turn, fits, self.places(binned, turn, self.depth)]
        return total


def boosted_trees(
    task: Task,
    rounds: int = 300,
    rate: float = 0.05,
    depth: int = 3,
    share: float = 0.8,
    seed: int = 42,
    bins: int = 32,
    penalty: float = 1.0,
) -> Predictor:
    """Fit gradient-boosted trees on log-loss for each fit, with one job per round and level for all of them.

    Each round draws ``share`` of the rows and of the features of a fit, by the seed and the round alone. Splits
    and leaves follow second-order gains with an L2 ``penalty``; each side of a split needs a summed curvature of
    one. Features are cut at up to ``bins`` - 1 quantiles of all rows, which involves no labels.
    """
    shares = [i / bins for i in range(1, bins)]
    quantiles = task.rows.agg(*(F.percentile_approx(F.get("fit_inputs", at), shares, 10_000) for at in range(len(task.features)))).first()
    cuts = [np.unique(np.array(found or [], float)) for found in quantiles]

    def binned(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, x[:, at]) for at, cut in enumerate(cuts)])

    used = task.used
    blocks, grown = task.blocks, []

    def with_margins(block: Block) -> Block:
        return block._replace(margin=block.margin + trees.margins(binned(block.inputs), SAVED_ROUNDS))

    def histogram(block: Block) -> np.ndarray:
        """Summed gradients and curvatures by fit, node, feature and bin."""
        columns = binned(block.inputs)
        chance = _chances(block.margin + trees.margins(columns, at_turn))
        drawn = np.random.default_rng([seed, turn]).integers(1 << 63, size=1, dtype=np.uint64)
        mixed = (block.key ^ drawn) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        learns = block.train & (mixed >> np.uint64(11) < share * 2**53)[:, None]
        node = trees.places(columns, at_turn, level)
        size = 2**level * columns.shape[1] * bins
        out = np.empty((len(used), 2, size))
        for k in range(len(used)):
            own = learns[:, k]
            cells = ((node[own, k, None] * columns.shape[1] + np.arange(columns.shape[1])) * bins + columns[own]).ravel()
            p = chance[own, k]
            for at, value in enumerate((p - block.label[own], p * (1 - p))):
                out[k, at] = np.bincount(cells, np.repeat(value, columns.shape[1]), size)
        return out

    for turn in range(rounds):
        at_turn = turn % SAVED_ROUNDS
        if at_turn == 0:
            if turn:
                blocks = blocks.map(with_margins).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.checkpoint()
                blocks.count()
            trees = Trees(len(used), min(SAVED_ROUNDS, rounds - turn), depth, bins)
            grown.append(trees)
        allowed = np.zeros_like(used)
        for k, own in enumerate(used):
            own = np.flatnonzero(own)
            chosen = np.random.default_rng([seed, turn, 1]).permutation(len(own))[: max(int(share * len(own)), 1)]
            allowed[k, own[chosen]] = True
        for level in range(depth):
            sums = _summed(blocks, histogram).reshape(len(used), 2, 2**level, len(task.features), bins)
            left = sums.cumsum(axis=-1)
            total = left[..., -1:]
            right = total - left
            value = [side[:, 0] ** 2 / (side[:, 1] + penalty) for side in (left, right, total)]
            gain = np.where((left[:, 1] >= 1) & (right[:, 1] >= 1) & allowed[:, None, :, None], value[0] + value[1] - value[2], 0)
            best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
            split = np.take_along_axis(gain.reshape(*gain.shape[:2], -1), best[..., None], -1)[..., 0] > 1e-12
            feature, cut = np.where(split, best // bins, 0), np.where(split, best % bins, bins - 1)
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            trees.feature[at_turn, :, nodes], trees.cut[at_turn, :, nodes] = feature, cut
        fits, node = np.arange(len(used))[:, None], np.arange(2 ** (depth - 1))
        for side, found in enumerate((left, right)):
            gradient, curvature = (found[fits, at, node, feature, cut] for at in (0, 1))
            trees.leaf[at_turn, :, side::2] = -rate * gradient / (curvature + penalty)

    def predict(x: np.ndarray) -> np.ndarray:
        columns = binned(x)
        return _chances(sum(trees.margins(columns, len(trees.leaf)) for trees in grown))

    return predict


def held_out_scores(task: Task, predict: Predictor) -> DataFrame:
    """Rows that each fit did not learn from, with ``fit`` (its number) and the ``probability`` of class 1."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def scored(x: pa.Array) -> pa.Array:
        found = predict(x.flatten().to_numpy().reshape(len(x), -1))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    pairs = F.posexplode(F.arrays_zip("fit_rows", scored("fit_inputs").alias("probability")))
    rows = task.rows.select(*(name for name in task.rows.columns if not name.startswith("fit_")), pairs.alias("fit", "own"))
    return rows.where("NOT own.fit_rows").select("*", F.col("own.probability").alias("probability")).drop("own")
