"""Classes of similar items from banded signatures, without comparing all pairs of a band."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.llm.components import connected_components
from districtlens.llm.tables import join_stored, small_batches, stored

ROUNDING = 1e-6  # keeps pairs exactly at the threshold
MARKS = 4096  # bits of a bitmap
BATCH = 500  # items whose texts are handed to Python at a time
CROWD = 256  # items of a band that are compared with each other rather than with more leaders


def _with_class(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Add ``class_id``; an item without links is a class of its own."""
    if classes is None:
        return members.withColumn("class_id", F.col("item"))
    return join_stored(members, classes, "item", "left").withColumn("class_id", F.coalesce("class_id", "item"))


def _arrays(own: pa.Array) -> list[np.ndarray]:
    return [elements.values.to_numpy() for elements in own]


def _marks(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap per set with the bit of each of its elements."""
    bits = np.zeros((len(sets), MARKS), bool)
    rows = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    bits[rows, np.concatenate(sets).view(np.uint64) % np.uint64(MARKS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def similar_pairs_of(sets: list[np.ndarray], classes: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of different ``classes`` whose sets of distinct elements have that Jaccard similarity.

    A bit that only one of two bitmaps has stands for an element that the other set lacks. This limits what they
    have in common, so that few pairs are left to compare element by element.
    """
    sizes, marks = np.array([len(own) for own in sets]), _marks(sets)
    marked = np.bitwise_count(marks).sum(axis=1, dtype=np.int64)
    for at in range(len(sets) - 1):
        others = at + 1 + np.flatnonzero(classes[at + 1 :] != classes[at])
        both = np.bitwise_count(marks[others] & marks[at]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[at] - marked[at], sizes[others] - marked[others]) + both
        possible = most >= threshold * (sizes[at] + sizes[others] - most) - ROUNDING
        for other in others[possible].tolist():
            common = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
            if common >= threshold * (sizes[at] + sizes[other] - common):
                yield at, other


def pairs_within(
    members: DataFrame, threshold: float, elements: Callable[[pa.Array], list[np.ndarray]], most: int = 1024
) -> DataFrame:
    """Similar pairs, ``item`` and ``leader``, of different classes in the same band; none is missing.

    ``members`` has ``band``, ``n`` (its size), ``item``, ``class_id`` and ``own``. A band of over ``most`` items is
    dealt out to parts, and every two parts meet in a task of their own.
    """

    def compare(group: pa.Table) -> pa.Table:
        items, classes = (group[name].to_numpy() for name in ("item", "class_id"))
        sets = elements(group["own"].combine_chunks())
        pairs = np.array(list(similar_pairs_of(sets, classes, threshold)), np.int64).reshape(-1, 2)
        return pa.table({"item": items[pairs[:, 0]], "leader": items[pairs[:, 1]]})

    parts = F.ceil(F.col("n") / most)
    part = F.pmod(F.xxhash64("item", "band"), parts)
    meeting = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda other: F.struct(F.least(part, other).alias("one"), F.greatest(part, other).alias("two")),
    )
    dealt = members.select("band", "item", "class_id", "own", F.inline(meeting))
    return dealt.groupBy("band", "one", "two").applyInArrow(compare, "item long, leader long").distinct()


def _beside_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by band and item, those next to a different item of their band."""
    bands, items, linked = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, bool)
    for batch in batches:
        # The last row of a batch waits for the one after it.
        bands = np.append(bands[-1:], batch.column("band").to_numpy())
        items = np.append(items[-1:], batch.column("item").to_numpy())
        links = (bands[1:] == bands[:-1]) & (items[1:] != items[:-1])
        linked = np.append(linked[-1:], links)
        found = linked[:-1] | links
        yield pa.RecordBatch.from_arrays([pa.array(bands[:-1][found]), pa.array(items[:-1][found])], ["band", "item"])
    if linked[-1]:
        yield pa.RecordBatch.from_arrays([pa.array(bands[-1:]), pa.array(items[-1:])], ["band", "item"])


def shared_bands(bands: DataFrame) -> DataFrame:
    """Rows of ``bands`` whose band holds different items; of a repeated row at least one stays.

    Most bands hold a single item. They are moved once, to sort them, and never written down: in the order of
    items, every item of a shared band has a different one next to it.
    """
    ordered = bands.select("band", "item").repartition("band").sortWithinPartitions("band", "item")
    return ordered.mapInArrow(_beside_others, "band long, item long")


def jaccard_at_least(threshold: float) -> Callable[[Column, Column], Column]:
    """Whether two arrays of distinct elements have that similarity."""

    def similar(own: Column, other: Column) -> Column:
        common = F.size(F.array_intersect(own, other))
        return common >= threshold * (F.size(own) + F.size(other) - common)

    return similar


def similar_classes(
    bands: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: float,
    similar: Callable[[Column, Column], Column] | None = None,
    elements: Callable[[pa.Array], list[np.ndarray]] = _arrays,
    repeated: bool = False,
) -> DataFrame:
    """Items joined by links of Jaccard similarity ``threshold`` or more: columns ``item`` and ``class_id``.

    ``bands`` has a row per ``item`` (a long) and ``band`` key; ``sets_of`` returns ``item`` and ``own``, the
    distinct elements as an array, for a table of items. ``own`` can also be something shorter that stands for
    them, if ``similar`` compares two of these and ``elements`` makes the arrays. Rows of ``bands`` can be
    ``repeated``. Items alike to no other are left out; ``class_id`` is the smallest item of the class.

    Everything that shares a band is first compared with two leaders of the band, which joins large groups at
    a cost that grows with the number of items and not with its square. Bands of over ``CROWD`` items that still
    hold several classes choose new leaders at random and compare what is not yet in the leader's class, until a
    round finds few links. What then shares a band but no class is compared within the band, so that every
    similar pair with a band in common ends in one class.
    """
    members = shared_bands(bands)
    members = stored(members.distinct() if repeated else members, "band-members")
    candidates = stored(members.select("item").distinct(), "candidates")
    with small_batches(bands.sparkSession, BATCH):
        sets = stored(sets_of(candidates), "candidate-sets")
    alike = (similar or jaccard_at_least(threshold))(F.col("own"), F.col("other"))
    others = sets.select(F.col("item").alias("leader"), F.col("own").alias("other"))

    def similar_pairs(pairs: DataFrame) -> DataFrame:
        found = pairs.distinct().join(sets, "item").join(others, "leader").where(alike).select("item", "leader")
        return stored(found, "links")

    def joined(found: DataFrame, classes: DataFrame | None) -> DataFrame:
        links = found if classes is None else found.unionAll(classes)
        return stored(connected_components(links).toDF("item", "class_id"), "classes")

    def open_bands(labelled: DataFrame, most: int) -> DataFrame:
        """Bands of more than ``most`` items that hold several classes, with their size."""
        bands = labelled.groupBy("band").agg(
            F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")
        )
        return stored(bands.where((F.col("n") > most) & (F.col("low") < F.col("high"))).select("band", "n"), "open-bands")

    classes, active, turn = None, members, 0
    while True:
        labelled = _with_class(active, classes)
        order = F.xxhash64("item", "band", F.lit(turn)) if turn else F.col("item")
        candidate = F.struct(order.alias("order"), F.col("item").alias("leader"), F.col("class_id").alias("leads"))
        leaders = labelled.groupBy("band").agg(
            F.min("class_id").alias("low"),
            F.max("class_id").alias("high"),
            F.array(F.min(candidate), F.max(candidate)).alias("leaders"),
        )
        leaders = leaders.where("low < high").select("band", F.inline("leaders")).drop("order")
        pairs = labelled.join(leaders, "band").where("class_id != leads")
        found = similar_pairs(pairs.select(F.least("item", "leader").alias("leader"), F.greatest("item", "leader").alias("item")))
        n_found = found.count()
        if not n_found:
            break
        classes = joined(found, classes)
        if turn and n_found < active.count() / 10:
            break
        crowded = open_bands(_with_class(active, classes), CROWD)
        if crowded.isEmpty():
            break
        active = stored(join_stored(active, crowded.select("band"), "band", "left_semi"), "band-members")
        turn += 1

    labelled = _with_class(members, classes)
    # The first two leaders have met everything in a band of three.
    rest = stored(join_stored(labelled, open_bands(labelled, 3), "band"), "unsettled")
    if not rest.isEmpty():
        found = stored(pairs_within(rest.join(sets, "item"), threshold, elements), "links")
        if not found.isEmpty():
            classes = joined(found, classes)
    return classes if classes is not None else members.select("item", F.col("item").alias("class_id")).limit(0)
