"""Connected components of a graph of links, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.session import cut_lineage

FEWEST_PARTS, PART_ROWS = 8, 500_000


def _hang(links: DataFrame, larger: bool, parts: int) -> DataFrame:
    """Hang the neighbours of every node under the smallest one around it.

    With ``larger`` only the neighbours above the node move, otherwise the node and those below it. The
    smallest neighbour is an aggregate that combines before the shuffle, so that no task gathers all
    neighbours of a node. At most ``parts`` tasks write to a shuffle, as each of them makes files of its own.
    """
    if larger:
        around = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = links
    around = around.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = around.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionAll(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").coalesce(parts).distinct().coalesce(parts)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of longs; direction, repeated links and links of a node to itself don't matter,
    and links with a null are left out. Nodes without a link to another are not in the result. The two steps
    of each round turn every component into a star around its smallest node, in a number of rounds that grows
    with the logarithm of its size; each round is checkpointed.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = cut_lineage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct())
    parts = max(FEWEST_PARTS, stars.count() // PART_ROWS)
    stars, seen = stars.coalesce(parts), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == seen:
            break
        seen = now
        stars = cut_lineage(_hang(_hang(stars, True, parts), False, parts))
    nodes = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionAll(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
