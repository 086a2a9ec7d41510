"""Near-duplicate documents by SimHash.

A fingerprint has a bit for each bit that most shingle hashes of a text have, so texts that share most of their
shingles differ in few bits. Close fingerprints are found by pigeonhole: of six blocks of bits, three differing
bits leave three unchanged, and fingerprints are only compared with those that agree in three blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from districtlens.llm.components import connected_components
from districtlens.llm.tables import join_groups, join_stored, stored

SEED = 42
CROWD = 256  # fingerprints that are compared with each other at most
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of the shingles of a text in UTF-8; zero without a word.

    Shingles are runs of ``words`` words, repeats included, with A to Z in lower case; a shorter text is one.
    """
    found = text.lower().split()
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends + 1)[: max(len(found) - words + 1, min(len(found), 1))].tolist()
    ends = ends[min(words, len(found)) - 1 :].tolist() if found else []
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        some = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in some], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">u8")[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    found = np.array([fingerprint(text.as_py() or b"") for text in texts.cast(pa.binary())], np.uint64)
    return pa.array(found.view(np.int64))


def block_masks(free: int, distance: int) -> list[int]:
    """Masks of the ``free`` bits of which two numbers that differ in ``distance`` of them agree in one at least."""
    bits = [1 << at for at in range(64) if free >> at & 1]
    blocks = [sum(part) for part in np.array_split(np.array(bits, object), 2 * distance)]
    return [sum(chosen) for chosen in combinations(blocks, distance)]


def _nearest_first(distance: int):
    """Function that links every one of a few fingerprints to the smallest one it reaches over close ones."""

    @F.arrow_udf(ArrayType(StructType([StructField("high", LongType()), StructField("low", LongType())])))
    def link(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            own = np.sort(group.values.to_numpy())
            bits = own.view(np.uint64)
            close = np.bitwise_count(bits[:, None] ^ bits) <= distance
            first = close.argmax(axis=1)
            while True:
                around = np.where(close, first, len(own)).min(axis=1)
                if (around == first).all():
                    break
                first = around
            moved = first != np.arange(len(own))
            out.append([{"high": a, "low": b} for a, b in zip(own[moved].tolist(), own[first[moved]].tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64())])))

    return link


def close_links(fingerprints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``high`` and ``low`` that join all of the distinct ``fingerprints`` within ``distance`` bits.

    Fingerprints that agree in half of the blocks are compared as long as there are at most ``crowd`` of them.
    A larger group splits the bits that are still free into blocks in the same way, so that the work grows with
    the number of fingerprints and not with its square. After three turns at most 512 can be left at a distance of 3.
    """
    spark = fingerprints.sparkSession
    open_ = fingerprints.toDF("fingerprint").withColumn("mask", F.lit(0).cast("long"))
    masks, links = {0}, []
    for turn in range(3):
        table = [(mask, mask | more) for mask in masks for more in block_masks(ALL_BITS & ~mask, distance)]
        masks = {mask for _, mask in table}
        signed = np.array(table, np.uint64).view(np.int64).tolist()
        finer = F.broadcast(spark.createDataFrame(signed, "mask long, finer long").distinct())
        keys = open_.join(finer, "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("value")
        )
        keys = keys.distinct() if turn else keys
        sizes = keys.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        members = join_stored(keys, stored(sizes, "fingerprint-blocks"), ["mask", "value"])
        few = F.col("n") <= crowd if turn < 2 else F.lit(True)
        groups = members.where(few).groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("own"))
        links.append(stored(groups.select(F.inline(_nearest_first(distance)("own"))).distinct(), "close-fingerprints"))
        open_ = stored(members.where(~few).select("fingerprint", "mask"), "crowded-fingerprints")
        if open_.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    return found


def near_duplicates(documents: DataFrame, distance: int = 3) -> DataFrame:
    """Group of every document whose fingerprints are linked by steps of at most ``distance`` bits.

    Needs ``doc_id`` (a long) and ``text``; other columns are not read. Returns ``doc_id``, ``fingerprint`` (a
    long) and ``component_id``, the smallest ``doc_id`` of the group; a document unlike all others is alone.
    Texts that are null or hold no word have the fingerprint zero and are linked like any other; repeated rows
    stay. The number of 64-bit patterns compared depends on distinct fingerprints only, not on copies.
    """
    rows = stored(documents.select("doc_id", _fingerprints("text").alias("fingerprint")), "fingerprints")
    copies = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "copies")
    links = close_links(copies.select("fingerprint"), distance)
    components = stored(connected_components(links).toDF("fingerprint", "component"), "fingerprint-components")
    linked = join_stored(copies, components, "fingerprint")
    firsts = stored(linked.groupBy("component").agg(F.min("first").alias("component_id")), "first-documents")
    moved = stored(join_stored(components, firsts, "component").select("fingerprint", "component_id"), "linked-fingerprints")
    groups = join_stored(copies, moved, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("component_id", "first").alias("component_id")
    )
    joined = join_groups(rows, stored(groups, "fingerprint-groups"), ["fingerprint"], "copies")
    return joined.select("doc_id", "fingerprint", "component_id")
