"""Near-duplicate documents by DartMinHash signatures.

Every element of a weighted set owns a region as wide as its weight, reaching from rank 0 upwards. Hashed
darts land in all regions at an even density, the same ones for the same element in every set. A dart belongs
to one coordinate of the signature, and each coordinate keeps the dart of least rank. Two sets agree in a
coordinate with a chance equal to their weighted Jaccard similarity, and a signature costs a few darts per
coordinate instead of one hash per element and coordinate.

Documents that share a band of coordinates are linked if their shingles are really as similar as asked, and
linked documents form a class.
"""

from __future__ import annotations

from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from districtlens.llm.hashing import TextHash, mix
from districtlens.llm.similarity import BATCH, similar_classes
from districtlens.llm.tables import join_stored, small_batches, stored

BANDS, ROWS = 32, 6
SHINGLE = 5
UNIT = 1.0 / (1 << 53)


def rank_cell(number: int) -> tuple[float, float]:
    """Start and height of a cell of ranks: a first small one, doubling up to 32, then steps of 32."""
    if number == 0:
        return 0.0, 0.25
    if number <= 7:
        return 2.0 ** (number - 3), 2.0 ** (number - 3)
    return 32.0 * (number - 7), 32.0


@lru_cache(maxsize=64)
def _dart_chances(height: float) -> np.ndarray:
    """Chance of at most 0, 1, 2, ... darts in a region of weight 1 and this height."""
    counts = np.arange(int(height + 12 * height**0.5 + 16))
    return np.cumsum(np.exp(counts * np.log(height) - height - [lgamma(n + 1) for n in counts.tolist()]))


def signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` dart numbers for distinct elements given as 64-bit hashes; weights default to 1 each.

    A weight above 1 is a stack of layers of weight 1, the last one thinned out to the part it covers.
    """
    if weights is not None:
        layers = np.ceil(weights).astype(np.int64)
        owner = np.repeat(np.arange(len(elements)), layers)
        layer = np.arange(len(owner)) - np.repeat(np.cumsum(layers) - layers, layers)
        covered = np.minimum(1.0, weights[owner] - layer)
        elements = mix(elements[owner] + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = len(elements) if weights is None else covered.sum()
    enough = size * (np.log(size) + 2)
    darts, ranks = [], []
    cell = 0
    while True:
        start, height = rank_cell(cell)
        seeds = mix(elements ^ np.uint64(0xD1B54A32D192ED03 * (cell + 1) % (1 << 64)))
        counts = np.searchsorted(_dart_chances(height), (seeds >> np.uint64(11)) * UNIT)
        owner = np.repeat(np.arange(len(elements)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        thrown = mix(seeds[owner] + (place + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rank = start + height * ((mix(thrown) >> np.uint64(11)) * UNIT)
        if weights is not None:
            hit = (mix(thrown ^ np.uint64(0xA5A5A5A5)) >> np.uint64(11)) * UNIT < covered[owner]
            thrown, rank = thrown[hit], rank[hit]
        darts.append(thrown)
        ranks.append(rank)
        cell += 1
        if total * (start + height) >= enough:
            dart, order = np.concatenate(darts), np.argsort(-np.concatenate(ranks), kind="stable")
            coordinate = (dart % np.uint64(size)).astype(np.int64)
            kept, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
            kept[coordinate[order]] = dart[order]  # the last one written has the least rank
            filled[coordinate] = True
            if filled.all():
                return kept


def band_keys(kept: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    rows = kept.reshape(bands, -1)
    key = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(0x100000001B3) + column)
    return key.view(np.int64)


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of every run of ``size`` words; a shorter text is one run. Case of A to Z is ignored."""
    folded = text.lower()
    gap = np.isin(np.frombuffer(folded, np.uint8), (9, 10, 11, 12, 13, 32))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = TextHash(folded).parts(edges[::2], edges[1::2])
    size = min(size, len(words))
    key = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        key = mix(key * np.uint64(0x100000001B3) + words[i : i + len(key)])
    return np.unique(key)


@F.arrow_udf(StructType([StructField("same", LongType()), StructField("bands", ArrayType(LongType()))]))
def _sketch(texts: pa.Array) -> pa.Array:
    """Hash of all shingles together, and the band keys; null without words."""
    kind = pa.struct([("same", pa.int64()), ("bands", pa.list_(pa.int64()))])
    out = []
    for text in texts.cast(pa.binary()):
        found = shingles(text.as_py() or b"")
        if len(found):
            same = int(mix(np.bitwise_xor.reduce(mix(found)) + np.uint64(len(found))).view(np.int64))
            out.append({"same": same, "bands": band_keys(signature(found))})
        else:
            out.append(None)
    return pa.array(out, kind)


@F.arrow_udf(ArrayType(LongType()))
def _shingle_sets(texts: pa.Array) -> pa.Array:
    return pa.array((shingles(text.as_py() or b"").view(np.int64) for text in texts.cast(pa.binary())), pa.list_(pa.int64()))


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every document: ``doc_id`` and ``class_id``, the smallest id in the class.

    Documents are linked if the sets of their five-word shingles have a Jaccard similarity of ``threshold`` or
    more, and classes are the connected components. Texts with the same shingles count as one document until
    the end, so a large group of copies costs no more than one of them. A text without words, or a null one,
    is a class of its own. Needs ``doc_id`` (unique longs) and ``text``.

    Two documents at the threshold share about 8 of the 32 bands, and none with a chance below 0.0001.
    """
    texts = documents.select("doc_id", "text")
    with small_batches(documents.sparkSession, BATCH):
        sketches = stored(texts.select("doc_id", _sketch("text").alias("sketch")).select("doc_id", "sketch.*"), "sketches")
    first = F.min(F.struct("doc_id", "bands")).alias("first")
    distinct = stored(
        sketches.where("same IS NOT NULL").groupBy("same").agg(first).select("same", "first.*"), "distinct-texts"
    )
    bands = distinct.select(F.col("doc_id").alias("item"), F.explode("bands").alias("band"))

    def sets_of(items: DataFrame) -> DataFrame:
        wanted = join_stored(texts.withColumnRenamed("doc_id", "item"), items, "item", "left_semi")
        return wanted.select("item", _shingle_sets("text").alias("own"))

    classes = similar_classes(bands, sets_of, threshold).toDF("first_id", "component")
    alike = distinct.select("same", F.col("doc_id").alias("first_id")).join(classes, "first_id", "left")
    alike = alike.select("same", F.coalesce("component", "first_id").alias("class_id"))
    return sketches.join(alike, "same", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
