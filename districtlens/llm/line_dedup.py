"""Fuzzy line deduplication.

Lines that say almost the same, such as licence notices, menus or forwarded paragraphs with a changed name,
are found by MinHash over character shingles, checked by exact Jaccard similarity and joined into groups by a
distributed union-find. Of each group one line stays in the corpus, the first.

Signatures are computed with NumPy for whole Arrow batches of lines: making a row of every shingle, as built-in
functions need it, takes more than ten times as long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from districtlens.llm.expressions import bind
from districtlens.llm.hashing import mix
from districtlens.llm.similarity import similar_classes
from districtlens.llm.tables import join_stored, stored

BANDS, ROWS = 18, 6  # lines at a similarity of 0.8 share a band with a chance of 0.996, at 0.4 of 0.07
SHINGLE = 5
BLOCK = 200  # lines whose shingles fit the processor's cache together
FACTORS = np.random.default_rng(3).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five characters of all lines, and where those of each line start.

    A shorter line is one run.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    gap = "\0" * (SHINGLE - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    key = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for at in range(SHINGLE):
        key = key * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(key)] + np.uint64(1)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    starts = np.cumsum(counts) - counts
    first = np.cumsum(sizes + SHINGLE - 1) - (sizes + SHINGLE - 1)
    return mix(key[np.repeat(first - starts, counts) + np.arange(counts.sum())]), starts


def _band_keys(lines: list[str]) -> np.ndarray:
    hashes, starts = shingle_hashes(lines)
    product, least = np.empty_like(hashes), np.empty((BANDS * ROWS, len(starts)), np.uint64)
    for row, factor in enumerate(FACTORS):
        np.minimum.reduceat(np.multiply(hashes, factor, out=product), starts, out=least[row])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for row in range(ROWS):
        keys = mix(keys + least[row::ROWS])
    return keys.T


@F.arrow_udf(ArrayType(LongType()))
def _bands(lines: pa.Array) -> pa.Array:
    """One key per line and band of its MinHash signature."""
    texts = lines.to_pylist()
    keys = np.empty((len(texts), BANDS), np.uint64)
    for at in range(0, len(texts), BLOCK):
        keys[at : at + BLOCK] = _band_keys(texts[at : at + BLOCK])
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())


def _shingles(lines: pa.Array) -> list[np.ndarray]:
    hashes, starts = shingle_hashes(lines.to_pylist())
    return [np.unique(own) for own in np.split(hashes, starts[1:])]


def _alike(threshold: float):
    """Function that tells whether the shingles of two lines have a Jaccard similarity of ``threshold`` or more."""

    def shingles(line: str) -> set[str]:
        return {line[at : at + SHINGLE] for at in range(max(len(line) - SHINGLE + 1, 1))}

    @F.arrow_udf(BooleanType())
    def alike(lines: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for line, other in zip(lines.to_pylist(), others.to_pylist(), strict=True):
            one, two = shingles(line), shingles(other)
            common = len(one & two)
            out.append(common >= threshold * (len(one) + len(two) - common))
        return pa.array(out, pa.bool_())

    return alike


def split_lines(documents: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``at`` (from 0), ``line`` in lower case without blanks around it, and its hash."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.lower(F.trim("line", F.lit(" \t\r"))))
    return lines.where("line != ''").withColumn("key", F.xxhash64("line"))


def _line_groups(lines: DataFrame, threshold: float) -> DataFrame:
    """Hash and group of every line that is like a different one."""
    def texts_of(items: DataFrame) -> DataFrame:
        texts = join_stored(lines.select(F.col("key").alias("item"), "line"), items, "item", "left_semi")
        return texts.groupBy("item").agg(F.min("line").alias("own"))

    bands = lines.select(F.col("key").alias("item"), F.explode(_bands("line")).alias("band"))
    return similar_classes(bands, texts_of, threshold, _alike(threshold), _shingles, repeated=True)


def repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines to remove: ``doc_id`` and ``gone``, the numbers of its lines that repeat an earlier one.

    A line is earlier if its document has a smaller ``doc_id``, or if it stands further up in the same one.
    Documents without such lines are left out.
    """
    lines = split_lines(documents)
    groups = _line_groups(lines, threshold).toDF("key", "component")

    places = stored(lines.select("doc_id", "at", "key"), "line-places")
    counts = places.groupBy("key").agg(F.count("*").alias("n"))
    repeated = join_stored(counts, groups, "key", "left").where("n > 1 OR component IS NOT NULL")
    repeated = stored(repeated.select("key", F.coalesce("component", "key").alias("group")), "repeated-lines")
    copies = join_stored(places, repeated, "key")
    first = stored(copies.groupBy("group").agg(F.min(F.struct("doc_id", "at")).alias("first")), "first-lines")
    kept = first.select("group", "first.*").toDF("group", "kept_doc", "kept_at")
    again = copies.join(kept, "group").where("doc_id != kept_doc OR at != kept_at")
    return again.groupBy("doc_id").agg(F.collect_list("at").alias("gone"))


def deduplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that repeats an earlier one, literally or almost, from ``text``.

    Two lines are alike if the Jaccard similarity of their character shingles is ``threshold`` or more, case
    and blanks around them aside; likeness carries over from line to line. Adds ``n_lines`` and ``n_removed``.
    Lines without a word stay, a null text stays null, and no document is dropped, even if all its lines go.
    Needs ``doc_id`` (unique longs) and ``text``; other columns stay, and any with the new names are replaced.
    """
    gone = stored(repeated_lines(documents.select("doc_id", "text"), threshold), "removed-lines")
    marked = join_stored(documents.drop("n_lines", "n_removed", "gone"), gone, "doc_id", "left")

    def without(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    lines = F.split("text", "\n")
    return marked.withColumns(
        {
            "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
            "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(bind(lines, without)),
        }
    ).drop("gone")
