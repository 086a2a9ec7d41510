"""Collocations: phrases whose words occur together far more often than apart.

Texts are indexed in shards. A shard holds the word ids of its texts with their suffixes in order, as an
FM-index does. Extending all intervals of such an index by the word before them lists every phrase up to a set
length with its count; the counts are then summed up over the shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from districtlens.llm.hashing import mix
from districtlens.llm.tables import stored

SHARD_WORDS = 2_000_000
SLICE_BYTES = 1 << 22
BOUNDARY = b"."
TO_BOUNDARY = bytes.maketrans(b".,;:!?\n\v\f\r", BOUNDARY * 10)
FILTER_BITS = 1 << 27  # 16 MB, whatever the size of the corpus
BITMAP_BITS = 1 << 15  # bits in one value of Spark's bitmap functions


class PhraseIndex:
    """Suffixes of word ids in order, and for each the place of the suffix that starts one word later.

    An interval of suffixes stands for a phrase: those that start with it. ``ids`` holds zero where phrases end.
    Suffixes are sorted by ``longest`` words or more, which settles the intervals of phrases of that length.
    """

    def __init__(self, ids: np.ndarray, longest: int) -> None:
        self.ids = rank = np.append(ids, 0)
        reach = 1
        while reach < longest:
            behind = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))
            rank = np.unique(rank * (rank.max() + 1) + behind, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        places = np.empty(len(rank) + 1, np.int64)
        places[self.suffixes] = np.arange(len(rank))
        places[-1] = len(rank)
        self.first = self.ids[self.suffixes]
        self.following = places[self.suffixes + 1]

    def extend(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all phrases that have one more word before one of the given phrases."""
        sizes = end - start
        inside = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        phrase = np.full(len(self.first) + 1, -1)
        phrase[inside] = np.repeat(np.arange(len(start)), sizes)
        behind = phrase[self.following]
        new = np.ones(len(behind), bool)
        new[1:] = (self.first[1:] != self.first[:-1]) | (behind[1:] != behind[:-1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(new))
        found = (self.first[start] > 0) & (behind[start] >= 0)
        return start[found], end[found]


class Shard:
    """Word ids of texts of one language."""

    def __init__(self) -> None:
        self.ids = defaultdict(count().__next__)
        self.parts = [np.array([self.ids[BOUNDARY]])]

    def add(self, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)))

    def phrases(self, lang: str, longest: int, known: np.ndarray | None = None) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Words (as columns), key and count of all phrases, a length at a time.

        With a filter of ``known`` keys, phrases are left out unless all their words and pairs of neighbours are in it.
        """
        index = PhraseIndex(np.concatenate(self.parts), longest)
        vocabulary = np.array(list(self.ids), object)
        codes = np.fromiter(map(xxh3_64_intdigest, self.ids), np.uint64, len(self.ids))
        salt = np.uint64(xxh3_64_intdigest(lang.encode()))
        start, end = np.array([0]), np.array([len(index.first)])
        for length in range(1, longest + 1):
            start, end = index.extend(start, end)
            places = index.suffixes[start]
            keys = mix(codes[index.ids[places]] ^ salt)
            if length > 1:
                # Words behind the second one have passed the filter in an earlier turn.
                keys = mix(keys + codes[index.ids[places + 1]])
            if known is not None:
                bits = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
                passed = known[bits >> 3] >> (bits & 7) & 1 == 1
                start, end, places, keys = start[passed], end[passed], places[passed], keys[passed]
            yield [vocabulary[index.ids[places + at]] for at in range(length)], keys, end - start


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text with A to Z in lower case and a boundary after each piece, some megabytes at a time."""
    text = text.lower().translate(TO_BOUNDARY)
    start = 0
    while start < len(text):
        end = text.find(BOUNDARY, start + SLICE_BYTES) + 1 or len(text)
        yield text[start:end].replace(BOUNDARY, b" . ").split() + [BOUNDARY]
        start = end


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """Shards of all languages, each time some two million words have come together."""
    shards, size = defaultdict(Shard), 0
    for batch in batches:
        for text, lang in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist(), strict=True):
            for words in split_words(text.as_py()):
                shards[lang].add(words)
                size += len(words)
                if size > SHARD_WORDS:
                    yield from shards.items()
                    shards, size = defaultdict(Shard), 0
    yield from shards.items()


def _frequent_keys(texts: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the keys of all words and pairs of words found ``least`` times or more, and of a few others."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            for _, found, counts in shard.phrases(lang, 2):
                yield pa.record_batch({"key": found.view(np.int64), "n": counts})

    counts = texts.mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = counts.select((F.col("key").bitwiseAND(FILTER_BITS - 1) + 1).alias("bit"))  # these functions count from one
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    known = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.collect():
        known[row.at - 1] = np.frombuffer(row.map, np.uint8)
    return known.ravel()


def phrase_counts(documents: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Every phrase of one to ``longest`` words found ``least`` times or more: ``lang``, ``phrase`` and ``n``.

    The empty phrase has the number of all words. A first pass counts words and pairs by a 64-bit key. The second
    one lists phrases, but only those made of frequent pairs, so that few of them travel between machines.
    """
    texts = documents.where("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    known = _frequent_keys(texts, least)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            words = sum(np.count_nonzero(part) for part in shard.parts)
            yield pa.record_batch({"lang": [lang], "phrase": [""], "n": [words]})
            for columns, _, counts in shard.phrases(lang, longest, known):
                texts = pa.array(map(b" ".join, zip(*columns, strict=True)), pa.binary()).cast(pa.string())
                yield pa.record_batch({"lang": pa.array([lang] * len(counts), pa.string()), "phrase": texts, "n": counts})

    counted = texts.mapInArrow(phrases, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, best: int = 2000, share: int = 100) -> DataFrame:
    """The ``best`` collocations of every language, from documents with ``text`` and ``lang``.

    Text is split into pieces at punctuation marks and line ends, and pieces into words at blanks and tabs, with A
    to Z in lower case. A phrase of two to ``longest`` words found ``least`` times or more is cut in two where its
    parts are the most likely to meet by chance; the score is a thousand times its count over the count expected if
    they met by chance only, rounded down. A phrase is left out if a longer one around it has ``share`` percent of
    its count or more. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its
    parts, the number of words ``n`` and ``score``. A null ``lang`` is "und"; a null text has no words.
    """
    counts = stored(phrase_counts(documents, longest, least), "phrase-counts")
    exact = {name: F.col(name).cast("decimal(16,0)") for name in ("a", "l", "r", "n")}
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(start: int | Column, size: Column | int) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    last = F.size("words") - 1
    around = phrases.where(last > 1).select("lang", "a", F.explode(F.array(part(1, last), part(2, last))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    cuts = open_.withColumn("k", F.explode(F.sequence(F.lit(1), last)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, last).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    scored = cuts.withColumns(exact).withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    longs = [F.col(name).cast("long").alias(name.split(".")[-1]) for name in ("a", "cut.l", "cut.r", "cut.n", "cut.score")]
    return ranked.select("lang", "rank", "phrase", *longs)
