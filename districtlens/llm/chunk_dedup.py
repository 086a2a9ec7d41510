"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of every text and cuts it where the hash has zeros on top. Cuts depend on
the last 32 bytes only, so an insertion moves the chunks behind it but doesn't change them. Chunks are
compared by digest; a run of chunks that all occurred before is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from districtlens.llm.hashing import TextHash
from districtlens.llm.spans import ARROW_CUT, CUT, cut_documents, cut_text
from districtlens.llm.tables import stored

GEAR = np.random.default_rng(9).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(text: bytes, bits: int = 5, shortest: int = 16, longest: int = 1024) -> np.ndarray:
    """End of every chunk, on average ``shortest + 2**bits`` bytes after the last; never inside a character."""
    codes = np.frombuffer(text, np.uint8)
    rolled = GEAR[codes]
    for reach in (1, 2, 4, 8, 16):
        shifted = rolled[:-reach] << np.uint32(reach)
        rolled = rolled.copy()
        rolled[reach:] += shifted
    starts_character = np.append((codes[1:] & 0xC0) != 0x80, True)[: len(codes)]
    ends, last = [], 0
    for cut in (np.flatnonzero((rolled >> np.uint32(32 - bits) == 0) & starts_character) + 1).tolist():
        while cut - last > longest:
            last = _character_start(codes, last + longest)
            ends.append(last)
        if cut - last >= shortest:
            ends.append(cut)
            last = cut
    while len(codes) - last > longest:
        last = _character_start(codes, last + longest)
        ends.append(last)
    if last < len(codes):
        ends.append(len(codes))
    return np.array(ends, np.int64)


def _character_start(codes: np.ndarray, at: int) -> int:
    while codes[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _digests(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and end of every chunk."""
    ends = chunk_ends(text)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    return TextHash(text).parts(starts, ends).view(np.int64), starts, ends


@F.arrow_udf(ArrayType(LongType()))
def _all_digests(texts: pa.Array) -> pa.Array:
    return pa.array([_digests(text.as_py() or b"")[0] for text in texts.cast(pa.binary())], pa.list_(pa.int64()))


class LikelyRepeats:
    """A bitmap of the digests that occur more than once, small enough for every executor.

    It never misses such a digest. Some others pass too, more of them where digests outnumber its bits, so
    whoever asks it must be right in that case as well.
    """

    def __init__(self, repeated: DataFrame, most_bits: int) -> None:
        """``repeated`` is a stored table with a column ``digest``; ``most_bits`` is a power of two."""
        bits = min(1 << (16 * repeated.count() + 64).bit_length(), most_bits)
        self.mask = bits - 1
        slot = F.col("digest").bitwiseAND(self.mask)
        words = repeated.groupBy(F.shiftright(slot, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits")
        )
        table, found = np.zeros(bits // 64, np.int64), words.toArrow()
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.words = repeated.sparkSession.sparkContext.broadcast(table)

    def among(self, digests: np.ndarray) -> np.ndarray:
        slots = digests & self.mask
        return (self.words.value[slots >> 6] >> (slots & 63)) & 1 == 1


def _first_places(documents: DataFrame, likely: LikelyRepeats) -> DataFrame:
    """``doc_id`` and ``starts``: where chunks that pass ``likely`` stand for the first time in the corpus."""

    @F.arrow_udf(ArrayType(StructType([StructField("digest", LongType()), StructField("start", LongType())])))
    def candidates(texts: pa.Array) -> pa.Array:
        offsets, columns = [0], [(np.zeros(0, np.int64),) * 2]
        for text in texts.cast(pa.binary()):
            digests, starts, _ = _digests(text.as_py() or b"")
            passed = likely.among(digests)
            columns.append((digests[passed], starts[passed]))
            offsets.append(offsets[-1] + int(passed.sum()))
        values = [pa.array(np.concatenate(part)) for part in zip(*columns, strict=True)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["digest", "start"]))

    chunks = documents.select("doc_id", F.inline(candidates("text")))
    first = chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    return first.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def deduplicate_chunks(documents: DataFrame, least: int = 100, most_bits: int = 1 << 28) -> DataFrame:
    """Remove runs of at least ``least`` bytes whose chunks all occurred earlier.

    Earlier means in a document of smaller ``doc_id``, or further up in the same one. Replaces ``text`` by what
    is left and adds ``n_bytes`` (of the input), ``n_removed`` and ``n_spans``. A repeated passage loses its
    two ends, up to where the chunks fall in step. A null text becomes empty, and an empty table stays empty.
    Needs ``doc_id`` (unique longs) and ``text``; other columns stay, and any with the new names are replaced.

    Digests are counted alone first. Only chunks that are likely to repeat are then moved to find the first of
    each kind. A chunk without a copy that gets that far is the first of its kind, and so it stays. ``most_bits``
    limits the bitmap that tells what is likely; it changes how much is moved, never the result.
    """
    counts = documents.select(F.explode(_all_digests("text")).alias("digest")).groupBy("digest").agg(F.count("*").alias("n"))
    likely = LikelyRepeats(stored(counts.where("n > 1").select("digest"), "repeated-chunks"), most_bits)

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, firsts: pa.Array) -> pa.Array:
        out = []
        for text, first in zip(texts.cast(pa.binary()), firsts, strict=True):
            data = text.as_py() or b""
            digests, starts, ends = _digests(data)
            again = likely.among(digests)
            if first.is_valid:
                again &= ~np.isin(starts, first.values.to_numpy())
            out.append(cut_text(data, starts[again], ends[again], least))
        return pa.array(out, ARROW_CUT)

    firsts = stored(_first_places(documents, likely), "first-chunks")
    cut_texts = cut_documents(documents, firsts, cut)
    return cut_texts.withColumn("text", F.col("kept").cast("string")).drop("kept")
