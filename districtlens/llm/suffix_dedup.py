"""Exact removal of repeated byte strings, by hashes of ever shorter parts of what repeats.

Each window of ``length`` bytes has an anchor, the position in it whose next ``GRAM`` bytes hash lowest; equal
windows have equal anchors. About one position in forty is an anchor. Where the whole neighbourhood of an anchor
occurs more than once, all windows around it are settled together: the first neighbourhood of its kind stays.

What is left are first neighbourhoods that share an anchor with different ones, mostly the edges of repeated
passages. They are split into pieces of ``PIECE`` neighbouring windows. All windows of a piece share a core, and
only pieces whose core occurs again can hold a repeated window. Single windows are compared in those alone.

Each step first counts hashes and nothing else. A bitmap of the repeated ones then decides what is written down
or moved. What it lets through without need turns out to be the first of its kind, and so it stays.

What stays is known by runs of window starts, of which an original passage has one or a few, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, StructField, StructType

from districtlens.llm.chunk_dedup import LikelyRepeats
from districtlens.llm.hashing import TextHash, mix
from districtlens.llm.spans import ARROW_CUT, CUT, cut_documents, cut_text
from districtlens.llm.tables import join_stored, stored

GRAM = 20
PIECE = 8
PLACE_BITS = np.uint64(31)
MOST_BITS = 1 << 28


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: ``gram`` hash, ``context`` hash, place, and first and last window start.

    The context of an anchor is all bytes of its windows, with the anchor's place among them.
    """
    hashes = TextHash(text)
    grams = hashes.windows(GRAM)
    width = length - GRAM + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 5
    places = np.arange(len(grams), dtype=np.uint64)
    least = (grams >> PLACE_BITS << PLACE_BITS) | places
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    chosen = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    low = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    high = np.append(low[1:], len(chosen)) - 1
    at = chosen[low]
    shift = ((at - low) * 1_000_003).astype(np.uint64)
    context = hashes.parts(low, high + length) + shift
    return grams[at].view(np.int64), context.view(np.int64), at, low, high


def _lists(columns: list[tuple], names: tuple[str, ...]) -> pa.Array:
    """A list of structs per row, from one array per field and row; fields can be lists of bytes."""
    offsets = np.concatenate([[0], np.cumsum([len(row[0]) for row in columns])]).astype(np.int32)
    values = []
    for at in range(len(names)):
        parts = [row[at] for row in columns]
        if parts and isinstance(parts[0], list):
            values.append(pa.array([part for own in parts for part in own], pa.binary()))
        else:
            values.append(pa.array(np.concatenate(parts or [np.zeros(0, np.int64)])))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(values, names=list(names)))


def _rows_type(**fields: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(name, kind) for name, kind in fields.items()]))


def _repeated(digests: DataFrame, purpose: str, most_bits: int) -> LikelyRepeats:
    """Bitmap of the values of ``digest`` that occur more than once."""
    counts = digests.groupBy("digest").agg(F.count("*").alias("n"))
    return LikelyRepeats(stored(counts.where("n > 1").select("digest"), purpose), most_bits)


def _places(doc_ids: np.ndarray | int, starts: np.ndarray) -> np.ndarray:
    """Hashes of places in the corpus."""
    return mix(mix(np.atleast_1d(doc_ids).astype(np.int64).view(np.uint64)) + starts.astype(np.uint64)).view(np.int64)


@F.arrow_udf(LongType())
def _place(doc_ids: pa.Array, starts: pa.Array) -> pa.Array:
    return pa.array(_places(doc_ids.to_numpy(zero_copy_only=False), starts.to_numpy(zero_copy_only=False)))


def runs_above(up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all runs of places that have more of ``up`` than of ``down`` at or before them.

    A range counts from ``up`` to ``down``; one with the two exchanged takes away instead.
    """
    at = np.concatenate([up, down])
    order = np.argsort(at, kind="stable")
    at, level = at[order], np.cumsum(np.where(order < len(up), 1, -1))
    last = np.append(at[1:] != at[:-1], True)[: len(at)]
    at, above = at[last], level[last] > 0
    change = np.flatnonzero(np.diff(above, prepend=False))
    return at[change[::2]], at[change[1::2]]


def _first_neighbourhoods(texts: DataFrame, grams: LikelyRepeats, length: int) -> DataFrame:
    """``gram``, ``doc_id``, ``low`` and ``high`` of the first of all equal neighbourhoods whose anchor passes ``grams``."""

    @F.arrow_udf(_rows_type(gram=LongType(), context=LongType(), low=LongType(), high=LongType()))
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for text in column.cast(pa.binary()):
            gram, context, _, low, high = anchors(text.as_py() or b"", length)
            passed = grams.among(gram)
            rows.append((gram[passed], context[passed], low[passed], high[passed]))
        return _lists(rows, ("gram", "context", "low", "high"))

    found = texts.select("doc_id", F.inline(find("text")))
    first = found.groupBy("gram", "context").agg(F.min(F.struct("doc_id", "low", "high")).alias("first"))
    return first.select("gram", "first.*")


def _open_slices(texts: DataFrame, firsts: DataFrame, length: int, most_bits: int) -> DataFrame:
    """Text of the first neighbourhoods that share their anchor with different ones.

    Has ``doc_id``, ``low`` (where the slice starts), ``at`` (the anchor's place in it) and ``slice``.
    """
    mixed = _repeated(firsts.select(F.col("gram").alias("digest")), "mixed-anchors", most_bits)
    places = LikelyRepeats(stored(firsts.select(_place("doc_id", "low").alias("digest")), "first-places"), most_bits)

    @F.arrow_udf(_rows_type(low=LongType(), at=LongType(), slice=BinaryType()))
    def take(doc_ids: pa.Array, column: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(doc_ids.to_pylist(), column.cast(pa.binary()), strict=True):
            data = text.as_py() or b""
            gram, _, at, low, high = anchors(data, length)
            open_ = mixed.among(gram) & places.among(_places(doc_id, low))
            low, end = low[open_], high[open_] + length
            rows.append((low, at[open_] - low, [data[a:b] for a, b in zip(low.tolist(), end.tolist(), strict=True)]))
        return _lists(rows, ("low", "at", "slice"))

    return texts.select("doc_id", F.inline(take("doc_id", "text")))


def _pieces(slices: pa.Array, at: pa.Array, length: int) -> tuple[TextHash, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of all slices in a row, and for every window in them: its slice, start, place in its slice and core.

    A window's piece goes by its distance from the anchor, so that equal windows are in equal pieces.
    """
    texts = slices.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes, begins, counts = TextHash(b"".join(texts)), np.cumsum(sizes) - sizes, sizes - length + 1
    row = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = at.to_numpy(zero_copy_only=False)[row]
    piece = (anchor - inside) // PIECE
    start = begins[row] + anchor - piece * PIECE
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (piece[1:] != piece[:-1])
    core = mix(hashes.parts(start[new], start[new] + length - PIECE + 1) + piece[new].astype(np.uint64)).view(np.int64)
    return hashes, row, begins[row] + inside, inside, core[np.cumsum(new) - 1]


def _repeated_edges(slices: DataFrame, length: int, most_bits: int) -> DataFrame:
    """Ranges that take all windows out of the stored ``slices`` that also start earlier in them.

    Has ``doc_id``, ``up`` and ``down``. Runs of windows likely to be repeated are taken away, and the first window
    of each kind is put back.
    """

    def per_slice(row: np.ndarray, size: int, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(size + 1)).astype(np.int32)), values)

    @F.arrow_udf(ArrayType(LongType()))
    def all_cores(texts: pa.Array, at: pa.Array) -> pa.Array:
        _, row, _, _, core = _pieces(texts, at, length)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (core[1:] != core[:-1])
        return per_slice(row[new], len(texts), pa.array(core[new]))

    def windows(texts: pa.Array, at: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, row, start, inside, core = _pieces(texts, at, length)
        passed = cores.among(core)
        start = start[passed]
        return row[passed], hashes.parts(start, start + length).view(np.int64), inside[passed]

    @F.arrow_udf(ArrayType(LongType()))
    def all_windows(texts: pa.Array, at: pa.Array) -> pa.Array:
        row, digest, _ = windows(texts, at)
        return per_slice(row, len(texts), pa.array(digest))

    def likely_windows(texts: pa.Array, at: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, digest, inside = windows(texts, at)
        passed = again.among(digest)
        return row[passed], digest[passed], inside[passed]

    @F.arrow_udf(_rows_type(digest=LongType(), inside=LongType()))
    def single(texts: pa.Array, at: pa.Array) -> pa.Array:
        row, digest, inside = likely_windows(texts, at)
        return per_slice(row, len(texts), pa.StructArray.from_arrays([digest, inside], ["digest", "inside"]))

    @F.arrow_udf(_rows_type(start=LongType(), end=LongType()))
    def in_runs(texts: pa.Array, at: pa.Array) -> pa.Array:
        row, _, inside = likely_windows(texts, at)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (inside[1:] != inside[:-1] + 1)
        start, end = inside[new], inside[np.append(new[1:], True)[: len(new)]] + 1
        return per_slice(row[new], len(texts), pa.StructArray.from_arrays([start, end], ["start", "end"]))

    def digests(find: Callable) -> DataFrame:
        return slices.select(F.explode(find("slice", "at")).alias("digest"))

    cores = _repeated(digests(all_cores), "repeated-cores", most_bits)
    again = _repeated(digests(all_windows), "repeated-windows", most_bits)
    found = slices.select("doc_id", "low", F.inline(single("slice", "at")))
    found = found.select("digest", "doc_id", (F.col("low") + F.col("inside")).alias("start"))
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    runs = slices.select("doc_id", "low", F.inline(in_runs("slice", "at")))
    taken = runs.select("doc_id", (F.col("low") + F.col("end")).alias("up"), (F.col("low") + F.col("start")).alias("down"))
    return taken.unionAll(first.select("doc_id", "start", F.col("start") + 1))


@F.arrow_udf(ArrayType(LongType()))
def _kept_runs(ranges: pa.Array) -> pa.Array:
    """Start and end of each run, one after the other."""
    out = []
    for own in ranges:
        up, down = (own.values.field(name).to_numpy(zero_copy_only=False) for name in ("up", "down"))
        taken = up > down
        start, end = runs_above(down[taken], up[taken])  # a document that comes twice is taken away from once
        kept = runs_above(np.append(up[~taken], end), np.append(down[~taken], start))
        out.append(np.column_stack(kept).ravel())
    return pa.array(out, pa.list_(pa.int64()))


def remove_repeats(documents: DataFrame, length: int = 100, most_bits: int = MOST_BITS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further up in the same one; strings never cross
    documents and are judged on the input. Adds ``kept`` (the remaining bytes, which may begin or end inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans``. A null text is empty. Needs ``doc_id`` (unique
    longs) and ``text`` of under 2**31 bytes; other columns stay, and any with the new names are replaced.
    ``most_bits``, a power of two, limits each bitmap; it changes how much is moved, never the result.
    """
    texts = documents.select("doc_id", "text")

    @F.arrow_udf(ArrayType(LongType()))
    def all_grams(column: pa.Array) -> pa.Array:
        return pa.array([anchors(text.as_py() or b"", length)[0] for text in column.cast(pa.binary())], pa.list_(pa.int64()))

    grams = _repeated(texts.select(F.explode(all_grams("text")).alias("digest")), "repeated-anchors", most_bits)
    firsts = stored(_first_neighbourhoods(texts, grams, length), "first-neighbourhoods")
    edges = _repeated_edges(stored(_open_slices(texts, firsts, length, most_bits), "open-slices"), length, most_bits)

    @F.arrow_udf(CUT)
    def cut(column: pa.Array, kept: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(column.cast(pa.binary()), kept, strict=True):
            data = text.as_py() or b""
            gram, _, _, low, high = anchors(data, length)
            again = grams.among(gram)
            runs = own.values.to_numpy() if own.is_valid else low[:0]
            start, end = runs_above(np.append(low[again], runs[1::2]), np.append(high[again] + 1, runs[::2]))
            out.append(cut_text(data, start, end - 1 + length))
        return pa.array(out, ARROW_CUT)

    # Repeated windows stay where the whole neighbourhood is the first of its kind, except for repeated edges.
    ranges = firsts.select("doc_id", F.col("low").alias("up"), (F.col("high") + 1).alias("down")).unionAll(edges)
    kept = ranges.groupBy("doc_id").agg(_kept_runs(F.collect_list(F.struct("up", "down"))).alias("kept_runs"))
    return cut_documents(documents, stored(kept, "kept-runs"), cut)
