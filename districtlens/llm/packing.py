"""Packing of tokenized documents into training sequences of a fixed size.

Documents are tokenized where they lie and cut into pieces that fit a sequence. Pieces, without their text,
are dealt out at random and packed group by group: best fit first, then a local search that exchanges pieces
between underfull sequences until some of them are empty.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from districtlens.llm.expressions import spare_name
from districtlens.llm.tables import join_stored, small_batches, stored

VOCABULARY = "word_bpe_49k.json"


# Letters of Latin scripts, then punctuation: two tokens' worth of text whatever stands around them.
PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F]*)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """Letter that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, kept for words seen before.

    The tokenizer never joins characters across a blank, so a text has the ids of its words in a row. Plain
    words skip the tokenizer's normalising steps, which cost several times the merging itself.
    """

    def __init__(self, path: str, size: int = 500_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.size = size

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            parts = (part.lower().encode().decode("latin-1").translate(self.letters) for part in plain.groups() if part)
            ids = [token.id for part in parts for token in self.merge(part)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= self.size:
            self.clear()
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenize(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, each document closed by token 0.

    Replaces ``text`` by ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is the single token 0. The path
    of the tokenizer file has to exist on every machine; it defaults to the word vocabulary in the folder
    that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = word_ids(path)
        return pa.array((ids.encode(text.as_py() or "") + bytes(4) for text in texts), pa.binary())

    size = 4 * capacity
    all_ids = spare_name(documents, "all_ids")
    last = F.floor((F.octet_length(all_ids) - 1) / size).cast("int")
    pieces = documents.withColumn(all_ids, encode("text")).drop("text", "piece", "start", "length", "ids")
    return (
        pieces.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("ids", F.col(all_ids).substr(F.col("piece") * size + 1, F.lit(size)))
        .withColumns(
            {
                "start": F.col("piece").cast("long") * capacity,
                "length": F.floor(F.octet_length("ids") / 4).cast("long"),
            }
        )
        .drop(all_ids)
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put pieces, longest first, where the least room is left over; returns the pieces of every bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r tokens of room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(piece)
        else:
            room, chosen = capacity, len(bins)
            bins.append([piece])
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def swap_search(bins: list[list[int]], lengths: np.ndarray, capacity: int, patience: int = 64) -> list[list[int]]:
    """Empty underfull bins by exchanging their pieces for shorter ones of fuller bins.

    The emptiest bin gives: a piece moves, one is swapped for one, two for one, or one for two, whichever
    fills the other bin most. Each exchange moves tokens to a fuller bin, so the sum of squared fills rises
    and the search ends. It stops when the room left over is less than a bin, or after ``patience`` bins in
    a row that can't be emptied.
    """
    fill = np.array([lengths[own].sum() for own in bins], np.int64)
    failures = 0
    order = np.argsort(fill, kind="stable").tolist()
    for giver in order:
        alive = fill > 0
        if capacity * alive.sum() - fill[alive].sum() < capacity or failures >= patience:
            break
        while bins[giver]:
            takers = np.flatnonzero((fill < capacity) & (fill >= fill[giver]) & (np.arange(len(fill)) != giver))
            exchange = _best_exchange(bins, lengths, capacity - fill, giver, takers)
            if exchange is None:
                break
            taker, given, taken = exchange
            for source, target, moved in ((giver, taker, given), (taker, giver, taken)):
                for piece in moved:
                    bins[source].remove(piece)
                    bins[target].append(piece)
            gain = int(lengths[given].sum() - lengths[taken].sum())
            fill[taker] += gain
            fill[giver] -= gain
        failures = failures + 1 if bins[giver] else 0
    return [own for own in bins if own]


def _best_exchange(
    bins: list[list[int]], lengths: np.ndarray, room: np.ndarray, giver: int, takers: np.ndarray
) -> tuple[int, list[int], list[int]] | None:
    """The taker, the pieces it gets and those it gives back that move most tokens into it."""
    if not len(takers):
        return None
    own = bins[giver]
    gifts = [[piece] for piece in own] + [[a, b] for i, a in enumerate(own[:32]) for b in own[i + 1 : 32]]
    gift_sizes = np.array([lengths[gift].sum() for gift in gifts])
    returns: list[tuple[int, list[int]]] = []
    for taker in takers.tolist():
        held = bins[taker]
        returns.append((taker, []))
        returns += [(taker, [piece]) for piece in held]
        returns += [(taker, [a, b]) for i, a in enumerate(held[:8]) for b in held[i + 1 : 8]]
        if len(returns) > 20_000:
            break
    sizes = np.array([lengths[back].sum() if back else 0 for _, back in returns])
    rooms = room[[taker for taker, _ in returns]]
    order = np.argsort(gift_sizes)
    best = np.searchsorted(gift_sizes[order], sizes + rooms, side="right") - 1
    gain = np.where(best >= 0, gift_sizes[order][np.maximum(best, 0)] - sizes, 0)
    chosen = int(gain.argmax())
    if gain[chosen] <= 0:
        return None
    return returns[chosen][0], gifts[order[best[chosen]]], returns[chosen][1]


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the sequence of every piece and its place there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns travel along and
    any with the new names are replaced. Sequences hold at most ``capacity`` tokens without gaps. Groups of
    up to ``group_rows`` pieces are packed on their own, which costs at most a part of a sequence each.
    """
    pieces = pieces.drop("sequence_id", "offset")
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([*pieces.schema.fields, *added])

    def place(rows: pa.Table, first: int) -> tuple[pa.Table, int]:
        lengths = rows["length"].to_numpy().astype(np.int64)
        bins = swap_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, own in enumerate(bins, first):
            sequence[own] = number
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        placed = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return placed, first + len(bins)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= group_rows:
                placed, number = place(pa.Table.from_batches(waiting), number)
                yield from placed.to_batches(max_chunksize=10_000)
                waiting, rows = [], 0
        if rows:
            yield from place(pa.Table.from_batches(waiting), number)[0].to_batches(max_chunksize=10_000)

    key = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(key).sortWithinPartitions(key, "doc_id", "piece")
    return dealt.mapInArrow(fill, schema)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenized pieces of all documents with their sequence and place in it.

    Tokens are written once; only lengths are shuffled for the packing, and the places found are joined back.
    """
    tokenized = tokenize(documents, vocabulary, capacity)
    row = spare_name(tokenized, "row")
    numbered = tokenized.withColumn(row, F.monotonically_increasing_id())
    with small_batches(documents.sparkSession, 1000):
        pieces = stored(numbered, "token-pieces")
    places = pack(pieces.select("doc_id", "piece", "length", row), capacity).select(row, "sequence_id", "offset")
    placed = join_stored(pieces.drop("sequence_id", "offset"), stored(places, "sequence-places"), row)
    return placed.drop(row)
