"""Benchmark decontamination: find passages of test questions inside training documents.

Every run of ``window`` words of a benchmark item is a pattern of one Aho-Corasick automaton, which reads
each document once, whatever the number of patterns. Words are runs of letters, digits and non-ASCII
characters, compared without regard to the case of A to Z. The automaton travels to the documents, so they
are not shuffled; a benchmark too large for one automaton is searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.llm.expressions import spare_name
from districtlens.llm.tables import stored
from districtlens.session import cut_lineage

# Per byte: A to Z lower-cased, other ASCII but letters and digits blank, the rest as it is.
FOLD = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
)
FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("passages", pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))),
        ("items", pa.list_(pa.string())),
    ]
)
FOUND_TYPE = (
    "struct<n_words:long,passages:array<struct<first:long,last:long,start:long,end:long>>,items:array<string>>"
)


@lru_cache(maxsize=2)
def build_automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """Automaton over every window of the items; an item with fewer words is one window."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = text.encode().translate(FOLD).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            key = f" {b' '.join(run).decode('latin-1')} "
            windows.setdefault(key, (len(run), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def find_passages(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Words of a UTF-8 text, its merged runs of benchmark words, and the ids of the items they come from.

    A run has its first and last word, and its start and end in the text as code points.
    """
    folded = text.translate(FOLD)
    words = folded.split()
    if not words or not len(automaton):
        return {"n_words": len(words), "passages": [], "items": []}
    flat = b" %b " % b" ".join(words)
    hits = list(automaton.iter(flat.decode("latin-1")))
    if not hits:
        return {"n_words": len(words), "passages": [], "items": []}
    blanks = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in hits]) - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size - 1 for _, (size, _) in hits], 1)
    np.add.at(change, last + 1, -1)
    first, after = _runs(np.cumsum(change[:-1]) > 0)
    starts, ends = _runs(np.frombuffer(folded, np.uint8) != 32)
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    passages = [
        {"first": a, "last": b - 1, "start": points[starts[a]], "end": points[ends[b - 1]]}
        for a, b in zip(first, after, strict=True)
    ]
    return {"n_words": len(words), "passages": passages, "items": sorted(set().union(*(x for _, (_, x) in hits)))}


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of true values, and the place after its end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _search(items: Iterable[tuple[str, str]], window: int):
    """Column function that looks for the items in a text."""
    known = tuple(items)

    @F.arrow_udf(FOUND_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        automaton = build_automaton(known, window)
        return pa.array((find_passages(text.as_py() or b"", automaton) for text in texts.cast(pa.binary())), FOUND)

    return search


def _covered_words(passages: Column) -> Column:
    """Words inside at least one passage; passages may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).cast("long").alias("reach"))

    def extend(state: Column, passage: Column) -> Column:
        reach = F.greatest(state["reach"], passage["last"])
        new = reach - F.greatest(state["reach"], passage["first"] - 1)
        return F.struct((state["total"] + F.greatest(new, F.lit(0).cast("long"))).alias("total"), reach.alias("reach"))

    return F.aggregate(F.array_sort(passages), start, extend, lambda state: state["total"])


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20, max_bytes: int = 16 << 20
) -> DataFrame:
    """Add what each document shares with the benchmark, and whether that makes it contaminated.

    New columns: ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (ids of the items found,
    sorted as strings), ``passages`` (see ``find_passages``) and ``contaminated``: at least one word in
    ``share`` is hit. A null text has no words. Needs ``doc_id`` and ``text``; documents keep their other
    columns, and any with these names are replaced. ``benchmark`` has ``item_id`` and ``text``; its null or
    wordless items are never found.

    An automaton holds up to ``max_bytes`` of benchmark text. A larger benchmark is searched part by part,
    each part's finds written to the checkpoint folder before the next is loaded. They are merged by the numbers
    that the documents' rows get when written there first, so ids can be null or repeated.
    """
    known = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // max_bytes
    hits = spare_name(documents, "hits")
    if parts == 1:
        found = documents.withColumn(hits, _search(map(tuple, known.collect()), window)("text"))
    else:
        row = spare_name(documents, "row")
        numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
        finds = []
        for part in range(parts):
            items = known.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
            search = _search(map(tuple, items), window)
            finds.append(cut_lineage(numbered.select(row, search("text").alias("found"))))
        merged = finds[0]
        for other in finds[1:]:
            merged = merged.unionAll(other)
        together = F.struct(
            F.max("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.passages")).alias("passages"),
            F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items"),
        )
        found = numbered.join(merged.groupBy(row).agg(together.alias(hits)), row).drop(row)
    return (
        found.withColumns(
            {
                "n_words": F.col(hits)["n_words"],
                "n_hit": _covered_words(F.col(hits)["passages"]),
                "items": F.array_sort(F.col(hits)["items"]),
                "passages": F.col(hits)["passages"],
            }
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
        .drop(hits)
    )
