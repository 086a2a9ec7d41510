"""Removal of byte ranges from texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from districtlens.llm.tables import join_stored


def merge_spans(starts: np.ndarray, ends: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch, and drop the results under ``least`` bytes."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[new], ends[np.append(new[1:], True)] if len(new) else ends
    long = ends - starts >= least
    return starts[long], ends[long]


CUT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])
ARROW_CUT = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def cut_text(text: bytes, starts: np.ndarray, ends: np.ndarray, least: int = 1) -> dict[str, bytes | int]:
    """What is left of a text without the spans, as a value of the type ``CUT``."""
    starts, ends = merge_spans(starts, ends, least)
    edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return {"kept": kept, "n_removed": int((ends - starts).sum()), "n_spans": len(starts)}


def cut_documents(documents: DataFrame, lists: DataFrame, cut: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``kept``, ``n_removed``, ``n_spans`` and ``n_bytes`` to every document.

    ``lists`` is a stored table of ``doc_id`` and one array. ``cut`` makes a ``CUT`` of a text and its array,
    which is null for documents without one. Columns of ``documents`` can have any names.
    """
    own = documents.drop("kept", "n_removed", "n_spans", "n_bytes")
    rows = own.select("doc_id", F.struct(*[F.col(f"`{name}`") for name in own.columns]).alias("document"))
    (values,) = (name for name in lists.columns if name != "doc_id")
    joined = join_stored(rows, lists.withColumnRenamed(values, "values"), "doc_id", "left")
    found = joined.select("document", cut(F.col("document.text"), F.col("values")).alias("cut"))
    size = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return found.select("document.*", "cut.*", size.alias("n_bytes"))
