"""Tokenized pieces and their sequences."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from districtlens.llm import packing
from districtlens.llm.tables import BATCH_ROWS

ODD = [
    "Plain words, and more words. It's 3.14 o'clock!",
    "Été À la ñandú ß İstanbul ΣΑΣ",
    "tabs\tand\x1fcontrols\x85here there  twice\r\n\nlines",
    "a.b, c.., <|endoftext|> <|startoftext|>x emoji 👩‍👩‍👧 é",
    "",
]


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = [*ODD, " ".join(ODD * 40), None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = packing.tokenize(documents, capacity=64).orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        own = [row for row in rows if row.doc_id == doc_id]
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.start for row in own] == [64 * i for i in range(len(own))]
        assert all(row.length == 64 for row in own[:-1]) and sum(row.length for row in own) == len(ids)


def test_sequences_are_gapless_and_few(spark):
    rng = np.random.default_rng(3)
    lengths = np.concatenate([rng.integers(1, 101, 3000), np.full(40, 100), np.full(200, 51)])
    rows = [(i, 0, int(n)) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long").withColumn("offset", F.lit("x"))
    packed = packing.pack(pieces.coalesce(1), capacity=100).toPandas()
    assert sorted(packed.doc_id) == list(range(len(lengths)))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 100
        assert (own.offset == own.length.cumsum() - own.length).all()
    fewest = max(np.ceil(lengths.sum() / 100), (lengths > 50).sum())  # two such pieces never share a sequence
    assert packed.sequence_id.nunique() <= 1.01 * fewest
    assert packing.pack(pieces.limit(0)).count() == 0


def test_search_empties_bins_that_best_fit_leaves():
    lengths = np.array([6, 6, 5, 5, 4, 4, 3, 3, 2, 2])
    poor = [[0, 8], [1, 9], [2, 6], [3, 7], [4], [5]]
    better = packing.swap_search([list(own) for own in poor], lengths, 10)
    assert len(better) < len(poor)
    fills = lambda bins: sum(int(lengths[own].sum()) ** 2 for own in bins)
    assert fills(better) > fills(poor)
    assert sorted(piece for own in better for piece in own) == list(range(10))
    assert all(lengths[own].sum() <= 10 for own in better)


def test_few_documents_are_tokenized_at_a_time(spark, monkeypatch):
    before, during, stored = spark.conf.get(BATCH_ROWS), {}, packing.stored

    @F.arrow_udf("int")
    def rows_at_once(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    def watched(table, purpose):
        during[purpose] = spark.range(0, 3000, 1, 1).select(rows_at_once("id").alias("n")).agg(F.max("n")).first()[0]
        return stored(table, purpose)

    monkeypatch.setattr(packing, "stored", watched)
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert packing.pack_documents(documents).count() == 2
    assert during["token-pieces"] <= 1000
    assert spark.conf.get(BATCH_ROWS) == before
