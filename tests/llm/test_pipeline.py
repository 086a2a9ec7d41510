"""The stages in a row over the small corpus."""

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F


def test_stages_keep_columns_and_pack_what_is_left(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    first = docs.orderBy("doc_id").first()
    # Made up: rows that every cleaning stage has to cope with, and an exact copy.
    extra = [(90001, None, None, None, None), (90002, "", "en", "x", 0), (90003, "12 34", None, "x", 5), (90004, first.text, "en", "x", 1)]
    docs = docs.unionAll(spark.createDataFrame(extra, docs.schema))
    columns, ids = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    left = {row.doc_id for row in docs.select("doc_id").collect()}
    assert 0.5 * ids < len(left) < ids and not left & {90001, 90002, 90003, 90004}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).toPandas()
    assert set(packed.doc_id) == left
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()
    assert all(len(np.frombuffer(row.ids, "<u4")) == row.length for row in packed.itertuples())
