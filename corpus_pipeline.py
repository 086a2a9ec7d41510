"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and ``folder`` holds the
other tables, and returns a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm import dart_minhash, decontamination, language_id, line_dedup, packing
from districtlens.llm.tables import join_stored, stored

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those in which no language stands out."""
    predicted = language_id.identify_language(docs, labelled=docs)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return predicted.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents made of nothing else go."""
    kept = line_dedup.deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates."""
    classes = dart_minhash.near_duplicates(docs)
    copies = stored(classes.where("doc_id != class_id").select("doc_id"), "near-duplicates")
    return join_stored(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.decontaminate(docs, benchmark).where("NOT contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
