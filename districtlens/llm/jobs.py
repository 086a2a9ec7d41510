"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm import (
    chunk_dedup,
    dart_minhash,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    packing,
    phrases,
    quality_rules,
    simhash,
    suffix_dedup,
    url_filter,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, for a corpus built from raw HTML."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule or score."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and the verdict of the quality rules for every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(documents, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.tokenize(_table(spark, folder, "documents").select("doc_id", "text"))
    lengths = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(lengths).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network that never saw the held-out fifth of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = language_id.identify_language(documents, labelled=documents.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document; a document unlike all others is alone in its class."""
    return dart_minhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus, literally or almost."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def unrepeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier, as counts and a digest."""
    kept = suffix_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold already."""
    return chunk_dedup.deduplicate_chunks(_table(spark, folder, "documents").select("doc_id", "text"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding along the main components, uncorrelated and with variance one.

    Entries are rounded down to multiples of 1/64 and moved by a million, which makes them whole and positive.
    """
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")

    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry) < float("inf"), F.lit(False))

    rounded = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * 64) + 1_000_000)
    whole = embeddings.where(F.forall("embedding", finite)).select("vec_id", rounded.alias("x"))
    return whitening.whiten(whole).select(
        "vec_id",
        F.posexplode("whitened").alias("at", "whitened"),
        "n",
        "deviation",
        "explained",
        "identity_error",
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest collocations of every language among phrases of two to five words."""
    return phrases.collocations(_table(spark, folder, "documents").select("text", "lang"))
