"""Corpus jobs: each takes (spark, data_dir) and returns the result over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import extraction, mixing, near_text, near_vectors, packing, quality, rule_ensemble, token_counts, toxicity, whitening


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in 2048-token sequences, its ids given by their checksum."""
    pieces = packing.pack(read(spark, data_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(read(spark, data_dir, "documents").select("doc_id", "source", F.col("text")), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distrusted")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, weights).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of two words."""
    found = near_text.near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"), words=2, keep_text=False)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every thousand characters of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.every(1000))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector."""
    return near_vectors.near_vectors(read(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules over its statistics."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return rule_ensemble.quality_scores(docs, read(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading principal components, scaled to unit variance."""
    found = whitening.whiten(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found = found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
