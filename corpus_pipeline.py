"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a table that is written and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, near_text, packing, quality, toxicity
from orderlake.session import stored


def passing_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their text and host."""
    return quality.judge(docs).where("kept").select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the `labels` table does not take for toxic."""
    weights = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, weights).where("predicted = 0").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_text.near_duplicates(docs).where("chosen").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources starts to take it: 0, 1 or 2 times."""
    sized = docs.withColumn("size", mixing.word_count())
    copies = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixing.mix(sized).withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", passing_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", distinct_texts),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
