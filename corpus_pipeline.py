"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it left and
the data folder, and its result is written as Parquet before the next stage
reads it. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.llm import exact_dedup, packing, queries, simhash, source_mix, weak_supervision
from murmuration.llm.common import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules' votes speak against."""
    return weak_supervision.keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE, queries.MAX_DISTANCE)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return source_mix.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces in sequences that each hold the same mix of sources."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_OF_TEXT)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near-duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
