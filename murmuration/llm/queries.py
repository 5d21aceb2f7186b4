"""The corpus operators over the tables of a data folder, with the parameters
that production runs use. Each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import (exact_dedup, packing, private_data, pseudo_likelihood, quality_classifier, simhash,
                             source_mix, token_counts, token_store, weak_supervision)
from murmuration.session import scratch_path

SHINGLE = 3
MAX_DISTANCE = 2
END_OF_TEXT = 1
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", F.monotonically_increasing_id())


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a network trained on the corpus finds every document."""
    return pseudo_likelihood.score(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    groups = exact_dedup.duplicate_groups(exact_dedup.numbered_rows(documents(spark, data_dir)))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    counts = token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a hash
    of the spans that stand openly in the text."""
    found = documents(spark, data_dir).select(
        "doc_id", private_data.find_personal_data.asNondeterministic()("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.KINDS),
                        F.sha2(listed(F.filter("found", lambda s: ~s["disguised"])), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    rated = weak_supervision.quality(documents(spark, data_dir), F.col("doc_id"))
    return rated.select(F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "posterior", "votes")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    mixed = source_mix.mix(_with_row(documents(spark, data_dir)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_with_row(documents(spark, data_dir)), SHINGLE, MAX_DISTANCE)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files and sum up what they hold."""
    path = scratch_path(spark, "token-store")
    token_store.write_tokens(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_store.with_checksum(token_store.read_tokens(spark, path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document looks to a classifier that learnt from two thirds
    of the labels; the others are held out to measure it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = quality_classifier.score(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"),
                                      ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
