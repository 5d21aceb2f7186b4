"""Exact de-duplication with a streaming registry of contents.

Texts are equal when they are identical without white space
(``[ \\t\\n\\v\\f\\r]``). A streaming aggregation keeps one entry per content
digest for ever, in Spark's RocksDB state store on the executors' disks:
the number of copies, the copy that stays, and where its content lies (its
row in the written corpus). Map-side aggregation turns all copies of a text
within a task into one row before anything is shuffled, so a text that makes
up a third of the corpus costs one row per task.

A digest that was seen before is a hit, not yet a proof. For hits the full
contents are fetched from the written corpus and compared byte by byte; texts
that differ under one digest are told apart and grouped on their own.

Odd input: a null text counts as empty, so null, empty and blank texts are
copies of each other. A null ``doc_id`` loses ties. Rows that repeat in every
column are copies, of which one stays. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from murmuration.llm.common import numbered_rows, texts, written
from murmuration.operators.skew import join_by_unique_key
from murmuration.session import rocksdb_state, scratch_path
from murmuration.streaming import upsert_log

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of digests that one micro-batch reads.
BATCH_BYTES = 32 << 30


@F.arrow_udf(StringType())
def content_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of a text without its white space, in lower-case hex."""
    return pa.array([hashlib.sha256(t.translate(None, WHITE_SPACE)).hexdigest() for t in texts(text)],
                    pa.string())


def content(text: Column) -> Column:
    """The text without its white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _best() -> Column:
    """Orders copies: most characters first, then the smallest id."""
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                    "doc_id", "row")


def start_registry(fingerprints: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the registry of contents over a stream of fingerprints.

    ``fingerprints`` has ``digest``, ``doc_id``, ``n_chars`` and ``row``.
    Changed entries go to the upsert log at ``out``. Started again with the
    same ``checkpoint``, the stream goes on from its stored state, so copies
    of texts seen in any earlier run are found.
    """
    entries = fingerprints.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                                 F.min(_best()).alias("stays"))
    with rocksdb_state(fingerprints.sparkSession):
        return (entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(upsert_log.batch_writer(out)).start())


def _registry(spark: SparkSession, fingerprints: DataFrame) -> DataFrame:
    """The registry after all written fingerprints have gone through it."""
    folder = scratch_path(spark, "registry")
    source = fingerprints.inputFiles()[0].rpartition("/")[0]
    stream = (spark.readStream.schema(fingerprints.schema).option("maxBytesPerTrigger", BATCH_BYTES)
              .parquet(source))
    start_registry(stream, f"{folder}/entries", f"{folder}/checkpoint").awaitTermination()
    return written(upsert_log.read_current(
        spark, f"{folder}/entries", ["digest"],
        schema="digest string, group_size bigint, "
               "stays struct<shorter:int,unnamed:boolean,doc_id:bigint,row:bigint>"), "contents")


def duplicate_groups(rows: DataFrame, digest: Callable[..., Column] = content_digest) -> DataFrame:
    """For each row of ``numbered_rows``: ``row``, ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest``.

    Of equal texts the one with the most characters stays, then the smallest
    ``doc_id``. ``digest`` may be any function of the text that is equal for
    equal contents.
    """
    spark = rows.sparkSession
    text = F.col("doc.text")
    prints = written(rows.select("row", F.col("doc.doc_id").cast("bigint").alias("doc_id"),
                                 F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
                                 digest(text).alias("digest")), "fingerprints")
    registry = _registry(spark, prints)
    hits = registry.filter("group_size > 1").select("digest", "group_size")
    # The full contents of all hits, each text once per digest.
    contents = join_by_unique_key(prints.select("row", "digest"), hits, "digest", "group_size")
    contents = (rows.join(contents, "row").groupBy("digest", content(text).alias("content"))
                .agg(F.count(F.lit(1)).alias("copies")))
    clashes = written(contents.groupBy("digest").agg(F.count(F.lit(1)).alias("contents"))
                      .filter("contents > 1").select("digest"), "clashes")
    result = join_by_unique_key(prints, registry, "digest", "group_size")
    if not clashes.isEmpty():
        result = _told_apart(rows, prints, clashes).unionByName(result.join(clashes, "digest", "left_anti"))
    return result.select("row", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                         (F.col("row") == F.col("stays.row")).alias("kept"), "digest")


def _told_apart(rows: DataFrame, prints: DataFrame, clashes: DataFrame) -> DataFrame:
    """Rows whose digest stands for several contents, grouped by content."""
    mixed = written(rows.select("row", content(F.col("doc.text")).alias("content"))
                    .join(prints.join(clashes, "digest"), "row"), "clashing-rows")
    groups = mixed.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("group_size"),
                                                    F.min(_best()).alias("stays"))
    return mixed.join(groups, ["digest", "content"]).drop("content")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = numbered_rows(docs)
    kept = duplicate_groups(rows).filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
