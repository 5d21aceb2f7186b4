"""Token ids of documents in ORC files.

Documents are dealt to files by ranges of their ids and lie in ascending
order within each file, so a file, a stripe and each of its row groups cover
a narrow range of ids. ORC stores the token ids run-length encoded, keeps the
least and largest document id of every row group in its index, and a Bloom
filter of them beside it. A lookup of a few documents therefore reads only the
row groups that can hold them, and a full read is split by stripes.

``shard`` numbers the files in ascending order and ``shard_start`` counts the
ids before a document in its file. With the files' totals that gives each
document's place in the whole corpus.

Odd input: a null text counts as empty and has only its end id. Null document
ids come first. Documents with equal ids lie in order of their texts. An empty
table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.common import texts
from murmuration.llm.pretokens import WordEncoder, encoder

SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, tokens array<int>"
OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    of, before = encoder(WordEncoder, tokenizer), 0
    end = np.array([end_id], of.type).tobytes()
    for batch in batches:
        for at in range(0, len(batch), 1024):
            rows = batch.slice(at, 1024)
            ids = [of.encode(t.decode()) + end for t in texts(rows["text"])]
            edges = np.cumsum([0, *map(len, ids)]) // of.type.itemsize
            tokens = pa.array(np.frombuffer(b"".join(ids), of.type).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["shard"], pa.array(before + edges[:-1]), pa.array(np.diff(edges)),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), tokens)],
                names=["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
            before += int(edges[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``), each followed by
    ``end_id``, to a new folder of ORC files."""
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").select("doc_id", F.spark_partition_id().alias("shard"), "text")
     .mapInArrow(lambda it: _encode(it, tokenizer, end_id), SCHEMA)
     .write.options(**OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``tokens``."""
    stored = spark.read.schema(SCHEMA).orc(path)
    # One row for each file, of which there are as many as shuffle partitions.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (stored.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def with_checksum(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` counted anew from the ids, and
    ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch["tokens"].offsets.to_numpy()
            ids = memoryview(batch["tokens"].values.to_numpy().astype("<u4")).cast("B")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(edges), pa.int64()),
                 pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())],
                          pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (stored.select("doc_id", "start", "tokens")
            .mapInArrow(check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
