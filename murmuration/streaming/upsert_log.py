"""A keyed result table maintained by micro-batches.

Each micro-batch of an ``update``-mode aggregation carries the new value of
every key it touched. ``write_batch`` stores those rows under
``<path>/batch=<id>``, replacing the folder if the batch is replayed after a
restart, so a batch is applied exactly once. ``read_current`` returns, per
key, the row of the newest batch: a plain aggregation, distributed like any
other. Every ``BATCHES_A_SNAPSHOT`` batches all of them are folded into a snapshot,
so a read takes in a bounded number of folders however long a stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources import fs

BATCH = "batch"
SNAPSHOT = "snapshot"
BATCHES_A_SNAPSHOT = 20


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def batch_writer(path: str, keys: Sequence[str] | None = None):
    """A ``foreachBatch`` function writing each batch under its id. With ``keys`` it
    also folds batches into snapshots as the stream goes on."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)
        if keys is not None:
            compact_now_and_then(df.sparkSession, batch_id, path, keys)
    return write


def _committed(spark: SparkSession, path: str, kind: str, after: int = -1) -> list[int]:
    """Ids above ``after`` of completely written folders of one kind, in ascending order."""
    ids = [int(name.split("=", 1)[1]) for name in fs.child_names(spark, path) if name.startswith(f"{kind}=")]
    return sorted(i for i in ids if i > after and fs.exists(spark, f"{path.rstrip('/')}/{kind}={i}/_SUCCESS"))


def read_current(spark: SparkSession, path: str, keys: Sequence[str],
                 schema: str | None = None) -> DataFrame:
    """The newest row of every key over all committed batches."""
    path = path.rstrip("/")
    snapshots = _committed(spark, path, SNAPSHOT)
    since = snapshots[-1] if snapshots else -1
    batches = _committed(spark, path, BATCH, after=since)
    tables = [spark.read.parquet(f"{path}/{SNAPSHOT}={since}").withColumn(BATCH, F.lit(since))] if snapshots else []
    if batches:
        tables.append(spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH}={i}" for i in batches]))
    if not tables:
        if schema is None:
            raise FileNotFoundError(f"no batch written under {path}")
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, tables)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Fold all committed batches into one snapshot, so that reads skip them.

    A snapshot counts once it is completely written. A batch that is replayed
    after a restart writes the same rows again, which the snapshot already
    holds. Folded batches are left in place for a clean-up job.
    """
    snapshots = _committed(spark, path, SNAPSHOT)
    batches = _committed(spark, path, BATCH, after=snapshots[-1] if snapshots else -1)
    if batches:
        read_current(spark, path, keys).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/{SNAPSHOT}={batches[-1]}")


def compact_now_and_then(spark: SparkSession, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """``compact`` after every ``BATCHES_A_SNAPSHOT``-th batch."""
    if (batch_id + 1) % BATCHES_A_SNAPSHOT == 0:
        compact(spark, path, keys)


def read_newest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest written batch (optionally older than ``before``)."""
    ids = [i for i in _committed(spark, path, BATCH) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{BATCH}={ids[-1]}")
