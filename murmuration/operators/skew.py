"""Joins that stay balanced when one key holds a large share of the rows.

A follow graph has members followed by a tenth of all edges, and an activity
log has pages that collect a tenth of all actions. A plain shuffle join sends
every row of such a key to one task. ``salted_join`` finds the heavy keys with
one partial aggregation, spreads their rows on the large side over several
salt values, and copies the matching rows of the other side once per salt;
light keys keep a single salt, so they shuffle exactly as before.

The heavy-key table holds at most ``1 / share`` rows by construction (each
heavy key carries more than ``share`` of all rows), so broadcasting it is
safe at any data size. Adaptive execution's skew-join splitting
(``spark.sql.adaptive.skewJoin.enabled``) stays on as a second line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import ensure_checkpoint_dir

SALT = "_salt"
BUCKETS = "_salt_buckets"
HOT_HASH = "_hot_hash"


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001) -> DataFrame:
    """Keys holding (about) more than ``share`` of the rows: ``_hash`` (64-bit
    hash of the key columns), ``_rows`` and ``_total``. Never more than ``1 / share`` rows.

    One global aggregation finds them: a frequent-items sketch over the key
    hash, merged across tasks, next to the exact row count. The choice only
    decides which keys are split; join results are exact whichever keys it
    picks.
    """
    capacity = max(1, int(math.ceil(1.0 / share)))
    tracked = 2 ** math.ceil(math.log2(max(64, 4 * capacity)))
    key_hash = F.xxhash64(*[F.col(k) for k in keys])
    summary = df.select(key_hash.alias("_hash")).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(_hash, {capacity}, {tracked})").alias("_top"))
    return (summary.select("_total", F.explode("_top").alias("_item"))
            .select(F.col("_item.item").alias("_hash"), F.col("_item.count").alias("_rows"), "_total")
            .filter(F.col("_rows") > F.col("_total") * F.lit(share)))


def salt_plan(big: DataFrame, on: Sequence[str], share: float = 0.001) -> DataFrame:
    """Heavy keys of ``big`` (as key hashes) with the salt buckets each gets:
    one for every ``share`` of all rows, so about ``1 / share`` in all."""
    hot = heavy_keys(big, on, share=share)
    buckets = F.ceil(F.col("_rows") / (F.col("_total") * F.lit(share))).cast("int")
    return hot.select(F.col("_hash").alias(HOT_HASH), buckets.alias(BUCKETS))


def salted_join(big: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner",
                share: float = 0.001, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` with ``other`` on columns ``on``, splitting heavy keys.

    ``how`` is one that keeps or filters rows of ``big`` only: inner, left,
    left_semi or left_anti. Rows of ``big`` for a heavy key get a salt from a
    hash of their own content (deterministic, so a retried task rebuilds the
    same rows); ``other``'s rows for that key are copied once per salt.
    ``hot`` may pass a heavy-key table computed once by ``salt_plan`` (for
    iterative jobs that join the same large side many times).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    on = list(on)
    if hot is None:
        # Written once, so that both sides see the same keys.
        ensure_checkpoint_dir(big.sparkSession)
        hot = salt_plan(big, on, share=share).checkpoint()
    big_s = salt_large_side(big, on, hot)
    other_s = salt_small_side(other, on, hot)
    return big_s.join(other_s, on + [SALT], how).drop(SALT)


def _tag(df: DataFrame, on: Sequence[str], hot: DataFrame) -> DataFrame:
    hashed = df.withColumn(HOT_HASH, F.xxhash64(*[F.col(k) for k in on]))
    return hashed.join(F.broadcast(hot), HOT_HASH, "left").drop(HOT_HASH)


def salt_large_side(big: DataFrame, on: Sequence[str], hot: DataFrame) -> DataFrame:
    """``big`` with a ``_salt`` column: a content hash modulo the key's
    buckets for heavy keys (deterministic, so retries rebuild the same
    rows), 0 otherwise."""
    content_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    return _tag(big, on, hot).withColumn(
        SALT, F.when(F.col(BUCKETS).isNull(), F.lit(0))
        .otherwise(F.pmod(content_hash, F.col(BUCKETS)).cast("int"))).drop(BUCKETS)


def salt_small_side(other: DataFrame, on: Sequence[str], hot: DataFrame) -> DataFrame:
    """``other`` with a ``_salt`` column: one copy per bucket for heavy
    keys, a single copy with salt 0 otherwise."""
    return _tag(other, on, hot).withColumn(
        SALT, F.explode(F.when(F.col(BUCKETS).isNull(), F.array(F.lit(0)))
                        .otherwise(F.sequence(F.lit(0), F.col(BUCKETS) - 1)))).drop(BUCKETS)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks.

    A row with a huge count is first cut into chunks of at most ``chunk``
    copies; the chunks are redistributed before they are expanded, so no
    single task writes all copies of one row.
    """
    n = F.col(count_col)
    chunks = (df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
              .repartition("_chunk", *[c for c in df.columns if c != count_col]))
    copies = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    return (chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .drop("_chunk", "_copy", count_col))


def join_by_unique_key(rows: DataFrame, lookup: DataFrame, key: str, rows_of_key: str,
                       share: float = 0.001, n_rows: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per key and
    knows in column ``rows_of_key`` how many rows of ``rows`` the key has.

    Keys with more than ``share`` of all rows number fewer than ``1 / share``,
    so their lookup rows are broadcast and their rows stay where they are. All
    other keys meet in an ordinary join. Both inputs are read twice and should
    be written or cached tables. ``n_rows`` saves counting ``rows`` where it is known.
    """
    limit = share * (rows.count() if n_rows is None else n_rows)
    heavy = F.broadcast(lookup.filter(F.col(rows_of_key) > limit))
    light = lookup.filter(F.col(rows_of_key) <= limit)
    return (rows.join(heavy, key)
            .unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key)))
