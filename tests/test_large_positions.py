"""Positions and sessions over many partitions, cached and written."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from murmuration.operators.indexing import dense_index
from murmuration.operators.sessions import user_sessions
from murmuration.session import scratch_path
from murmuration.streaming import upsert_log

ACTIONS = 3_000_000


def test_sessions_match_a_plain_window_however_they_are_used(spark):
    """Made-up actions; member 0 makes a third of them."""
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        who = F.when(F.col("id") % 3 == 0, 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(50_000)))
        activity = spark.range(ACTIONS).select(
            F.col("id").alias("action_id"), who.cast("bigint").alias("by_who"), F.lit(1).cast("bigint").alias("what_page"),
            F.lit("view").alias("action_type"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000_000)).alias("action_time"))
        by_time = Window.partitionBy("by_who").orderBy("action_time")
        begins = F.when(F.col("action_time") - F.lag("action_time").over(by_time) <= 1800, 0).otherwise(1)
        want = (activity.withColumn("begins", begins)
                .withColumn("no", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("by_who", "no").agg(F.min("action_time"), F.max("action_time"), F.count(F.lit(1))))
        total = lambda df: tuple(df.select(F.xxhash64(*[F.col(f"`{c}`").cast("bigint") for c in df.columns]).alias("h"))
                                 .agg(F.count("h"), F.bit_xor("h")).first())
        expected = total(want)
        sessions = user_sessions(activity)
        assert total(sessions) == expected
        cached = sessions.persist()
        assert total(cached) == expected
        cached.unpersist()
        path = scratch_path(spark, "sessions-test")
        sessions.write.parquet(path)
        assert total(spark.read.parquet(path)) == expected

        index = dense_index(activity.select((F.col("action_id") * 7).alias("key")), "key").persist()
        assert index.filter("idx * 7 <> key").isEmpty() and index.count() == ACTIONS
        index.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_compacted_log_reads_the_same_and_survives_a_replay(spark):
    path = scratch_path(spark, "log-test")
    batch = lambda rows: spark.createDataFrame(rows, "k int, v int")
    now = lambda: sorted(map(tuple, upsert_log.read_current(spark, path, ["k"]).collect()))
    upsert_log.write_batch(batch([(1, 1), (2, 1)]), 0, path)
    upsert_log.write_batch(batch([(2, 2)]), 1, path)
    upsert_log.compact(spark, path, ["k"])
    assert now() == [(1, 1), (2, 2)]
    upsert_log.write_batch(batch([(2, 2)]), 1, path)
    upsert_log.write_batch(batch([(3, 3), (1, 3)]), 2, path)
    assert now() == [(1, 3), (2, 2), (3, 3)]
    upsert_log.compact(spark, path, ["k"])
    assert now() == [(1, 3), (2, 2), (3, 3)]
