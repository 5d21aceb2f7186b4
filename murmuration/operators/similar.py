"""Members who follow nearly the same ids, without comparing all pairs.

The ids of each set are ordered from the least followed to the most followed.
Two sets that share enough ids to be similar also share some among their first
ones, so only sets with common rare ids are compared in full (prefix filtering;
Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). The longer a set,
the more common ids are asked for. An id that everybody follows stands
last and brings hardly any sets together.

Most sets that meet in this way have little else in common. Each carries a bitmap in which
every id of the set flips one bit. Two bitmaps differ in at most as many bits as there are
ids in only one of the sets, so most pairs are seen to be too different at
once and are never written out (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

Equal sets are compared once and take part in the result one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.operators.graph import cut_lineage
from murmuration.operators.indexing import numbered
from murmuration.operators.skew import (SALT, join_by_unique_key, salt_large_side, salt_plan, salt_small_side,
                                        salted_join)
from murmuration.session import ensure_checkpoint_dir


#: 64-bit words of a bitmap. It tells sets of up to some 150 ids apart; larger ones are compared as before.
WORDS = 4


def _asked(size: Column, threshold: float) -> Column:
    """How many of its first ids a set must share with a similar one: a quarter
    of those that they must share in all."""
    return F.greatest(F.lit(1), F.floor(F.ceil(size * threshold) / 4))


def _bitmap(column: str) -> list[Column]:
    """The words of a set's bitmap, as aggregates over its ids."""
    bit = F.pmod(F.xxhash64(F.lit(2), column), F.lit(64 * WORDS))
    flipped = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))
    return [F.bit_xor(F.when(F.floor(bit / 64) == i, flipped).otherwise(F.lit(0).cast("bigint"))).alias(f"bits_{i}")
            for i in range(WORDS)]


def _may_be_similar(threshold: float) -> Column:
    """Whether the sizes and bitmaps of two sets allow them to be similar."""
    differing = sum(F.bit_count(F.col(f"bits_{i}_a").bitwiseXOR(F.col(f"bits_{i}_b"))) for i in range(WORDS))
    # Of n ids in both lists, at least n * threshold / (1 + threshold) must be shared.
    return ((F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b"))
            & (differing * (1 + threshold) <= (F.col("size_a") + F.col("size_b")) * (1 - threshold) + 1e-6))


def _join_evenly(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """A join whose result is much larger than its inputs: these keep the session's
    number of partitions, however small they are, and heavy keys are split."""
    heavy = salt_plan(a, [key]).checkpoint()
    parts = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (salt_large_side(a, [key], heavy).repartition(parts, key, SALT)
            .join(salt_small_side(b, [key], heavy).repartition(parts, key, SALT), [key, SALT]))


def similar_members(follows: DataFrame, least: int = 10, threshold: float = 0.5) -> DataFrame:
    """Pairs of members who each follow at least ``least`` others, and whose followed
    ids have at least ``threshold`` in common: ``member_a`` < ``member_b``, ``shared`` (ids in
    both sets) and ``similarity`` (``shared`` by ids in either set). Nobody follows themselves."""
    ensure_checkpoint_dir(follows.sparkSession)
    followed = cut_lineage(follows.filter("follower_id <> followee_id")
                           .select(F.col("follower_id").alias("member"), F.col("followee_id").alias("id")).distinct())
    # A set is known by its size and two hashes that don't depend on the order.
    whole = F.struct(F.count(F.lit(1)).alias("size"), *[F.bit_xor(F.xxhash64(F.lit(seed), "id")).alias(f"hash_{seed}")
                                                        for seed in (0, 1)])
    members = cut_lineage(followed.groupBy("member").agg(whole.alias("whole")).filter(F.col("whole.size") >= least))
    sets = cut_lineage(members.groupBy("whole").agg(F.min("member").alias("set"), F.count(F.lit(1)).alias("members")))
    members = cut_lineage(join_by_unique_key(members, sets, "whole", "members").select("member", "set"))

    sizes = sets.select(F.col("set").alias("member"), F.col("whole.size").alias("size"))
    held = cut_lineage(join_by_unique_key(followed, sizes, "member", "size"))
    followers = held.groupBy("id").agg(F.count(F.lit(1)).alias("followers"))
    ordered = numbered(join_by_unique_key(held, followers, "id", "followers"), ["member", "followers", "id"], "at")
    begin = ordered.groupBy("member").agg(F.min("at").alias("begin"), F.first("size").alias("rows"), *_bitmap("id"))
    first = cut_lineage(
        join_by_unique_key(ordered, begin, "member", "rows")
        .filter(F.col("at") - F.col("begin") < F.col("size") - F.ceil(F.col("size") * threshold)
                + _asked(F.col("size"), threshold))
        .select("id", F.col("member").alias("set"), "size", *[f"bits_{i}" for i in range(WORDS)]))
    a, b = (first.select("id", *[F.col(name).alias(f"{name}_{s}") for name in first.columns if name != "id"]) for s in "ab")
    candidates = (_join_evenly(a, b, "id")
                  .filter((F.col("set_a") < F.col("set_b")) & _may_be_similar(threshold))
                  .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") >= _asked(F.least("size_a", "size_b"), threshold)).drop("n"))
    ids = held.select("member", "id")
    shared = (candidates.join(ids.withColumnRenamed("member", "set_a"), "set_a")
              .join(ids.withColumnRenamed("member", "set_b"), ["set_b", "id"])
              .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    alike = cut_lineage(shared.withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
             .filter(F.col("similarity") >= threshold).select("set_a", "set_b", "shared", "similarity"))
    equal = sets.filter("members > 1").select(F.col("set").alias("set_a"), F.col("set").alias("set_b"),
                                              F.col("whole.size").alias("shared"), F.lit(1.0).alias("similarity"))
    pairs = salted_join(members.select(F.col("set").alias("set_a"), F.col("member").alias("a")),
                        alike.unionByName(equal), ["set_a"])
    pairs = salted_join(pairs, members.select(F.col("set").alias("set_b"), F.col("member").alias("b")), ["set_b"])
    return (pairs.filter((F.col("set_a") < F.col("set_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("member_a"), F.greatest("a", "b").alias("member_b"), "shared", "similarity"))


SIMILAR_MEMBERS_SQL = """
WITH f AS (SELECT DISTINCT follower_id AS m, followee_id AS id FROM follows WHERE follower_id <> followee_id),
n AS (SELECT m, count(*) AS n FROM f GROUP BY m HAVING count(*) >= 10),
s AS (SELECT a.m AS a, b.m AS b, count(*) AS shared FROM f a JOIN f b ON a.id = b.id AND a.m < b.m GROUP BY ALL)
SELECT a AS member_a, b AS member_b, shared, shared / (x.n + y.n - shared) AS similarity
FROM s JOIN n x ON x.m = a JOIN n y ON y.m = b WHERE shared / (x.n + y.n - shared) >= 0.5"""
