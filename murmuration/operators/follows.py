"""Questions about the follow graph: degrees, popularity and reciprocity.

``follower_id`` follows ``followee_id``. Degrees are aggregated before they
meet profiles (partial aggregation collapses a member followed by a tenth of
all edges inside each map task). Row-level joins of edges to profiles go
through ``salted_join`` so heavy ids are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import tidy_text
from murmuration.operators.skew import expand_counts, salt_plan, salted_join
from murmuration.session import ensure_checkpoint_dir

NOT_AVAILABLE = "N/A"


def in_degree(follows: DataFrame) -> DataFrame:
    """``id``, ``followers``: rows per followee, every row counting."""
    return (follows.groupBy(F.col("followee_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("followers")))


def out_degree(follows: DataFrame) -> DataFrame:
    """``id``, ``following``: rows per follower, every row counting."""
    return (follows.groupBy(F.col("follower_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("following")))


def degrees(follows: DataFrame) -> DataFrame:
    """``id``, ``followers``, ``following`` for every id on either side, in
    one pass over follows: each row counts once for its followee and once
    for its follower."""
    sides = follows.select(F.explode(F.array(
        F.struct(F.col("followee_id").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("follower_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("s"))
    return (sides.groupBy(F.col("s.id").alias("id"))
            .agg(F.sum("s.i").cast("bigint").alias("followers"),
                 F.sum("s.o").cast("bigint").alias("following")))


def follower_counts(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followers of every profile id and every followed id; ``N/A`` names
    followed ids without a profile."""
    members = profiles.select("id", "nickname", F.lit(True).alias("_known"))
    return (in_degree(follows).join(members, "id", "full")
            .select("id",
                    F.when(F.col("_known").isNull(), F.lit(NOT_AVAILABLE))
                    .otherwise(F.col("nickname")).alias("nickname"),
                    F.coalesce("followers", F.lit(0)).alias("followers")))


def profile_follower_counts(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followers of every profile, 0 when unfollowed."""
    return (profiles.select("id", "nickname").join(in_degree(follows), "id", "left")
            .select("id", "nickname", F.coalesce("followers", F.lit(0)).alias("followers")))


def following_counts(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followees of every profile (out-degree), 0 when it follows nobody."""
    return (profiles.select("id", "nickname").join(out_degree(follows), "id", "left")
            .select("id", "nickname", F.coalesce("following", F.lit(0)).alias("following")))


def popular_ids(follows: DataFrame) -> DataFrame:
    """Ids with strictly more followers than the mean over followed ids."""
    counts = in_degree(follows)
    mean = counts.agg(F.avg("followers").alias("_mean"))
    return (counts.crossJoin(F.broadcast(mean))
            .filter(F.col("followers") > F.col("_mean")).select("id", "followers"))


def popular_profiles(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles with strictly more followers than the mean over all profiles,
    zeros included; edges to ids without a profile are ignored."""
    counts = profile_follower_counts(follows, profiles)
    mean = counts.agg(F.avg("followers").alias("_mean"))
    return (counts.crossJoin(F.broadcast(mean))
            .filter(F.col("followers") > F.col("_mean"))
            .select("id", "nickname", "followers"))


def directed_pairs(follows: DataFrame) -> DataFrame:
    """Distinct ordered pairs ``a -> b`` with their row count ``n`` and
    ``reciprocated``: whether a row ``b -> a`` exists too (a self-follow is
    its own reverse).

    One aggregation on the unordered pair counts both directions together,
    so no join has to look up the reverse of every pair; a hot member's
    repeated rows collapse in the map-side partial aggregation.
    """
    known = follows.filter(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
    up = F.col("follower_id") < F.col("followee_id")
    grouped = (known.groupBy(F.least("follower_id", "followee_id").alias("lo"),
                             F.greatest("follower_id", "followee_id").alias("hi"))
               .agg(F.count_if(up).alias("up"), F.count_if(~up).alias("down")))
    both_ways = ((F.col("up") > 0) & (F.col("down") > 0)) | (F.col("lo") == F.col("hi"))
    directions = F.explode(F.array(
        F.struct(F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("up").alias("n")),
        F.struct(F.col("hi").alias("a"), F.col("lo").alias("b"), F.col("down").alias("n"))))
    return (grouped.select(directions.alias("_d"), both_ways.alias("reciprocated"))
            .select("_d.a", "_d.b", "_d.n", "reciprocated").filter(F.col("n") > 0))


def heavy_members(follows: DataFrame, share: float = 0.001) -> DataFrame:
    """Members with more than about ``share`` of the follow rows on either side, as a
    salt plan that any join on a member id can use. Reads two columns, once."""
    ensure_checkpoint_dir(follows.sparkSession)
    ends = follows.select(F.explode(F.array("follower_id", "followee_id")).alias("id"))
    return salt_plan(ends, ["id"], share=share / 2).checkpoint()


def same_region_pairs(pairs: DataFrame, profiles: DataFrame, heavy: DataFrame) -> DataFrame:
    """Pairs ``a -> b`` (any further columns kept) whose two members share a
    non-null region, with ``region_code``, ``a_nickname`` and ``b_nickname``.
    Both lookups split the ``heavy`` members over salted tasks."""
    members = profiles.filter(F.col("region_code").isNotNull()).select(
        "id", "region_code", "nickname")
    side_a = members.select(F.col("id").alias("a"), F.col("region_code").alias("ra"),
                            F.col("nickname").alias("a_nickname"))
    side_b = members.select(F.col("id").alias("b"), F.col("region_code").alias("rb"),
                            F.col("nickname").alias("b_nickname"))
    tagged = salted_join(pairs, side_a, ["a"], "inner", hot=heavy)
    tagged = salted_join(tagged, side_b, ["b"], "inner", hot=heavy)
    return (tagged.filter(F.col("ra") == F.col("rb"))
            .withColumnRenamed("ra", "region_code").drop("rb"))


def one_way_follows_same_region(follows: DataFrame, profiles: DataFrame, **skew) -> DataFrame:
    """Follow rows A->B between members of one region with no row B->A.

    Reciprocity is settled on distinct pairs before the profile lookups, so
    only one-way pairs meet ``profiles``; one output row per follow row is
    restored at the end. A self-follow is its own reverse and never
    qualifies.
    """
    one_way = directed_pairs(follows).filter(~F.col("reciprocated")).drop("reciprocated")
    named = same_region_pairs(one_way, profiles, heavy_members(follows, **skew)).select(
        F.col("a").alias("follower_id"), F.col("a_nickname").alias("follower_nickname"),
        F.col("b").alias("followee_id"), F.col("b_nickname").alias("followee_nickname"), "n")
    return expand_counts(named, "n")


def region_follow_reciprocity(follows: DataFrame, profiles: DataFrame, **skew) -> DataFrame:
    """Per region: follow rows inside it, how many are one-way and how many are
    followed back (repeated rows each count)."""
    pairs = same_region_pairs(directed_pairs(follows), profiles, heavy_members(follows, **skew))
    return (pairs.groupBy("region_code")
            .agg(F.sum("n").alias("same_region_edges"),
                 F.sum(F.when(~F.col("reciprocated"), F.col("n")).otherwise(0)).alias("one_way_edges"),
                 F.sum(F.when(F.col("reciprocated"), F.col("n")).otherwise(0)).alias("reciprocated_edges")))


def mutual_follow_pairs(follows: DataFrame) -> DataFrame:
    """Unordered pairs of different ids following each other, with the rows
    in each direction: one aggregation on the unordered pair, no join."""
    known = follows.filter(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()
                           & (F.col("follower_id") != F.col("followee_id")))
    up = F.col("follower_id") < F.col("followee_id")
    return (known.groupBy(F.least("follower_id", "followee_id").alias("member_a"),
                          F.greatest("follower_id", "followee_id").alias("member_b"))
            .agg(F.count_if(up).alias("a_to_b"), F.count_if(~up).alias("b_to_a"))
            .filter((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)))


# Reference SQL (DuckDB, tables as views under their own names).
FOLLOWER_COUNTS_SQL = """
WITH c AS (SELECT followee_id AS id, count(*) AS n FROM follows GROUP BY 1)
SELECT coalesce(c.id, p.id) AS id, CASE WHEN p.id IS NULL THEN 'N/A' ELSE p.nickname END AS nickname,
       coalesce(c.n, 0) AS followers
FROM c FULL OUTER JOIN profiles p ON c.id = p.id"""

PROFILE_FOLLOWER_COUNTS_SQL = """
WITH c AS (SELECT followee_id AS id, count(*) AS n FROM follows GROUP BY 1)
SELECT p.id, p.nickname, coalesce(c.n, 0) AS followers FROM profiles p LEFT JOIN c ON c.id = p.id"""

FOLLOWING_COUNTS_SQL = """
WITH c AS (SELECT follower_id AS id, count(*) AS n FROM follows GROUP BY 1)
SELECT p.id, p.nickname, coalesce(c.n, 0) AS following FROM profiles p LEFT JOIN c ON c.id = p.id"""

POPULAR_IDS_SQL = """
WITH c AS (SELECT followee_id AS id, count(*) AS followers FROM follows GROUP BY 1)
SELECT id, followers FROM c WHERE followers > (SELECT avg(followers) FROM c)"""

POPULAR_PROFILES_SQL = f"""
WITH pf AS ({PROFILE_FOLLOWER_COUNTS_SQL})
SELECT id, nickname, followers FROM pf WHERE followers > (SELECT avg(followers) FROM pf)"""

ONE_WAY_FOLLOWS_SAME_REGION_SQL = """
SELECT f.follower_id, pa.nickname AS follower_nickname, f.followee_id, pb.nickname AS followee_nickname
FROM follows f
JOIN profiles pa ON pa.id = f.follower_id
JOIN profiles pb ON pb.id = f.followee_id
WHERE pa.region_code = pb.region_code
  AND NOT EXISTS (SELECT 1 FROM follows r WHERE r.follower_id = f.followee_id AND r.followee_id = f.follower_id)"""

REGION_FOLLOW_RECIPROCITY_SQL = """
WITH s AS (
  SELECT pa.region_code, EXISTS (SELECT 1 FROM follows r WHERE r.follower_id = f.followee_id
                                 AND r.followee_id = f.follower_id) AS back
  FROM follows f JOIN profiles pa ON pa.id = f.follower_id JOIN profiles pb ON pb.id = f.followee_id
  WHERE pa.region_code = pb.region_code)
SELECT region_code, count(*) AS same_region_edges,
       CAST(sum(CASE WHEN back THEN 0 ELSE 1 END) AS BIGINT) AS one_way_edges,
       CAST(sum(CASE WHEN back THEN 1 ELSE 0 END) AS BIGINT) AS reciprocated_edges
FROM s GROUP BY region_code"""

MUTUAL_FOLLOW_PAIRS_SQL = """
WITH p AS (SELECT follower_id AS a, followee_id AS b, count(*) AS n FROM follows
           WHERE follower_id <> followee_id GROUP BY 1, 2)
SELECT x.a AS member_a, x.b AS member_b, x.n AS a_to_b, y.n AS b_to_a
FROM p x JOIN p y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""


def hobby_reciprocity(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per tidied hobby of the follower: follow rows its members make, how
    many are followed back (a row B->A exists anywhere; a self-follow is its
    own reverse) and the followed-back share. Followers without a profile or
    hobby count nowhere; repeated rows each count."""
    # A row to an unknown (null) followee is made by its follower but never
    # followed back.
    dangling = (follows.filter(F.col("follower_id").isNotNull() & F.col("followee_id").isNull())
                .select(F.col("follower_id").alias("a"), F.lit(1).cast("bigint").alias("n"),
                        F.lit(False).alias("back")))
    marked = (directed_pairs(follows).select("a", "n", F.col("reciprocated").alias("back"))
              .unionByName(dangling))
    hobbies = (profiles.filter(F.col("hobby").isNotNull())
               .select(F.col("id").alias("a"), tidy_text("hobby").alias("hobby")))
    per_member = marked.groupBy("a").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("back"), F.col("n")).otherwise(0)).alias("back"))
    totals = (per_member.join(hobbies, "a")
              .groupBy("hobby").agg(F.sum("rows").cast("bigint").alias("follow_rows"),
                                    F.sum("back").cast("bigint").alias("followed_back")))
    return totals.withColumn("followed_back_share",
                             F.col("followed_back") / F.col("follow_rows"))


HOBBY_RECIPROCITY_SQL = """
WITH f AS (SELECT follower_id, followee_id,
                  EXISTS (SELECT 1 FROM follows r WHERE r.follower_id = f.followee_id
                          AND r.followee_id = f.follower_id) AS back
           FROM follows f),
t AS (SELECT lower(regexp_replace(p.hobby, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS hobby,
             count(*) AS follow_rows, CAST(sum(CASE WHEN back THEN 1 ELSE 0 END) AS BIGINT) AS followed_back
      FROM f JOIN profiles p ON p.id = f.follower_id WHERE p.hobby IS NOT NULL GROUP BY 1)
SELECT hobby, follow_rows, followed_back, followed_back / follow_rows AS followed_back_share FROM t"""
