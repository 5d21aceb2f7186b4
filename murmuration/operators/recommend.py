"""Pages that a member may like, from random walks between members and pages.

A walk goes from a member to a page it visited, on to another visitor of that
page, and on to a page of theirs. Pages where many of a member's walks end are
visited by members with the same interests; those it has not visited yet are
recommended. The share of walks that end on a page estimates its exact
probability (Cooper et al., "Random walks in recommender systems", 2014).

The work grows with the number of members only, not with the square of a busy
member's pages or a busy page's visitors. Visits are numbered once by member and
once by page, and each step looks up one visit by its number. Numbers are
drawn evenly, so popular pages and busy members don't crowd into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.operators.indexing import numbered
from murmuration.operators.ranking import top_k_per_group
from murmuration.session import scratch_path


def _ranges(visits: DataFrame, key: str, index: str) -> DataFrame:
    """Where the visits of each ``key`` begin, and how many there are."""
    return visits.groupBy(key).agg(F.min(index).alias(f"{key}_from"), F.count(F.lit(1)).alias(f"{key}_visits"))


def _drawn(key: str, seed: int, step: int) -> Column:
    """The number of one of the visits of ``key``, drawn by walk and step."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "user_id", "walk"), F.col(f"{key}_visits"))
    return (F.col(f"{key}_from") + draw).alias("at")


def page_recommendations(activity: DataFrame, k: int = 5, walks: int = 500, seed: int = 42) -> DataFrame:
    """Up to ``k`` pages for each acting member that it has not visited: ``user_id``,
    ``rank``, ``page_id`` and ``score``, the share of its walks that end there. Ties go to
    the smaller page id. A member whose pages nobody else visits gets none."""
    spark = activity.sparkSession
    visits = activity.select(F.col("by_who").alias("member"), F.col("what_page").alias("page")).distinct()
    by_member = numbered(visits, ["member", "page"], "at")
    by_page = numbered(visits, ["page", "member"], "at")
    members, pages = _ranges(by_member, "member", "at"), _ranges(by_page, "page", "at")

    def stored(df: DataFrame, label: str) -> DataFrame:
        # The files are far smaller than the rows in them, so their size would let
        # Spark collect millions of rows for a broadcast. The hint rules that out.
        path = scratch_path(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path).hint("merge")

    # Each visit knows the range of the end that a walk goes on to.
    to_page = stored(by_member.join(pages, "page").select("at", "page", "page_from", "page_visits"), "to-page")
    to_member = stored(by_page.join(members, "member").select("at", "member_from", "member_visits"), "to-member")
    # A few members already make very many walks: these start in all tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = (members.repartition(parts, "member", "member_from").withColumnRenamed("member", "user_id")
          .withColumn("walk", F.explode(F.sequence(F.lit(1), F.lit(walks)))).select("user_id", "walk", _drawn("member", seed, 0)))
    at = at.join(to_page, "at").select("user_id", "walk", _drawn("page", seed, 1))
    at = at.join(to_member, "at").select("user_id", "walk", _drawn("member", seed, 2))
    ends = at.join(to_page, "at").select("user_id", F.col("page").alias("page_id"), F.lit(1).alias("walks"))
    known = visits.select(F.col("member").alias("user_id"), F.col("page").alias("page_id"), F.lit(None).cast("int").alias("walks"))
    fresh = (ends.unionByName(known).groupBy("user_id", "page_id")
             .agg(F.sum("walks").alias("walks"), F.count_if(F.col("walks").isNull()).alias("visited"))
             .filter("visited = 0"))
    best = top_k_per_group(fresh, ["user_id"], [F.desc("walks"), F.asc("page_id")], k)
    return best.select("user_id", "rank", "page_id", (F.col("walks") / walks).alias("score"))
