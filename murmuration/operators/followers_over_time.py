"""How many followers a page had when somebody acted on it.

Follow relations and actions are sorted together by page and time, over many
tasks, and relations are counted along the way. A busy page may span several
partitions. What the earlier ones counted for it comes from a table with one
row for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.operators.dedup import activity_dedup, follows_dedup
from murmuration.operators.indexing import PART, PLACE, sorted_rows


def followers_at_action(activity: DataFrame, follows: DataFrame) -> DataFrame:
    """``action_id``, ``page_id``, ``action_time`` and ``followers``: relations to the page's owner
    that had begun by then, those that begin at that very time included. Re-delivered rows count once.
    ``followers`` is null for an action without a time."""
    actions = activity_dedup(activity).select("action_id", F.col("what_page").alias("page_id"), "action_time")
    begun = (follows_dedup(follows).filter("since is not null")
             .groupBy(F.col("followee_id").alias("page_id"), F.col("since").alias("action_time"))
             .agg(F.count(F.lit(1)).alias("new")))
    # Nulls come first, so relations stand before the actions of the same time.
    events = actions.filter("action_time is not null").withColumn("new", F.lit(0)).unionByName(
        begun, allowMissingColumns=True)
    rows = sorted_rows(events, ["page_id", "action_time", "action_id"])

    # Only a partition's last page can go on in the next one.
    parts = (rows.groupBy(PART, "page_id").agg(F.sum("new").alias("new"))
             .groupBy(PART).agg(F.min("page_id").alias("page_id"), F.max(F.struct("page_id", "new")).alias("last")))
    so_far = F.sum("last.new").over(Window.partitionBy("last.page_id").orderBy(PART))
    carried = (parts.select(PART, "page_id", F.struct("last.page_id", so_far.alias("new")).alias("end"))
               .withColumn("end", F.lag("end").over(Window.orderBy(PART)))
               .filter(F.col("end.page_id") == F.col("page_id")).select(PART, "page_id", F.col("end.new").alias("carried")))
    along = Window.partitionBy(PART, "page_id").orderBy(PLACE)
    counted = (rows.withColumn("local", F.sum("new").over(along)).filter("action_id is not null")
               .join(F.broadcast(carried), [PART, "page_id"], "left")
               .select("action_id", "page_id", "action_time",
                       (F.col("local") + F.coalesce("carried", F.lit(0))).alias("followers")))
    untimed = actions.filter("action_time is null").withColumn("followers", F.lit(None).cast("bigint"))
    return counted.unionByName(untimed)


FOLLOWERS_AT_ACTION_SQL = """
WITH a AS (SELECT DISTINCT action_id, what_page, action_time FROM activity),
f AS (SELECT DISTINCT rel_id, followee_id, since FROM follows WHERE since IS NOT NULL),
n AS (SELECT followee_id, since, sum(count(*)) OVER (PARTITION BY followee_id ORDER BY since) AS followers
      FROM f GROUP BY followee_id, since)
SELECT a.action_id, a.what_page AS page_id, a.action_time,
       CASE WHEN a.action_time IS NOT NULL THEN CAST(coalesce(n.followers, 0) AS BIGINT) END AS followers
FROM a ASOF LEFT JOIN n ON a.what_page = n.followee_id AND a.action_time >= n.since"""
