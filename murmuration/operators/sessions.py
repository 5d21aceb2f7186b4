"""Splitting each member's actions into sessions.

A session ends when the next action comes more than ``gap`` time units after
the previous one. Actions are sorted by member and time over many tasks, so a
busy member's log may span several partitions. Within a partition each action
is compared with the one before it. The first action of a member in a partition
is compared with the member's last one in an earlier partition, which a small
table with one row per partition and member supplies. The same table carries
the number of sessions from one partition to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.operators.dedup import activity_dedup
from murmuration.operators.indexing import PART, PLACE, sorted_rows


def user_sessions(activity: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per session: user_id, session_no (1.. in time order),
    start_time, end_time and actions. Times are unitless integers; rows
    without a time are ignored and re-delivered rows count once."""
    actions = (activity_dedup(activity).filter(F.col("action_time").isNotNull())
               .select(F.col("by_who").alias("user_id"), "action_time"))
    rows = sorted_rows(actions, ["user_id", "action_time"])
    slice_key = [PART, "user_id"]
    in_slice = Window.partitionBy(*slice_key).orderBy(PLACE)
    over_slices = Window.partitionBy("user_id").orderBy(PART)

    last = (rows.groupBy(*slice_key).agg(F.max("action_time").alias("_last"))
            .select(*slice_key, F.lag("_last").over(over_slices).alias("_before")))
    previous = F.coalesce(F.lag("action_time").over(in_slice), F.col("_before"))
    begins = F.when(F.col("action_time") - previous <= gap, 0).otherwise(1)
    counted = (rows.join(last, slice_key).withColumn("_begins", begins)
               .withColumn("_no", F.sum("_begins").over(in_slice)))
    parts = (counted.groupBy(*slice_key, "_no")
             .agg(F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"),
                  F.count(F.lit(1)).alias("actions")))
    earlier = over_slices.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(*slice_key).agg(F.max("_no").alias("_sessions"))
               .select(*slice_key, F.coalesce(F.sum("_sessions").over(earlier), F.lit(0)).alias("_offset")))
    return (parts.join(offsets, slice_key)
            .groupBy("user_id", (F.col("_offset") + F.col("_no")).cast("int").alias("session_no"))
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("actions").alias("actions")))


USER_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT action_id, by_who, action_time FROM activity WHERE action_time IS NOT NULL),
g AS (SELECT by_who, action_time,
             CASE WHEN action_time - lag(action_time) OVER (PARTITION BY by_who ORDER BY action_time) <= 1800
                  THEN 0 ELSE 1 END AS new_s FROM a),
n AS (SELECT by_who, action_time,
             sum(new_s) OVER (PARTITION BY by_who ORDER BY action_time ROWS UNBOUNDED PRECEDING) AS s FROM g)
SELECT by_who AS user_id, CAST(s AS INTEGER) AS session_no, min(action_time) AS start_time,
       max(action_time) AS end_time, count(*) AS actions
FROM n GROUP BY by_who, s"""
