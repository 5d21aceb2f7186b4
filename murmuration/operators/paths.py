"""Paths that members take from page to page, found in several sessions.

A path can only be common if both the path without its last page and the one
without its first page are. So common paths of two pages are found first, and
each round prolongs those that are left by one page, until none is. All visits
are numbered in one order: a longer path at a visit comes from the paths at this
visit and the next one, which meet in a join on unique numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators.dedup import activity_dedup
from murmuration.operators.graph import cut_lineage
from murmuration.operators.indexing import sorted_rows, with_previous, with_running_sums
from murmuration.operators.skew import join_by_unique_key
from murmuration.session import ensure_checkpoint_dir


def page_visits(activity: DataFrame, gap: int = 1800) -> DataFrame:
    """The pages of every session in order: ``visit`` (a number that goes on from visit to
    visit), ``session`` and ``page``. Several actions in a row on one page are one visit.
    A session ends where the member's next action comes more than ``gap`` later."""
    actions = (activity_dedup(activity).filter("action_time is not null")
               .select("by_who", "action_time", "action_id", F.col("what_page").alias("page")))
    rows = with_previous(sorted_rows(actions, ["by_who", "action_time", "action_id"]), ["by_who", "action_time", "page"])
    goes_on = ((F.col("previous.by_who") == F.col("by_who"))
               & (F.col("action_time") - F.col("previous.action_time") <= gap))
    same_page = goes_on & (F.col("previous.page") == F.col("page"))
    rows = rows.withColumn("new_session", F.when(goes_on, 0).otherwise(1)).withColumn("new_visit", F.when(same_page, 0).otherwise(1))
    return (with_running_sums(rows, {"session": "new_session", "visit": "new_visit"})
            .filter("new_visit = 1").select("visit", "session", "page"))


def common_page_paths(activity: DataFrame, gap: int = 1800, least: int = 3) -> DataFrame:
    """Each ``path`` of two or more visits in a row that occurs in at least ``least`` sessions, with
    its ``length`` and number of ``sessions``. The number of rounds is the length of the longest one."""
    spark = activity.sparkSession
    ensure_checkpoint_dir(spark)
    visits = cut_lineage(page_visits(activity, gap))
    after = visits.select((F.col("visit") - 1).alias("visit"), "session", F.col("page").alias("next"))
    found = visits.join(after, ["visit", "session"]).select("visit", "session", F.array("page", "next").alias("path"))
    result = spark.createDataFrame([], "path array<bigint>, length int, sessions bigint")
    while True:
        found = cut_lineage(found)
        common = cut_lineage(found.groupBy("path", "session").agg(F.count(F.lit(1)).alias("n"))
                             .groupBy("path").agg(F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("places"))
                             .filter(F.col("sessions") >= least))
        if common.isEmpty():
            return result
        result = result.unionByName(common.select("path", F.size("path").alias("length"), "sessions"))
        left = cut_lineage(join_by_unique_key(found, common, "path", "places").select("visit", "session", "path"))
        after = left.select((F.col("visit") - 1).alias("visit"), F.element_at("path", -1).alias("next"))
        found = left.join(after, "visit").select("visit", "session", F.array_append("path", F.col("next")).alias("path"))
