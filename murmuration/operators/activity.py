"""Questions about the activity log: page popularity, per-member and per-page
statistics, and inactive members.

Every count is aggregated before it meets the profiles table, so the join
sees one row per page or member and a page holding a tenth of all actions
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.text import java_trim
from murmuration.operators.ranking import top_k

NOT_AVAILABLE = "N/A"


def page_accesses(activity: DataFrame) -> DataFrame:
    """Rows per ``what_page``: every action counts, repeats included."""
    return (activity.groupBy(F.col("what_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("accesses")))


def top_pages(activity: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k most accessed pages among all profile ids and accessed pages.

    Pages nobody accessed compete with 0; ties go to the smaller page id. Each
    action counts 1 for its page and each profile 0 for its own, so one sum
    per page covers both tables in a single pass. Owner details are looked up
    for the k winners through a broadcast of those k rows.
    """
    pages = (activity.select(F.col("what_page").alias("page_id"), F.lit(1).cast("bigint").alias("n"))
             .unionByName(profiles.select(F.col("id").alias("page_id"), F.lit(0).cast("bigint").alias("n"))))
    accesses = pages.groupBy("page_id").agg(F.sum("n").alias("accesses"))
    best = top_k(accesses, [F.desc("accesses"), F.asc("page_id")], k)
    return (_with_owner(best, profiles, trimmed=False)
            .select("rank", "page_id", "nickname", "job_title").orderBy("rank"))


def top_pages_with_counts(activity: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k most accessed pages among accessed pages, with access counts and
    trimmed owner details (``N/A`` when the page has no profile)."""
    best = top_k(page_accesses(activity), [F.desc("accesses"), F.asc("page_id")], k)
    return _with_owner(best, profiles, trimmed=True).select(
        "rank", "page_id", "nickname", "job_title", "accesses").orderBy("rank")


def top_pages_known(activity: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Take the k most accessed pages, then keep those with a profile.

    Pages without a profile are dropped, not replaced, so fewer than k rows
    may come back; the rows carry no order.
    """
    best = top_k(page_accesses(activity), [F.desc("accesses"), F.asc("page_id")], k, rank_col=None)
    owners = profiles.select(F.col("id").alias("page_id"), "nickname", "job_title")
    return owners.join(F.broadcast(best.select("page_id")), "page_id", "inner")


def _with_owner(best: DataFrame, profiles: DataFrame, trimmed: bool) -> DataFrame:
    """Attach owner nickname and job title to at most k pages (broadcast)."""
    owners = profiles.select(F.col("id").alias("page_id"), "nickname", "job_title",
                             F.lit(True).alias("_known"))
    owners = owners.join(F.broadcast(best.select("page_id")), "page_id", "left_semi")
    nick, job = F.col("nickname"), F.col("job_title")
    if trimmed:
        nick, job = java_trim(nick), java_trim(job)
    unknown = F.col("_known").isNull()
    return (best.join(F.broadcast(owners), "page_id", "left")
            .withColumn("nickname", F.when(unknown, F.lit(NOT_AVAILABLE)).otherwise(nick))
            .withColumn("job_title", F.when(unknown, F.lit(NOT_AVAILABLE)).otherwise(job))
            .drop("_known"))


def user_activity_stats(activity: DataFrame) -> DataFrame:
    """Per acting member: actions and exact distinct pages."""
    return (activity.groupBy(F.col("by_who").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("total_actions"),
                 F.countDistinct("what_page").alias("distinct_pages")))


def page_activity_stats(activity: DataFrame) -> DataFrame:
    """Per page: actions and exact distinct acting members."""
    return (activity.groupBy(F.col("what_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("total_actions"),
                 F.countDistinct("by_who").alias("distinct_users")))


def last_action(activity: DataFrame) -> DataFrame:
    """Greatest non-null action time per acting member (null if all null)."""
    return (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.max("action_time").alias("last_action_time")))


def inactive_users_fixed(activity: DataFrame, profiles: DataFrame, now: int = 1_000_000,
                         window: int = 2160) -> DataFrame:
    """Profile ids and acting ids whose last action (0 if none, never below 0)
    is strictly before ``now - window``; ``N/A`` names acting ids without a
    profile."""
    cutoff = now - window
    members = profiles.select("id", "nickname", F.lit(True).alias("_known"))
    joined = last_action(activity).join(members, "id", "full")
    last = F.greatest(F.coalesce("last_action_time", F.lit(0)), F.lit(0))
    return (joined.filter(last < F.lit(cutoff))
            .select("id", F.when(F.col("_known").isNull(), F.lit(NOT_AVAILABLE))
                    .otherwise(F.col("nickname")).alias("nickname")))


def inactive_users_relative(activity: DataFrame, profiles: DataFrame,
                            window: int = 7_776_000) -> DataFrame:
    """Profiles that never acted (no timed action) or whose last action is
    strictly before the log's latest time minus ``window``."""
    latest = activity.agg((F.max("action_time") - F.lit(window)).alias("_cutoff"))
    joined = (profiles.select("id", "nickname")
              .join(last_action(activity), "id", "left")
              .crossJoin(F.broadcast(latest)))
    return (joined.filter(F.col("last_action_time").isNull()
                          | (F.col("last_action_time") < F.col("_cutoff")))
            .select("id", "nickname"))


DAY = 86_400


def activity_retention(activity: DataFrame) -> DataFrame:
    """Per day of first action and number of days later: the members of that
    cohort who act again, and their share of it.

    Actions collapse to one row per member and day before they are compared.
    """
    day = F.expr(f"(action_time - pmod(action_time, {DAY})) div {DAY}")
    days = activity.filter("action_time IS NOT NULL").select("by_who", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("by_who"))
    members = (days.withColumn("cohort_day", first)
               .groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("days_later"))
               .agg(F.count(F.lit(1)).alias("members")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("members"))).over(Window.partitionBy("cohort_day"))
    return members.withColumn("share", F.col("members") / cohort)

# Reference SQL (DuckDB, tables as views under their own names).
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

TOP_PAGES_SQL = """
WITH acc AS (SELECT what_page AS page_id, count(*) AS n FROM activity GROUP BY 1),
cand AS (
  SELECT coalesce(a.page_id, p.id) AS page_id, coalesce(a.n, 0) AS n
  FROM acc a FULL OUTER JOIN (SELECT id FROM profiles) p ON a.page_id = p.id),
best AS (SELECT page_id, n, row_number() OVER (ORDER BY n DESC, page_id) AS rank
         FROM cand ORDER BY n DESC, page_id LIMIT 10)
SELECT CAST(b.rank AS INTEGER) AS rank, b.page_id,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE p.nickname END AS nickname,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE p.job_title END AS job_title
FROM best b LEFT JOIN profiles p ON p.id = b.page_id ORDER BY rank"""

TOP_PAGES_WITH_COUNTS_SQL = f"""
WITH acc AS (SELECT what_page AS page_id, count(*) AS accesses FROM activity GROUP BY 1),
best AS (SELECT page_id, accesses, row_number() OVER (ORDER BY accesses DESC, page_id) AS rank
         FROM acc ORDER BY accesses DESC, page_id LIMIT 10)
SELECT CAST(b.rank AS INTEGER) AS rank, b.page_id,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE {_TRIM.format('p.nickname')} END AS nickname,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE {_TRIM.format('p.job_title')} END AS job_title,
       b.accesses
FROM best b LEFT JOIN profiles p ON p.id = b.page_id ORDER BY rank"""

TOP_PAGES_KNOWN_SQL = """
WITH acc AS (SELECT what_page AS page_id, count(*) AS accesses FROM activity GROUP BY 1),
best AS (SELECT page_id FROM acc ORDER BY accesses DESC, page_id LIMIT 10)
SELECT b.page_id, p.nickname, p.job_title FROM best b JOIN profiles p ON p.id = b.page_id"""

USER_ACTIVITY_STATS_SQL = """
SELECT by_who AS user_id, count(*) AS total_actions, count(DISTINCT what_page) AS distinct_pages
FROM activity GROUP BY by_who"""

PAGE_ACTIVITY_STATS_SQL = """
SELECT what_page AS page_id, count(*) AS total_actions, count(DISTINCT by_who) AS distinct_users
FROM activity GROUP BY what_page"""

INACTIVE_USERS_FIXED_SQL = """
WITH last AS (SELECT by_who AS id, max(action_time) AS t FROM activity GROUP BY by_who)
SELECT coalesce(l.id, p.id) AS id, CASE WHEN p.id IS NULL THEN 'N/A' ELSE p.nickname END AS nickname
FROM last l FULL OUTER JOIN profiles p ON l.id = p.id
WHERE greatest(coalesce(l.t, 0), 0) < 997840"""

INACTIVE_USERS_RELATIVE_SQL = """
WITH last AS (SELECT by_who AS id, max(action_time) AS t FROM activity GROUP BY by_who),
cut AS (SELECT max(action_time) - 7776000 AS c FROM activity)
SELECT p.id, p.nickname FROM profiles p LEFT JOIN last l ON l.id = p.id, cut
WHERE l.t IS NULL OR l.t < cut.c"""

ACTIVITY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT by_who, CAST(floor(action_time / 86400) AS BIGINT) AS day
           FROM activity WHERE action_time IS NOT NULL),
c AS (SELECT by_who, min(day) AS cohort_day FROM d GROUP BY by_who),
n AS (SELECT cohort_day, count(*) AS size FROM c GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS members, count(*) / any_value(size) AS share
FROM d JOIN c USING (by_who) JOIN n USING (cohort_day) GROUP BY ALL"""
