"""Streaming jobs over the activity log and the follow relation.

Each ``start_*`` function builds the streaming query and starts it with the
caller's trigger; ``run_*`` runs it until all available input is processed
and returns the published result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.functions.text import tidy_text
from murmuration.operators.ranking import top_k
from murmuration.operators.sessions import USER_SESSIONS_SQL
from murmuration.schemas import ACTIVITY, FOLLOWS
from murmuration.session import rocksdb_state
from murmuration.sources.fs import stream_source_path
from murmuration.streaming import upsert_log

WINDOW = 3600
SESSION_GAP = 1800


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACTIVITY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def follows_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FOLLOWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str,
           foreach_batch=None, parquet_path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", parquet_path)
    with rocksdb_state(df.sparkSession):  # state outgrows the executors' memory
        return writer.start()


# --- keyed running aggregates ------------------------------------------------------

def page_counts(stream: DataFrame) -> DataFrame:
    """Running actions per page (every row counts)."""
    return stream.groupBy(F.col("what_page").alias("page_id")).agg(F.count(F.lit(1)).alias("actions"))


def last_actions(stream: DataFrame) -> DataFrame:
    """Running latest action time and action count per member."""
    return (stream.groupBy(F.col("by_who").alias("user_id"))
            .agg(F.max("action_time").alias("last_action_time"),
                 F.count(F.lit(1)).alias("actions")))


def follower_counts(stream: DataFrame) -> DataFrame:
    """Running followers per followed id, each relation id counted once
    (the set of seen relation ids is kept in state, without expiry)."""
    return (stream.dropDuplicates(["rel_id"])
            .groupBy(F.col("followee_id").alias("id")).agg(F.count(F.lit(1)).alias("followers")))


def page_windows(stream: DataFrame, window: int = WINDOW) -> DataFrame:
    """Running actions per page and fixed time window. No watermark is set,
    so a late row always lands in its window; window state is kept."""
    t = F.col("action_time")
    return (stream.filter(t.isNotNull())
            .groupBy((t - F.pmod(t, F.lit(window))).alias("window_start"),
                     F.col("what_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("actions")))


def start_keyed(aggregate: DataFrame, keys: Sequence[str], out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Publish an update-mode aggregation by ``keys`` into an upsert log at ``out``."""
    return _start(aggregate, checkpoint, trigger, "update", foreach_batch=upsert_log.batch_writer(out, keys))


def run_keyed(aggregate: DataFrame, keys: Sequence[str], out: str, checkpoint: str) -> DataFrame:
    query = start_keyed(aggregate, keys, out, checkpoint)
    query.awaitTermination()
    return upsert_log.read_current(aggregate.sparkSession, out, keys,
                                   schema=aggregate.schema.simpleString()[7:-1])


# --- members and actions by region, hobby and day ------------------------------------

ROLLUP_LEVELS = ("region_code", "hobby", "day")
#: Registers of a distinct-count sketch, as a power of two: errors of about 1.6%.
LG_REGISTERS = 12


def activity_by_group(stream: DataFrame, profiles: DataFrame) -> DataFrame:
    """Running actions, and a mergeable sketch of the acting members, by the member's
    region and tidied hobby and by day. What is missing is null and a group of its own."""
    member = profiles.select(F.col("id").alias("by_who"), "region_code", tidy_text(F.col("hobby")).alias("hobby"))
    return (stream.select("by_who", F.floor(F.col("action_time") / 86400).alias("day"))
            .join(member, "by_who", "left").groupBy(*ROLLUP_LEVELS)
            .agg(F.count(F.lit(1)).alias("actions"), F.hll_sketch_agg("by_who", LG_REGISTERS).alias("sketch")))


def rolled_up(groups: DataFrame) -> DataFrame:
    """Actions and estimated members for every subset of ``ROLLUP_LEVELS``, from the
    stored groups. ``by_region``, ``by_hobby`` and ``by_day`` tell which belong to it."""
    return (groups.cube(*ROLLUP_LEVELS)
            .agg(*[(F.grouping(level) == 0).alias(by)
                   for level, by in zip(ROLLUP_LEVELS, ("by_region", "by_hobby", "by_day"))],
                 F.sum("actions").alias("actions"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"))
            .select("by_region", "by_hobby", "by_day", *ROLLUP_LEVELS, "actions", "members"))


# --- de-duplicated append ---------------------------------------------------------

def start_activity_dedup(stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each action id once to a Parquet table (exactly-once file sink)."""
    deduped = stream.dropDuplicates(["action_id"])
    return _start(deduped, checkpoint, trigger, "append", parquet_path=out)


# --- published top list --------------------------------------------------------------

def top_pages_writer(out: str, k: int = 10):
    """``foreachBatch`` function republishing the top k pages after a batch.

    Counts only grow, so a page outside the previous top list that did not
    change in this batch cannot enter it: the new list is the top k of the
    previous list and this batch's updated counts.
    """
    def write(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        changed = updated.select("page_id", F.col("actions").alias("accesses"))
        previous = upsert_log.read_newest_batch(spark, out, before=batch_id)
        if previous is not None:
            changed = changed.unionByName(previous.select("page_id", "accesses"))
        best = changed.groupBy("page_id").agg(F.max("accesses").alias("accesses"))
        ranked = top_k(best, [F.desc("accesses"), F.asc("page_id")], k)
        upsert_log.write_batch(ranked.select("rank", "page_id", "accesses"), batch_id, out)
    return write


def start_top_pages(stream: DataFrame, out: str, checkpoint: str, k: int = 10,
                    trigger: dict | None = None) -> StreamingQuery:
    return _start(page_counts(stream), checkpoint, trigger, "update",
                  foreach_batch=top_pages_writer(out, k))


# --- sessions per member ---------------------------------------------------------------

def session_stretches(stream: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Running first and last action time per member and stretch of ``gap + 1``
    time units. Actions of one stretch are always in one session, so this is all
    that sessions depend on, however often or late an action arrives."""
    t = F.col("action_time")
    return (stream.filter(t.isNotNull())
            .groupBy(F.col("by_who").alias("user_id"), (t - F.pmod(t, F.lit(gap + 1))).alias("stretch"))
            .agg(F.min(t).alias("first"), F.max(t).alias("last")))


def session_counts_writer(out: str, gap: int = SESSION_GAP):
    """``foreachBatch`` function that stores changed stretches and counts the
    sessions of their members anew. Counts go to the upsert log
    ``<out>/members``."""
    def write(changed: DataFrame, batch_id: int) -> None:
        spark, stretches = changed.sparkSession, f"{out}/stretches"
        upsert_log.write_batch(changed, batch_id, stretches)
        upsert_log.compact_now_and_then(spark, batch_id, stretches, ["user_id", "stretch"])
        members = upsert_log.read_newest_batch(spark, stretches).select("user_id").distinct()
        current = (upsert_log.read_current(spark, stretches, ["user_id", "stretch"])
                   .join(members, "user_id", "left_semi"))
        before = F.lag("last").over(Window.partitionBy("user_id").orderBy("stretch"))
        begins = F.when(F.col("first") - before <= gap, 0).otherwise(1)
        counts = (current.select("user_id", begins.alias("begins"))
                  .groupBy("user_id").agg(F.sum("begins").alias("sessions")))
        upsert_log.write_batch(counts, batch_id, f"{out}/members")
        upsert_log.compact_now_and_then(spark, batch_id, f"{out}/members", ["user_id"])
    return write


def start_session_counts(stream: DataFrame, out: str, checkpoint: str, gap: int = SESSION_GAP,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(session_stretches(stream, gap), checkpoint, trigger, "update",
                  foreach_batch=session_counts_writer(out, gap))


# --- pages that suddenly draw many actions ---------------------------------------------

BURST_HISTORY, BURST_FACTOR, BURST_LEAST = 24, 3, 5
BURSTS = "page_id bigint, bursts array<struct<window_start: bigint, actions: bigint, usual: double>>"


def page_bursts_writer(out: str, window: int = WINDOW):
    """``foreachBatch`` function that stores changed window counts in ``<out>/windows`` and
    finds the bursts of their pages anew, for ``<out>/pages``. A page's bursts are
    one row, so a late action can undo one."""
    def write(changed: DataFrame, batch_id: int) -> None:
        spark, windows = changed.sparkSession, f"{out}/windows"
        upsert_log.write_batch(changed, batch_id, windows)
        upsert_log.compact_now_and_then(spark, batch_id, windows, ["window_start", "page_id"])
        pages = upsert_log.read_newest_batch(spark, windows).select("page_id").distinct()
        current = (upsert_log.read_current(spark, windows, ["window_start", "page_id"])
                   .join(pages, "page_id", "left_semi"))
        before = Window.partitionBy("page_id").orderBy("window_start").rangeBetween(-BURST_HISTORY * window, -window)
        usual = F.coalesce(F.sum("actions").over(before), F.lit(0)) / BURST_HISTORY
        burst = (F.col("actions") >= BURST_LEAST) & (F.col("actions") >= BURST_FACTOR * F.col("usual"))
        found = (current.withColumn("usual", usual).groupBy("page_id")
                 .agg(F.collect_list(F.when(burst, F.struct("window_start", "actions", "usual"))).alias("bursts")))
        upsert_log.write_batch(found, batch_id, f"{out}/pages")
        upsert_log.compact_now_and_then(spark, batch_id, f"{out}/pages", ["page_id"])
    return write


def start_page_bursts(stream: DataFrame, out: str, checkpoint: str, window: int = WINDOW,
                      trigger: dict | None = None) -> StreamingQuery:
    return _start(page_windows(stream, window), checkpoint, trigger, "update",
                  foreach_batch=page_bursts_writer(out, window))


def read_page_bursts(spark: SparkSession, out: str, window: int = WINDOW) -> DataFrame:
    """The bursts found so far, but for windows without a full history in the log."""
    windows = upsert_log.read_current(spark, f"{out}/windows", ["window_start", "page_id"],
                                      schema="window_start bigint, page_id bigint, actions bigint")
    earliest = windows.agg(F.min("window_start").alias("earliest"))
    return (upsert_log.read_current(spark, f"{out}/pages", ["page_id"], schema=BURSTS)
            .select("page_id", F.inline("bursts")).crossJoin(F.broadcast(earliest))
            .filter(F.col("window_start") >= F.col("earliest") + BURST_HISTORY * window)
            .select("window_start", "page_id", "actions", "usual"))


# Reference SQL (DuckDB): the batch answers the streams must reach.
PAGE_COUNTS_SQL = "SELECT what_page AS page_id, count(*) AS actions FROM activity GROUP BY 1"

LAST_ACTIONS_SQL = """
SELECT by_who AS user_id, max(action_time) AS last_action_time, count(*) AS actions
FROM activity GROUP BY 1"""

FOLLOWER_COUNTS_SQL = """
SELECT followee_id AS id, count(DISTINCT rel_id) AS followers FROM follows GROUP BY 1"""

PAGE_WINDOWS_SQL = """
SELECT action_time - action_time % 3600 AS window_start, what_page AS page_id, count(*) AS actions
FROM activity WHERE action_time IS NOT NULL GROUP BY 1, 2"""

PAGE_BURSTS_SQL = f"""
WITH c AS ({PAGE_WINDOWS_SQL}),
u AS (SELECT *, coalesce(sum(actions) OVER (PARTITION BY page_id ORDER BY window_start
                RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING), 0) / 24 AS usual FROM c)
SELECT window_start, page_id, actions, usual FROM u
WHERE actions >= 5 AND actions >= 3 * usual AND window_start >= (SELECT min(window_start) FROM c) + 86400"""

ACTIVITY_DEDUP_SQL = "SELECT DISTINCT * FROM activity"

TOP_PAGES_SQL = """
WITH acc AS (SELECT what_page AS page_id, count(*) AS accesses FROM activity GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY accesses DESC, page_id) AS INTEGER) AS rank, page_id, accesses
FROM acc ORDER BY accesses DESC, page_id LIMIT 10"""

SESSION_COUNTS_SQL = f"SELECT user_id, count(*) AS sessions FROM ({USER_SESSIONS_SQL}) GROUP BY 1"
