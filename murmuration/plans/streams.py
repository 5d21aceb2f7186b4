"""Entry points that run the streaming jobs over a table folder to the end
of the available input and return the published result.

Each call uses fresh output and checkpoint folders under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.session import scratch_path
from murmuration.sources.tables import profiles, table_path
from murmuration.streaming import jobs, upsert_log


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per page, maintained as the activity log streams in."""
    out, ckpt = _folders(spark, "stream-page-counts")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    return jobs.run_keyed(jobs.page_counts(stream), ["page_id"], out, ckpt)


def streaming_last_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest action time and action count per member, upserted per batch."""
    out, ckpt = _folders(spark, "stream-last-action")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    return jobs.run_keyed(jobs.last_actions(stream), ["user_id"], out, ckpt)


def streaming_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers per followed id, each relation counted once, as follows
    stream in."""
    out, ckpt = _folders(spark, "stream-follower-counts")
    stream = jobs.follows_stream(spark, table_path(data_dir, "follows"))
    return jobs.run_keyed(jobs.follower_counts(stream), ["id"], out, ckpt)


def streaming_page_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per page and hour-long window, late rows included."""
    out, ckpt = _folders(spark, "stream-page-windows")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    return jobs.run_keyed(jobs.page_windows(stream), ["window_start", "page_id"], out, ckpt)


def streaming_activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean activity table the de-duplicating stream appends to."""
    out, ckpt = _folders(spark, "stream-dedup")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    jobs.start_activity_dedup(stream, out, ckpt).awaitTermination()
    return spark.read.schema(stream.schema).parquet(out)


def streaming_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top k pages as last published by the streaming job."""
    out, ckpt = _folders(spark, "stream-top-pages")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    jobs.start_top_pages(stream, out, ckpt, k).awaitTermination()
    newest = upsert_log.read_newest_batch(spark, out)
    if newest is None:
        return spark.createDataFrame([], "rank int, page_id bigint, accesses bigint")
    return newest.select("rank", "page_id", "accesses")


def streaming_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per member, maintained as the activity log streams in."""
    out, ckpt = _folders(spark, "stream-sessions")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    jobs.start_session_counts(stream, out, ckpt).awaitTermination()
    return upsert_log.read_current(spark, f"{out}/members", ["user_id"], schema="user_id bigint, sessions bigint")


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and members by region, hobby and day and at every level above, from
    groups that the activity stream keeps up to date."""
    out, ckpt = _folders(spark, "stream-rollup")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    groups = jobs.activity_by_group(stream, profiles(spark, data_dir))
    return jobs.rolled_up(jobs.run_keyed(groups, jobs.ROLLUP_LEVELS, out, ckpt))


def streaming_page_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a page drew far more actions than in the day before."""
    out, ckpt = _folders(spark, "stream-bursts")
    stream = jobs.activity_stream(spark, table_path(data_dir, "activity"))
    jobs.start_page_bursts(stream, out, ckpt).awaitTermination()
    return jobs.read_page_bursts(spark, out)
