"""Batch jobs: run a query over a data folder and write its result.

Each job names its query, the text format of its output (tab- or
comma-separated lines without header, or Parquet for tables) and what
happens when the output folder exists: ``overwrite`` replaces it,
``errorifexists`` fails without writing. Ranked outputs are written as one
file in rank order (they hold k rows).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from murmuration.plans import analytics, generators, social, text_io
from murmuration.sources import tables
from murmuration.sources.sinks import write_csv, write_tsv


@dataclass(frozen=True)
class Job:
    query: Callable[[SparkSession, str], DataFrame]
    fmt: str            # "tsv", "csv" or "parquet"
    mode: str           # "overwrite" or "errorifexists"
    order_by: str | None = None


JOBS: dict[str, Job] = {
    "hobby_frequency": Job(social.hobby_frequency, "tsv", "overwrite"),
    "top_pages": Job(social.top_pages, "tsv", "overwrite", order_by="rank"),
    "top_pages_with_counts": Job(social.top_pages_with_counts, "tsv", "errorifexists", order_by="rank"),
    "top_pages_known": Job(social.top_pages_known, "csv", "errorifexists"),
    "hobby_users": Job(social.hobby_users, "tsv", "overwrite"),
    "hobby_users_exact": Job(social.hobby_users_exact, "csv", "errorifexists"),
    "follower_counts": Job(social.follower_counts, "tsv", "overwrite"),
    "following_counts": Job(social.following_counts, "csv", "errorifexists"),
    "user_activity_stats": Job(social.user_activity_stats, "tsv", "overwrite"),
    "page_activity_stats": Job(social.page_activity_stats, "csv", "errorifexists"),
    "popular_ids": Job(social.popular_ids, "tsv", "overwrite"),
    "popular_profiles": Job(social.popular_profiles, "csv", "errorifexists"),
    "inactive_users_fixed": Job(social.inactive_users_fixed, "tsv", "overwrite"),
    "inactive_users_relative": Job(social.inactive_users_relative, "csv", "errorifexists"),
    "one_way_follows_same_region": Job(social.one_way_follows_same_region, "csv", "errorifexists"),
    "top_pages_from_export": Job(text_io.top_pages_from_export, "tsv", "errorifexists", order_by="rank"),
    "hobby_users_from_export": Job(text_io.hobby_users_from_export, "tsv", "overwrite"),
    "activity_dedup": Job(analytics.activity_dedup, "parquet", "overwrite"),
    "follows_dedup": Job(analytics.follows_dedup, "parquet", "overwrite"),
    "generate_profiles": Job(generators.generate_profiles, "csv", "errorifexists"),
    "generate_follows": Job(generators.generate_follows, "csv", "errorifexists"),
    "generate_activity": Job(generators.generate_activity, "csv", "errorifexists"),
    "generate_points": Job(lambda spark, d: generators.generate_points(spark, d).drop("point_id"),
                           "csv", "errorifexists"),
}


def write_result(df: DataFrame, out: str, fmt: str, mode: str, order_by: str | None = None) -> None:
    if order_by is not None:
        df = df.orderBy(order_by).coalesce(1)
    if fmt == "tsv":
        write_tsv(df, out, mode)
    elif fmt == "csv":
        write_csv(df, out, mode)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(out)
    else:
        raise ValueError(f"unknown output format {fmt!r}")


def run_job(spark: SparkSession, name: str, data_dir: str, out: str) -> None:
    """Run job ``name`` over the tables in ``data_dir`` and write to ``out``."""
    job = JOBS[name]
    write_result(job.query(spark, data_dir), out, job.fmt, job.mode, job.order_by)


def run_quarantine(spark: SparkSession, data_dir: str, valid_out: str, quarantine_out: str) -> dict:
    """Split the activity export lines into valid rows and a quarantine."""
    lines = tables.read_table(spark, data_dir, "activity_lines")
    return text_io.quarantine_activity(lines, valid_out, quarantine_out)
