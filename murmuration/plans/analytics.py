"""Entry points for the engagement, data-quality, sampling, approximate and
session queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators import (activity, dedup, engagement, followers_over_time, paths, purge, quality, recommend,
                                   sampling, sessions, sketches)
from murmuration.session import scratch_path
from murmuration.sources import tables


def _pfa(spark: SparkSession, data_dir: str):
    return (tables.profiles(spark, data_dir), tables.follows(spark, data_dir),
            tables.activity(spark, data_dir))


def profile_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers, following, actions, pages and last action per profile."""
    return engagement.profile_engagement_summary(*_pfa(spark, data_dir))


def hobby_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, followers received and actions made per tidied hobby."""
    return engagement.hobby_engagement(*_pfa(spark, data_dir))


def hobby_follow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows between members of each pair of tidied hobbies."""
    return engagement.hobby_follow_matrix(tables.profiles(spark, data_dir),
                                          tables.follows(spark, data_dir))


def top_followed_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most followed ids with nickname or N/A."""
    return engagement.top_followed_profiles(tables.follows(spark, data_dir),
                                            tables.profiles(spark, data_dir), k)


def top_followed_by_region(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most followed members of every region."""
    return engagement.top_followed_by_region(tables.profiles(spark, data_dir),
                                             tables.follows(spark, data_dir), k)


def follower_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per follower count, zero included."""
    return engagement.follower_count_distribution(tables.profiles(spark, data_dir),
                                                  tables.follows(spark, data_dir))


def inactive_popular_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular profiles that are inactive by the fixed cutoff."""
    return engagement.inactive_popular_profiles(*_pfa(spark, data_dir))


def region_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, active members, actions and distinct pages per region."""
    return engagement.region_activity_summary(tables.profiles(spark, data_dir),
                                              tables.activity(spark, data_dir))


def follows_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report on follows."""
    return quality.follows_integrity_report(tables.follows(spark, data_dir),
                                            tables.profiles(spark, data_dir))


def profiles_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report on profiles."""
    return quality.profiles_integrity_report(tables.profiles(spark, data_dir))


def points_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report on the points to cluster."""
    return quality.points_quality_report(tables.points(spark, data_dir))


def activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity with each action once."""
    return dedup.activity_dedup(tables.activity(spark, data_dir))


def follows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows with each relation id once."""
    return dedup.follows_dedup(tables.follows(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions of every member, split at gaps longer than ``gap``."""
    return sessions.user_sessions(tables.activity(spark, data_dir), gap)


def activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of members who come back, by day of first action."""
    return activity.activity_retention(tables.activity(spark, data_dir))


def profile_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """A repeatable independent sample of about ``fraction`` of profiles."""
    return sampling.profile_sample(tables.profiles(spark, data_dir), fraction, seed)


def approx_distinct_pages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact actions and estimated distinct pages per acting member."""
    return sketches.approx_distinct_pages_per_user(tables.activity(spark, data_dir))


def approx_distinct_users_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact actions and estimated distinct acting members per page."""
    return sketches.approx_distinct_users_per_page(tables.activity(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str, k: int = 10,
                     epsilon: float = 0.001) -> DataFrame:
    """Estimated k most accessed pages and their counts."""
    return sketches.approx_top_pages(tables.activity(spark, data_dir), k, epsilon)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate follower-count quantiles over all profiles."""
    return sketches.approx_follower_quantiles(tables.profiles(spark, data_dir),
                                              tables.follows(spark, data_dir))


def followers_at_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with the followers that the page's owner had at that time."""
    return followers_over_time.followers_at_action(tables.activity(spark, data_dir), tables.follows(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five pages for each acting member that it has not visited yet."""
    return recommend.page_recommendations(tables.activity(spark, data_dir))


def deleted_accounts_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted accounts into fresh copies of both tables; returns the accounts."""
    profiles, follows, activity = _pfa(spark, data_dir)
    return purge.purge(follows, activity, profiles, scratch_path(spark, "purged"))


def common_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of pages that members take in at least three sessions."""
    return paths.common_page_paths(tables.activity(spark, data_dir))
