"""Entry points for the social-network questions over profiles, follows and
activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators import activity as act
from murmuration.operators import follows as fol
from murmuration.operators import profiles as prof
from murmuration.sources import tables


def hobby_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per hobby, hobby text taken exactly as stored."""
    return prof.hobby_frequency(tables.profiles(spark, data_dir))


def hobby_frequency_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per hobby after trimming and lower-casing it."""
    return prof.hobby_frequency_normalized(tables.profiles(spark, data_dir))


def hobby_users(spark: SparkSession, data_dir: str, hobby: str = "Swimming") -> DataFrame:
    """Members whose hobby matches, ignoring case and surrounding white space."""
    return prof.hobby_users(tables.profiles(spark, data_dir), hobby)


def hobby_users_exact(spark: SparkSession, data_dir: str, hobby: str = "Swimming") -> DataFrame:
    """Members whose stored hobby equals the given one exactly."""
    return prof.hobby_users_exact(tables.profiles(spark, data_dir), hobby)


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most accessed pages; unvisited profile pages compete with 0."""
    return act.top_pages(tables.activity(spark, data_dir), tables.profiles(spark, data_dir), k)


def top_pages_with_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most accessed pages with counts and trimmed owner details."""
    return act.top_pages_with_counts(tables.activity(spark, data_dir),
                                     tables.profiles(spark, data_dir), k)


def top_pages_known(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most accessed pages, then only those that have a profile."""
    return act.top_pages_known(tables.activity(spark, data_dir),
                               tables.profiles(spark, data_dir), k)


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and exact distinct pages per acting member."""
    return act.user_activity_stats(tables.activity(spark, data_dir))


def page_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and exact distinct acting members per page."""
    return act.page_activity_stats(tables.activity(spark, data_dir))


def inactive_users_fixed(spark: SparkSession, data_dir: str, now: int = 1_000_000,
                         window: int = 2160) -> DataFrame:
    """Members and acting ids whose last action precedes ``now - window``."""
    return act.inactive_users_fixed(tables.activity(spark, data_dir),
                                    tables.profiles(spark, data_dir), now, window)


def inactive_users_relative(spark: SparkSession, data_dir: str,
                            window: int = 7_776_000) -> DataFrame:
    """Profiles idle since the log's latest time minus ``window``."""
    return act.inactive_users_relative(tables.activity(spark, data_dir),
                                       tables.profiles(spark, data_dir), window)


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every profile id and followed id, ``N/A`` when unknown."""
    return fol.follower_counts(tables.follows(spark, data_dir), tables.profiles(spark, data_dir))


def profile_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every profile, 0 when unfollowed."""
    return fol.profile_follower_counts(tables.follows(spark, data_dir),
                                       tables.profiles(spark, data_dir))


def following_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every profile, 0 when it follows nobody."""
    return fol.following_counts(tables.follows(spark, data_dir), tables.profiles(spark, data_dir))


def popular_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids followed more than the mean followed id."""
    return fol.popular_ids(tables.follows(spark, data_dir))


def popular_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles followed more than the mean profile, zeros included."""
    return fol.popular_profiles(tables.follows(spark, data_dir), tables.profiles(spark, data_dir))


def one_way_follows_same_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreciprocated follows between members of one region."""
    return fol.one_way_follows_same_region(tables.follows(spark, data_dir),
                                           tables.profiles(spark, data_dir))


def region_follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: follows inside it, one-way and followed back."""
    return fol.region_follow_reciprocity(tables.follows(spark, data_dir),
                                         tables.profiles(spark, data_dir))


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of members following each other, rows per direction."""
    return fol.mutual_follow_pairs(tables.follows(spark, data_dir))


def hobby_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per follower hobby: follow rows and how many are followed back."""
    return fol.hobby_reciprocity(tables.follows(spark, data_dir), tables.profiles(spark, data_dir))
