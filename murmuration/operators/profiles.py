"""Questions about member profiles alone: hobby breakdowns and hobby lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import java_trim, tidy_text


def hobby_frequency(profiles: DataFrame) -> DataFrame:
    """Profiles per hobby, the hobby taken exactly as stored (null is a group)."""
    return profiles.groupBy("hobby").agg(F.count(F.lit(1)).alias("frequency"))


def hobby_frequency_normalized(profiles: DataFrame) -> DataFrame:
    """Profiles per tidied hobby: trimmed and lower-cased before counting."""
    return (profiles.select(tidy_text("hobby").alias("hobby"))
            .groupBy("hobby").agg(F.count(F.lit(1)).alias("frequency")))


def hobby_users(profiles: DataFrame, hobby: str = "Swimming") -> DataFrame:
    """Trimmed nickname and job title of profiles whose hobby matches ``hobby``
    ignoring case and surrounding white space; every matching row is kept."""
    return (profiles.filter(tidy_text("hobby") == F.lower(F.lit(hobby)))
            .select(java_trim("nickname").alias("nickname"),
                    java_trim("job_title").alias("job_title")))


def hobby_users_exact(profiles: DataFrame, hobby: str = "Swimming") -> DataFrame:
    """Nickname and job title of profiles whose hobby equals ``hobby`` exactly.

    A plain equality, so the predicate reaches the Parquet scan.
    """
    return profiles.filter(F.col("hobby") == F.lit(hobby)).select("nickname", "job_title")


# Reference SQL (DuckDB, tables as views under their own names).
TRIM_SQL = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

HOBBY_FREQUENCY_SQL = "SELECT hobby, count(*) AS frequency FROM profiles GROUP BY hobby"

HOBBY_FREQUENCY_NORMALIZED_SQL = f"""
SELECT lower({TRIM_SQL.format('hobby')}) AS hobby, count(*) AS frequency
FROM profiles GROUP BY 1"""

HOBBY_USERS_SQL = f"""
SELECT {TRIM_SQL.format('nickname')} AS nickname, {TRIM_SQL.format('job_title')} AS job_title
FROM profiles WHERE lower({TRIM_SQL.format('hobby')}) = 'swimming'"""

HOBBY_USERS_EXACT_SQL = """
SELECT nickname, job_title FROM profiles WHERE hobby = 'Swimming'"""
