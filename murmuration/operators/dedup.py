"""Removal of re-delivered rows.

A re-delivered row repeats its id and every other value, so keeping any one
row per id is exact. ``dropDuplicates`` plans as a partial aggregation: the
copies collapse inside each map task before the shuffle, so even an id
delivered millions of times sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def activity_dedup(activity: DataFrame) -> DataFrame:
    """One row per ``action_id``."""
    return activity.dropDuplicates(["action_id"])


def follows_dedup(follows: DataFrame) -> DataFrame:
    """One row per ``rel_id``; distinct relations of one pair all stay."""
    return follows.dropDuplicates(["rel_id"])


ACTIVITY_DEDUP_SQL = "SELECT DISTINCT * FROM activity"
FOLLOWS_DEDUP_SQL = "SELECT DISTINCT * FROM follows"
