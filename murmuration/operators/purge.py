"""Removing every trace of deleted accounts.

An account is deleted when follow relations or actions name its id and no
profile has it. The tables are never changed in place: the purged ones are
written to a folder of their own, and only a purge that comes to its end leaves
them there complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators.graph import cut_lineage
from murmuration.operators.skew import salt_plan, salted_join
from murmuration.session import ensure_checkpoint_dir

#: Per table the columns that name accounts.
NAMED_IN = {"follows": ("follower_id", "followee_id"), "activity": ("by_who", "what_page")}


def deleted_accounts(tables: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """``id`` of each deleted account, and for each of the ``tables`` how many rows name it, in one
    pass over each table. A row that names an account twice counts once."""
    named = None
    for table, df in tables.items():
        ids = F.explode(F.array_distinct(F.array(*NAMED_IN[table])))
        rows = df.select(ids.alias("id"), *[F.lit(int(table == t)).alias(t) for t in tables])
        named = rows if named is None else named.unionByName(rows)
    return (named.groupBy("id").agg(*[F.sum(t).alias(t) for t in tables])
            .join(profiles.select("id"), "id", "left_anti"))


def purge(follows: DataFrame, activity: DataFrame, profiles: DataFrame, out: str) -> DataFrame:
    """Write both tables without the rows that name a deleted account to ``out``, as
    ``follows.parquet`` and ``activity.parquet``, and return the accounts: ``id``, ``follows_removed``
    and ``actions_removed``. Fails if ``out`` holds a purge already."""
    ensure_checkpoint_dir(follows.sparkSession)
    tables = {"follows": follows, "activity": activity}
    deleted = cut_lineage(deleted_accounts(tables, profiles))
    for table, df in tables.items():
        columns = NAMED_IN[table]
        heavy = salt_plan(df.select(F.explode(F.array(*columns)).alias("id")), ["id"]).checkpoint()
        kept = df
        for column in columns:
            kept = salted_join(kept, deleted.select(F.col("id").alias(column)), [column], "left_anti", hot=heavy)
        kept.select(*df.columns).write.parquet(f"{out.rstrip('/')}/{table}.parquet")
    return deleted.select("id", F.col("follows").alias("follows_removed"), F.col("activity").alias("actions_removed"))


DELETED_ACCOUNTS_SQL = """
WITH n AS (SELECT follower_id AS id, 1 AS f, 0 AS a FROM follows
           UNION ALL SELECT followee_id, 1, 0 FROM follows WHERE followee_id <> follower_id
           UNION ALL SELECT by_who, 0, 1 FROM activity
           UNION ALL SELECT what_page, 0, 1 FROM activity WHERE what_page <> by_who)
SELECT id, CAST(sum(f) AS BIGINT) AS follows_removed, CAST(sum(a) AS BIGINT) AS actions_removed
FROM n WHERE id NOT IN (SELECT id FROM profiles) GROUP BY id"""
