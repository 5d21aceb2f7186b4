"""Bringing the activity table up to date from delivered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from murmuration.schemas import ACTIVITY
from murmuration.sources.text import READ_ACTIVITY_GUARDED_SQL, activity_line_checks, parse_activity_guarded

_VALUES = [c for c in ACTIVITY.fieldNames() if c != "action_id"]


def _merged(activity: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per action id: ``first``, its row with the place it comes from,
    and ``delivered``, whether the files hold it. The table comes before the
    files, and these go by name and line."""
    stored = activity.select("action_id", F.lit(False).alias("delivered"), F.lit("").alias("file_name"),
                             F.lit(0).cast("bigint").alias("line_no"), *_VALUES)
    new = parse_activity_guarded(lines).select("action_id", F.lit(True).alias("delivered"), "file_name",
                                               "line_no", *_VALUES)
    return (stored.unionByName(new).groupBy("action_id")
            .agg(F.min(F.struct("delivered", "file_name", "line_no", *_VALUES)).alias("first"),
                 F.max("delivered").alias("delivered")))


def load_activity(activity: DataFrame, lines: DataFrame, out: str) -> dict[str, int]:
    """Write ``activity`` with the new actions of the delivered ``lines`` to the
    new folder ``out``.

    An action that the table holds keeps its values, and a new one takes those
    of its first line, so loading files again changes nothing. The old table
    is only read: a load that fails leaves it as it was. Returns how many
    actions were ``added`` and already ``known``, and how many lines were
    ``skipped`` as headers or malformed.
    """
    load, is_new = Observation("activity_load"), F.col("first.delivered")
    (_merged(activity, lines)
     .observe(load, F.count_if(is_new).alias("added"), F.count_if(~is_new & F.col("delivered")).alias("known"))
     .select("action_id", *[f"first.{c}" for c in _VALUES]).write.parquet(out))
    skipped = activity_line_checks(lines).agg(F.count_if(~F.col("valid"))).first()[0]
    return {"added": load.get.get("added", 0), "known": load.get.get("known", 0), "skipped": skipped}


ACTIVITY_LOAD_EXPORT_SQL = f"""
WITH g AS ({READ_ACTIVITY_GUARDED_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY file_name, line_no) AS place FROM g)
SELECT DISTINCT action_id, by_who, what_page, action_type, action_time FROM activity
UNION ALL
SELECT action_id, by_who, what_page, action_type, action_time FROM n
WHERE place = 1 AND action_id NOT IN (SELECT action_id FROM activity)"""
