"""The eight standard reports, run on comma-separated text files.

The files have no header and no quoting, hold the columns of their table in
order, and leave a missing value empty. Each report goes to a folder of its
own as tab-separated lines. A line that does not fit its table, for example
because a text holds a comma or a line break, fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from murmuration.operators import activity as act
from murmuration.operators import follows as fol
from murmuration.operators import profiles as prof
from murmuration.schemas import ACTIVITY, FOLLOWS, PROFILES
from murmuration.sources.sinks import write_tsv
from murmuration.sources.text import read_table_file

#: Reports by letter, as functions of profiles, follows and activity.
TASKS: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "A": lambda profiles, follows, activity: prof.hobby_frequency(profiles),
    "B": lambda profiles, follows, activity: act.top_pages(activity, profiles, 10),
    "C": lambda profiles, follows, activity: prof.hobby_users(profiles, "Swimming"),
    "D": lambda profiles, follows, activity: fol.follower_counts(follows, profiles),
    "E": lambda profiles, follows, activity: act.user_activity_stats(activity),
    "F": lambda profiles, follows, activity: fol.popular_ids(follows),
    "G": lambda profiles, follows, activity: act.inactive_users_fixed(activity, profiles, 1_000_000, 2160),
    "H": lambda profiles, follows, activity: fol.one_way_follows_same_region(follows, profiles),
}


def run_tasks(spark: SparkSession, profiles: str, follows: str, activity: str, out: str,
              only: Iterable[str] = tuple(TASKS)) -> None:
    """Run the reports named in ``only`` on the files at three paths. Report X
    is written to ``out``/X, which must not exist."""
    # Parsing costs far more than most reports, so each file is parsed once, when it is first needed.
    tables = [read_table_file(spark, path, schema).persist(StorageLevel.DISK_ONLY)
              for path, schema in ((profiles, PROFILES), (follows, FOLLOWS), (activity, ACTIVITY))]
    try:
        for name in only:
            write_tsv(TASKS[name](*tables), f"{out.rstrip('/')}/{name}", mode="errorifexists")
    finally:
        for table in tables:
            table.unpersist()
