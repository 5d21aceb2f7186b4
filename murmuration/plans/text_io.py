"""Entry points and jobs for the delimited-text exports.

The exports are given as tables of numbered lines (``file_name, line_no,
line``); ``sources.text.read_lines`` produces the same shape from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import activity as act
from murmuration.operators import profiles as prof
from murmuration.operators.loading import load_activity
from murmuration.schemas import ACTIVITY
from murmuration.session import scratch_path
from murmuration.sources import tables
from murmuration.sources import text as text_src
from murmuration.sources.sinks import write_csv, write_tsv


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def read_activity_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked activity lines as typed rows; fails on any malformed line."""
    return text_src.parse_activity_strict(_lines(spark, data_dir, "activity_clean_lines"))


def read_activity_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity export lines as typed rows, bad fields as null."""
    return text_src.parse_activity_lenient(_lines(spark, data_dir, "activity_lines"))


def read_activity_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity export lines as trimmed typed rows, bad lines skipped."""
    return text_src.parse_activity_guarded(_lines(spark, data_dir, "activity_lines"))


def read_profiles_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile export lines as trimmed rows, headers and short lines skipped."""
    return text_src.parse_profiles_guarded(_lines(spark, data_dir, "profile_lines"))


def read_profiles_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile export lines as typed rows, bad fields as null."""
    return text_src.parse_profiles_lenient(_lines(spark, data_dir, "profile_lines"))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point export lines as doubles, bad lines skipped."""
    return text_src.parse_points(_lines(spark, data_dir, "point_lines"))


def read_centers(spark: SparkSession, data_dir: str, file_name: str = "centers_tab.txt") -> DataFrame:
    """Starting centres of one centre file, in file order."""
    return text_src.parse_centers(_lines(spark, data_dir, "center_lines"), file_name)


def activity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every activity export line."""
    return text_src.activity_line_checks(_lines(spark, data_dir, "activity_lines")).select(
        "file_name", "line_no", "valid")


def top_pages_from_export(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most accessed pages of the valid export lines, with owners."""
    rows = text_src.parse_activity_guarded(_lines(spark, data_dir, "activity_lines"))
    return act.top_pages_with_counts(rows, tables.profiles(spark, data_dir), k)


def hobby_users_from_export(spark: SparkSession, data_dir: str, hobby: str = "Swimming") -> DataFrame:
    """Members of the profile export whose hobby matches, ignoring case."""
    rows = text_src.parse_profiles_guarded(_lines(spark, data_dir, "profile_lines"))
    return prof.hobby_users(rows, hobby)


def write_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles written as tab-separated text, read back line by line."""
    out = scratch_path(spark, "tsv")
    write_tsv(tables.profiles(spark, data_dir), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def write_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows written as comma-separated text, read back line by line."""
    out = scratch_path(spark, "csv")
    write_csv(tables.follows(spark, data_dir), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def activity_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table after loading the delivered activity lines."""
    out = scratch_path(spark, "activity")
    load_activity(tables.activity(spark, data_dir), tables.read_table(spark, data_dir, "activity_lines"), out)
    return spark.read.schema(ACTIVITY).parquet(out)


# --- jobs -----------------------------------------------------------------------

def quarantine_activity(lines: DataFrame, valid_path: str, quarantine_path: str) -> dict[str, int]:
    """Split activity lines into a typed table of valid rows (Parquet) and a
    quarantine of the invalid lines with file, line number and reason.

    The checks run once: the checked lines are cut from their lineage into
    the checkpoint folder, then both tables are written from that copy.
    Returns the counts of valid and invalid lines.
    """
    checked = text_src.activity_line_checks(lines).checkpoint()
    (checked.filter("valid")
     .select("file_name", "line_no", "action_id", "by_who", "what_page", "action_type", "action_time")
     .write.mode("overwrite").parquet(valid_path))
    (checked.filter(~F.col("valid")).select("file_name", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    counts = checked.groupBy("valid").count().collect()
    by_flag = {r["valid"]: r["count"] for r in counts}
    return {"valid": int(by_flag.get(True, 0)), "invalid": int(by_flag.get(False, 0))}
