"""Delimited-text sinks: no header, no quoting, null as an empty field.

Spark's CSV writer quotes and escapes values; these sinks join the columns
themselves and write plain text lines, so a value holding the separator is
written exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delimited_lines(df: DataFrame, sep: str) -> DataFrame:
    """One ``line`` per row: the values in column order joined by ``sep``.

    Integers are plain base-10 and null is an empty field (``concat_ws``
    would skip nulls, so every value is defaulted to '' first).
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *values).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str, mode: str) -> None:
    delimited_lines(df, sep).write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Tab-separated lines; by default an existing target is replaced."""
    write_delimited(df, path, "\t", mode)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated lines; by default an existing target is an error and
    nothing is written."""
    write_delimited(df, path, ",", mode)


# Reference SQL (DuckDB): the lines the two sinks write for the two tables.
PROFILES_TSV_LINES_SQL = """
SELECT concat_ws(chr(9), coalesce(CAST(id AS VARCHAR), ''), coalesce(nickname, ''),
                 coalesce(job_title, ''), coalesce(CAST(region_code AS VARCHAR), ''),
                 coalesce(hobby, '')) AS line
FROM profiles"""

FOLLOWS_CSV_LINES_SQL = """
SELECT concat_ws(',', coalesce(CAST(rel_id AS VARCHAR), ''), coalesce(CAST(follower_id AS VARCHAR), ''),
                 coalesce(CAST(followee_id AS VARCHAR), ''), coalesce(CAST(since AS VARCHAR), ''),
                 coalesce(description, '')) AS line
FROM follows"""
