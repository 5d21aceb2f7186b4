"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import scratch_path

#: Rows that are turned from Arrow into Python objects at a time.
ROWS_AT_ONCE = 256


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        for text in column.slice(start, ROWS_AT_ONCE).cast(pa.binary()).to_pylist():
            yield text or b""


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` from a copy in the session's shared folder, computed once.

    Later steps read the copy, so a lost executor costs a re-read and row
    numbers keep their values. The folder stays, as the result is lazy.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, n: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the greatest values of column ``n`` (1 or more), at most
    ``limit`` of them. Rows with equal values are in together or out together.

    The least value that is in comes from the number of rows at each order of
    magnitude, then at each value of one magnitude. So tasks send the driver
    small tables, where a sorted limit has every task send ``limit`` rows.
    """
    def least(rows: DataFrame, of: Column, room: int) -> tuple[float, int]:
        """The value of ``of`` at which more than ``room`` rows are reached, and the room left above it."""
        sizes = rows.groupBy(of.alias("value")).agg(F.count(F.lit(1)).alias("rows")).collect()
        for value, size in sorted(sizes, reverse=True):
            if size > room:
                return value, room
            room -= size
        return -1, room  # below every value

    magnitude = F.floor(F.log2(n) * 8)
    edge, room = least(counts, magnitude, limit)
    value, _ = least(counts.filter(magnitude == edge), F.col(n), room)
    return counts.filter((magnitude > edge) | (magnitude == edge) & (F.col(n) > value))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """A written copy of ``docs`` as ``row`` (a unique number) and ``doc``
    (a struct of all columns, so that no name can clash)."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")), "rows")


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str,
                  out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the rows before each one
    in its ``group``, by ``bucket`` and then ``order``.

    Buckets are summed first and only their sums are accumulated along a
    group, so the largest task holds one bucket or one row per bucket,
    however large the group is. ``df`` is read twice and should be a written
    table; ``group`` and ``bucket`` are never null.
    """
    before = [Window.unboundedPreceding, -1]
    along = Window.partitionBy(group).orderBy(bucket).rowsBetween(*before)
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*before)
    earlier = (df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
               .select(group, bucket, F.coalesce(F.sum("_sum").over(along), F.lit(0)).alias("_earlier")))
    return (df.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(earlier, [group, bucket])
            .withColumn(out, F.col("_earlier") + F.col("_local")).drop("_earlier", "_local"))
