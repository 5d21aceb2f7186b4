"""Positions in sorted order without a window over all rows.

Rows are range-partitioned and sorted, which gives each its partition and its
place within it. These are written beside the rows, once, as sorting again
would draw other partition bounds. Small tables with one row per partition (and
group) turn them into positions. No step holds more than one partition, however
large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import scratch_path

PART, PLACE = "_part", "_place"
_LOW_BITS = (1 << 33) - 1


def sorted_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted and written to the shared folder, with each row's partition
    in ``_part`` and its place within it in ``_place``."""
    number = F.monotonically_increasing_id()  # partition above the low 33 bits
    placed = (df.orderBy(*order).withColumn(PLACE, number)
              .withColumn(PART, F.shiftright(PLACE, 33))
              .withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit(_LOW_BITS))))
    path = scratch_path(df.sparkSession, "sorted")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def with_previous(rows: DataFrame, columns: Sequence[str], previous: str = "previous") -> DataFrame:
    """``sorted_rows`` with a struct of the ``columns`` of the row before each one, also
    where that is the last row of an earlier partition; null for the very first."""
    row = F.struct(*columns)
    ends = rows.groupBy(PART).agg(F.max_by(row, PLACE).alias("_end"))
    ends = ends.select(PART, F.lag("_end").over(Window.orderBy(PART)).alias("_end"))
    return (rows.join(F.broadcast(ends), PART)
            .withColumn(previous, F.coalesce(F.lag(row).over(Window.partitionBy(PART).orderBy(PLACE)), "_end"))
            .drop("_end"))


def with_running_sums(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """``sorted_rows`` with running sums over the whole order: for each name the column
    that is summed, this row included."""
    whole = rows.groupBy(PART).agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select(PART, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    along = Window.partitionBy(PART).orderBy(PLACE)
    return rows.join(F.broadcast(offsets), PART).withColumns(
        {name: F.sum(column).over(along) + F.col(f"_{name}") for name, column in sums.items()}).drop(*[f"_{n}" for n in sums])


def numbered(df: DataFrame, order: Sequence[str], index_col: str = "idx") -> DataFrame:
    """``df`` with each row's position, from 0, when sorted by ``order``."""
    located = sorted_rows(df, order)
    sizes = located.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), PART)
            .select(*df.columns, (F.col("_offset") + F.col(PLACE)).alias(index_col)))


def dense_index(df: DataFrame, key: str, index_col: str = "idx") -> DataFrame:
    """``key, idx`` with idx = rank of the key among its distinct values - 1."""
    return numbered(df.select(key).distinct(), [key], index_col)
