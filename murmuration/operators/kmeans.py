"""Lloyd's k-means from caller-supplied starting centres.

A point joins the centre with the least squared Euclidean distance over the
feature columns (unscaled); ties go to the centre listed first. Before the
first round the list is in the caller's order (``seed_order``); after it,
centres are listed by ``cluster_id`` as a string. A centre that receives no
point disappears, so k can shrink.

Execution: the valid points are persisted once; each round is one pass that
labels Arrow batches of points with NumPy and sums coordinates per centre with
partial aggregation, so only k rows per task cross the shuffle and only k rows
reach the driver.
The driver keeps the per-round centres (rounds x k rows) and applies the
stopping rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from murmuration.functions.geometry import all_finite
from murmuration.schemas import POINT_COLUMNS

_NEAREST = StructType().add("d2", DoubleType()).add("tie", IntegerType())

# A move no larger than this counts as no move at all.
UNCHANGED_TOLERANCE = 1e-9


class NoValidPointError(ValueError):
    """Clustering needs at least one point with finite coordinates."""


class DuplicateCenterError(ValueError):
    """Starting centres must have distinct cluster ids."""


@dataclass(frozen=True)
class Center:
    cluster_id: str
    coords: tuple[float, ...]


@dataclass
class KMeansFit:
    """Every round's centres plus the convergence record of one fit."""
    cols: tuple[str, ...]
    max_rounds: int
    threshold: float
    history: list[list[Center]] = field(default_factory=list)   # round 0 = seeds
    shifts: list[float] = field(default_factory=list)           # shift of round i at i-1
    unchanged: list[bool] = field(default_factory=list)

    @property
    def rounds_run(self) -> int:
        return len(self.history) - 1

    @property
    def final(self) -> list[Center]:
        return self.history[-1]

    @property
    def unchanged_streak(self) -> int:
        streak = 0
        for flag in reversed(self.unchanged):
            if not flag:
                break
            streak += 1
        return streak

    @property
    def max_shift_last(self) -> float:
        return self.shifts[-1] if self.shifts else math.inf

    @property
    def converged(self) -> bool:
        if not self.shifts:
            return False
        return self.shifts[-1] <= self.threshold or self.unchanged_streak >= 2

    def finished(self) -> bool:
        return self.converged or self.rounds_run >= self.max_rounds


def valid_points(points: DataFrame, cols: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """Points whose feature columns are all non-null and finite."""
    return points.filter(all_finite(cols))


def centers_from_rows(rows, cols: Sequence[str] = POINT_COLUMNS) -> list[Center]:
    """Centres from rows with ``cluster_id`` and the feature columns; rows are
    taken in the order given. Repeated ids are rejected."""
    out, seen = [], set()
    for r in rows:
        cid = r["cluster_id"]
        if cid in seen:
            raise DuplicateCenterError(f"cluster id {cid!r} repeats")
        seen.add(cid)
        out.append(Center(cid, tuple(float(r[c]) for c in cols)))
    return out


def collect_seeds(seeds: DataFrame, cols: Sequence[str] = POINT_COLUMNS) -> list[Center]:
    """The caller's starting centres in ``seed_order`` (k rows to the driver)."""
    order = "seed_order" if "seed_order" in seeds.columns else "cluster_id"
    return centers_from_rows(seeds.orderBy(order).collect(), cols)


def _centers_literal(centers: Sequence[Center], cols: Sequence[str]) -> Column:
    return F.array(*[
        F.struct(F.lit(c.cluster_id).alias("cluster_id"),
                 *[F.lit(float(v)).alias(f"center_{col}") for v, col in zip(c.coords, cols)])
        for c in centers])


def nearest(centers: Sequence[Center], cols: Sequence[str] = POINT_COLUMNS) -> Column:
    """Struct ``(d2, tie)`` of the nearest centre: squared distance and list
    position.

    The distance is summed in column order, and of equally near centres the
    first in the list is taken. Batches of points are compared with one centre
    after the other, so the time for a distance does not depend on the number
    of centres. A compiled expression over all of them would outgrow what the
    JVM compiles at about twenty.
    """
    places = [c.coords for c in centers]

    @F.arrow_udf(_NEAREST)
    def best(*columns: pa.Array) -> pa.Array:
        point = [column.to_numpy(zero_copy_only=False) for column in columns]
        least = np.full(len(point[0]), np.inf)
        tie = np.zeros(len(point[0]), np.int32)
        for i, place in enumerate(places):
            d2 = np.square(point[0] - place[0])
            for column, value in zip(point[1:], place[1:]):
                diff = column - value
                diff *= diff
                d2 += diff
            nearer = d2 < least
            tie[nearer] = i
            np.minimum(least, d2, out=least)
        return pa.StructArray.from_arrays([pa.array(least), pa.array(tie)], names=["d2", "tie"])

    return best(*[F.col(c).cast("double") for c in cols])


def label_points(points: DataFrame, centers: Sequence[Center],
                 cols: Sequence[str] = POINT_COLUMNS, with_center: bool = False,
                 with_distance: bool = False) -> DataFrame:
    """Valid points with the ``cluster_id`` of their nearest centre."""
    best = nearest(centers, cols).alias("_best")
    labelled = valid_points(points, cols).withColumn("_best", best)
    center = F.element_at(_centers_literal(centers, cols), F.col("_best.tie") + 1)
    extra = [center["cluster_id"].alias("cluster_id")]
    if with_center:
        extra += [center[f"center_{c}"].alias(f"center_{c}") for c in cols]
    if with_distance:
        extra += [F.col("_best.d2").alias("d2")]
    return labelled.select(*points.columns, *extra)


def step_sums(valid: DataFrame, centers: Sequence[Center], cols: Sequence[str]) -> DataFrame:
    """Count and coordinate means of the points nearest to each centre."""
    means = (valid.select(nearest(centers, cols)["tie"].alias("_tie"), *cols)
             .groupBy("_tie").agg(*[F.avg(c).alias(c) for c in cols]))
    ids = F.array(*[F.lit(c.cluster_id) for c in centers])
    return means.select(F.element_at(ids, F.col("_tie") + 1).alias("cluster_id"), *cols)


def lloyd_round(valid: DataFrame, centers: Sequence[Center], cols: Sequence[str]) -> list[Center]:
    """One round: each centre moves to the mean of its points (k rows back,
    put in id order on the driver; a distributed sort of k rows would cost
    an extra sampling job per round)."""
    rows = sorted(step_sums(valid, centers, cols).collect(), key=lambda r: r["cluster_id"])
    return [Center(r["cluster_id"], tuple(float(r[c]) for c in cols)) for r in rows]


def by_cluster_id(centers: Sequence[Center]) -> list[Center]:
    return sorted(centers, key=lambda c: c.cluster_id)


def shift(old: Sequence[Center], new: Sequence[Center]) -> tuple[float, bool]:
    """Largest Euclidean move over ids in both sets (0 if none), and whether
    nothing moved above the tolerance and no new id appeared."""
    before = {c.cluster_id: c.coords for c in old}
    moves = [math.sqrt(sum((a - b) * (a - b) for a, b in zip(before[c.cluster_id], c.coords)))
             for c in new if c.cluster_id in before]
    largest = max(moves) if moves else 0.0
    new_ids = any(c.cluster_id not in before for c in new)
    return largest, (largest <= UNCHANGED_TOLERANCE and not new_ids)


def kmeans_continue(fit: KMeansFit, valid: DataFrame, on_round=None, stop_after: int | None = None) -> KMeansFit:
    """Run rounds until the stopping rule holds (or ``stop_after`` rounds)."""
    while not fit.finished():
        if stop_after is not None and fit.rounds_run >= stop_after:
            break
        current = fit.final
        ordered = current if fit.rounds_run == 0 else by_cluster_id(current)
        new = lloyd_round(valid, ordered, fit.cols)
        largest, unchanged = shift(current, new)
        fit.history.append(new)
        fit.shifts.append(largest)
        fit.unchanged.append(unchanged)
        if on_round is not None:
            on_round(fit.rounds_run, new)
    return fit


def new_fit(seeds: Sequence[Center], max_rounds: int, threshold: float,
            cols: Sequence[str] = POINT_COLUMNS) -> KMeansFit:
    """A fit before its first round, for ``kmeans_continue``."""
    if len({c.cluster_id for c in seeds}) != len(seeds):
        raise DuplicateCenterError("starting centres repeat a cluster id")
    if not seeds:
        raise ValueError("no starting centre")
    return KMeansFit(cols=tuple(cols), max_rounds=max_rounds, threshold=threshold, history=[list(seeds)])


def kmeans_fit(points: DataFrame, seeds: Sequence[Center], max_rounds: int = 20,
               threshold: float = 1.0, cols: Sequence[str] = POINT_COLUMNS,
               on_round=None, stop_after: int | None = None,
               require_points: bool = True) -> KMeansFit:
    """Lloyd rounds from ``seeds`` until a round moves no centre more than
    ``threshold``, two rounds in a row change nothing, or ``max_rounds`` ran.

    ``on_round(i, centres)`` is called after each round (used to write rounds
    as they finish). ``stop_after`` stops early after that many rounds, for
    runs done in stages.
    """
    fit = new_fit(seeds, max_rounds, threshold, cols)
    valid = valid_points(points, cols).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if require_points and not valid.take(1):
            raise NoValidPointError("no point has finite coordinates")
        return kmeans_continue(fit, valid, on_round=on_round, stop_after=stop_after)
    finally:
        valid.unpersist()


def tie_order(fit: KMeansFit) -> list[Center]:
    """Final centres in tie order: list order if no round ran, else by id."""
    return fit.final if fit.rounds_run == 0 else by_cluster_id(fit.final)


def centers_frame(spark: SparkSession, centers: Sequence[Center], cols: Sequence[str]) -> DataFrame:
    schema = "cluster_id string, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame([(c.cluster_id, *c.coords) for c in centers], schema)


def history_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    schema = "round int, cluster_id string, " + ", ".join(f"{c} double" for c in fit.cols)
    rows = [(i, c.cluster_id, *c.coords) for i, centers in enumerate(fit.history) for c in centers]
    return spark.createDataFrame(rows, schema)


def report_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    schema = ("converged boolean, rounds_run int, max_rounds int, threshold double, "
              "max_shift_last double, unchanged_streak int")
    return spark.createDataFrame([report_values(fit)], schema)


def report_values(fit: KMeansFit) -> tuple:
    return (fit.converged, fit.rounds_run, int(fit.max_rounds), float(fit.threshold),
            float(fit.max_shift_last), fit.unchanged_streak)


def assignments(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """Every valid point with its nearest final centre and that centre's
    coordinates."""
    return label_points(points, tie_order(fit), fit.cols, with_center=True)


def cluster_stats(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """Per final centre: labelled valid points and their summed squared
    distance to it (0 for a centre without points)."""
    spark = points.sparkSession
    labelled = label_points(points, tie_order(fit), fit.cols, with_distance=True)
    sums = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"),
                                               F.sum("d2").alias("sse"))
    finals = spark.createDataFrame([(c.cluster_id,) for c in fit.final], "cluster_id string")
    return (F.broadcast(finals).join(sums, "cluster_id", "left")
            .select("cluster_id", F.coalesce("points", F.lit(0)).alias("points"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse")))


def cost(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """Valid points and the sum of their least squared distances."""
    labelled = label_points(points, tie_order(fit), fit.cols, with_distance=True)
    return labelled.agg(F.count(F.lit(1)).alias("points"),
                        F.coalesce(F.sum("d2"), F.lit(0.0)).alias("cost"))


# Reference SQL (DuckDB) for one round from the ``centers`` table.
_VALID_POINTS_SQL = """
SELECT * FROM points WHERE w IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  AND isfinite(w) AND isfinite(x) AND isfinite(y) AND isfinite(z)"""

NEAREST_CENTER_SQL = f"""
WITH v AS ({_VALID_POINTS_SQL}),
d AS (SELECT v.point_id, v.w, v.x, v.y, v.z, c.cluster_id,
             row_number() OVER (PARTITION BY v.point_id ORDER BY
               (v.w - c.w) * (v.w - c.w) + (v.x - c.x) * (v.x - c.x)
               + (v.y - c.y) * (v.y - c.y) + (v.z - c.z) * (v.z - c.z), c.seed_order) AS pick
      FROM v CROSS JOIN centers c)
SELECT point_id, w, x, y, z, cluster_id FROM d WHERE pick = 1"""

KMEANS_STEP_SQL = f"""
WITH n AS ({NEAREST_CENTER_SQL})
SELECT cluster_id, avg(w) AS w, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM n GROUP BY cluster_id"""

CENTER_SHIFT_SQL = f"""
WITH s AS ({KMEANS_STEP_SQL}),
m AS (SELECT sqrt((s.w - c.w) * (s.w - c.w) + (s.x - c.x) * (s.x - c.x)
                  + (s.y - c.y) * (s.y - c.y) + (s.z - c.z) * (s.z - c.z)) AS move
      FROM s JOIN centers c ON c.cluster_id = s.cluster_id)
SELECT coalesce(max(move), 0.0) AS max_shift, coalesce(max(move), 0.0) <= 1e-9 AS unchanged FROM m"""
