"""How isolated each point is: the exact distance to its m-th nearest other point.

Space is cut into boxes with about equally many places, by medians of a sample.
Each box first finds the nearest places within itself. That bounds how far a point
has to look, and it visits only the boxes that come closer than that. Points
in dense regions hardly leave their box; the few isolated ones visit many.

Points at equal coordinates are one place with a count, so a crowded place can't
overfill a box.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators.graph import cut_lineage
from murmuration.operators.kmeans import valid_points
from murmuration.schemas import POINT_COLUMNS
from murmuration.session import ensure_checkpoint_dir

#: Places that a box should hold.
BOX = 2048
#: The sample that the boxes are cut by has about this many places, 16 for each box.
SAMPLE = 1 << 17
#: Distances held in memory at a time.
AT_ONCE = 1 << 21


def split(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each inner node of a complete binary tree (root 1, children 2i and 2i + 1) the
    dimension along which its places spread most, and their median there."""
    dimension, median = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            dimension[node] = np.ptp(part, axis=0).argmax()
            median[node] = np.median(part[:, dimension[node]])
        right = part[:, dimension[node]] > median[node]
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return dimension, median


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``, summed in column order."""
    return sum(np.square(a[:, None, i] - b[None, :, i]) for i in range(a.shape[1]))


def point_outliers(points: DataFrame, m: int = 5, cols: Sequence[str] = POINT_COLUMNS,
                   box: int | None = None) -> DataFrame:
    """``point_id`` and ``distance`` of every valid point: how far its ``m``-th nearest other point
    is, or null if there are fewer. Every other point counts, also at the same place."""
    spark, cols, keys = points.sparkSession, list(cols), ", ".join(f"{c} double" for c in cols)
    ensure_checkpoint_dir(spark)
    valid = valid_points(points, cols).select("point_id", *cols)
    places = cut_lineage(valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    size = places.count()
    depth = min(max(0, math.ceil(math.log2(max(size, 1) / (box or BOX)))), int(math.log2(SAMPLE // 16)))
    drawn = F.pmod(F.xxhash64(*cols), F.lit(1 << 20)) < F.lit((1 << 20) * min(1.0, SAMPLE / max(size, 1)))
    sample = np.array(places.filter(drawn).select(*cols).collect(), float).reshape(-1, len(cols))
    dimension, median = split(sample, depth)

    @F.arrow_udf("int")
    def box_of(*columns: pa.Array) -> pa.Array:
        at = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        node = np.ones(len(at), np.int64)
        for _ in range(depth):
            node = 2 * node + (at[np.arange(len(at)), dimension[node]] > median[node])
        return pa.array((node - (1 << depth)).astype(np.int32))

    boxed = cut_lineage(places.withColumn("box", box_of(*cols)))
    edges = boxed.groupBy("box").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in cols]).collect()
    numbers = np.array([r["box"] for r in edges], np.int64)
    low, high = (np.array([[r[f"{f}_{c}"] for c in cols] for r in edges]).reshape(-1, len(cols)) for f in ("min", "max"))
    coordinates = lambda table: np.stack([table[c].to_numpy() for c in cols], axis=1)

    def nearest(seekers: np.ndarray, at: np.ndarray, n: np.ndarray, own: bool):
        """Of ``m + 1`` nearest places the squared distances and the points there, without the seeker."""
        count = min(m + 1, len(at))
        for start in range(0, len(seekers), step := max(1, AT_ONCE // len(at))):
            d2 = squared_distances(seekers[start:start + step], at)
            pick = np.argpartition(d2, count - 1, axis=1)[:, :count]
            others = n[pick] - (pick == np.arange(start, start + len(d2))[:, None]) if own else n[pick]
            yield start, np.take_along_axis(d2, pick, axis=1), others

    def rows(at: np.ndarray, d2: np.ndarray, others: np.ndarray) -> list[pa.Array]:
        near = pa.StructArray.from_arrays([pa.array(d2.ravel()), pa.array(others.ravel())], names=["d2", "n"])
        offsets = np.arange(0, d2.size + 1, d2.shape[1], dtype=np.int32)
        return [*map(pa.array, at.T), pa.ListArray.from_arrays(pa.array(offsets), near)]

    def within(table: pa.Table) -> pa.Table:
        at, n, out = coordinates(table), table["n"].to_numpy(), []
        number = table["box"][0].as_py()
        for start, d2, others in nearest(at, at, n, own=True):
            seekers = at[start:start + len(d2)]
            order = np.argsort(d2, axis=1)
            enough = np.cumsum(np.take_along_axis(others, order, axis=1), axis=1) >= m
            bound = np.where(enough.any(axis=1), np.take_along_axis(
                np.take_along_axis(d2, order, axis=1), enough.argmax(axis=1)[:, None], axis=1)[:, 0], np.inf)
            visits = []
            for seeker, limit in zip(seekers, bound):
                away = np.square(np.maximum(0, np.maximum(low - seeker, seeker - high))).sum(axis=1)
                # A little more, for rounding.
                visits.append(numbers[(away <= limit * (1 + 1e-9)) & (numbers != number)].tolist())
            out.append(pa.Table.from_arrays([*rows(seekers, d2, others), pa.array(visits, pa.list_(pa.int32()))],
                                            names=[*cols, "near", "visits"]))
        return pa.concat_tables(out)

    def visited(seekers: pa.Table, table: pa.Table) -> pa.Table:
        at, from_ = coordinates(table), coordinates(seekers)
        out = [pa.Table.from_arrays(rows(from_[start:start + len(d2)], d2, others), names=[*cols, "near"])
               for start, d2, others in (nearest(from_, at, table["n"].to_numpy(), own=False) if len(from_) else ())]
        return pa.concat_tables(out) if out else pa.table(
            {**{c: pa.array([], pa.float64()) for c in cols},
             "near": pa.array([], pa.list_(pa.struct([("d2", pa.float64()), ("n", pa.int64())])))})

    near = "near array<struct<d2: double, n: bigint>>"
    own = cut_lineage(boxed.groupBy("box").applyInArrow(within, f"{keys}, {near}, visits array<int>"))
    seekers = own.select(*cols, F.explode("visits").alias("box"))
    found = seekers.groupBy("box").cogroup(boxed.groupBy("box")).applyInArrow(visited, f"{keys}, {near}")
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("d2"))
    nth = F.reduce(F.sort_array(F.flatten(F.collect_list("near"))), start, lambda acc, x: F.struct(
        (acc["seen"] + x["n"]).alias("seen"),
        F.when((acc["seen"] < m) & (acc["seen"] + x["n"] >= m), x["d2"]).otherwise(acc["d2"]).alias("d2")))["d2"]
    distance = own.select(*cols, "near").unionByName(found).groupBy(*cols).agg(F.sqrt(nth).alias("distance"))
    return valid.join(distance, cols).select("point_id", "distance")
