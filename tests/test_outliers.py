"""Distances to the m-th nearest point against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from murmuration.operators import outliers
from murmuration.schemas import POINTS
from murmuration.sources import tables
from tests.conftest import sf_dir

COLS = ["w", "x", "y", "z"]


def by_all_distances(points: np.ndarray, m: int = 5) -> np.ndarray:
    d2 = outliers.squared_distances(points, points)
    np.fill_diagonal(d2, np.inf)
    return np.sqrt(np.sort(d2, axis=1)[:, m - 1])


@pytest.mark.parametrize("box", [16, 5000])
def test_distances_are_exact_in_dense_and_sparse_regions(spark, box):
    draw = np.random.default_rng(3)
    dense = draw.normal(0, 3, (300, 4)).round()
    points = np.r_[dense, draw.normal(500, 40, (200, 4)), draw.uniform(-1e6, 1e6, (20, 4)), [dense[0]] * 40]
    rows = [(i, *map(float, p)) for i, p in enumerate(points)] + [(9000, None, 1.0, 1.0, 1.0), (9001, float("nan"), 1.0, 1.0, 1.0)]
    got = dict(map(tuple, outliers.point_outliers(spark.createDataFrame(rows, POINTS), box=box).collect()))
    assert sorted(got) == list(range(len(points)))
    assert [got[i] for i in range(len(points))] == by_all_distances(points).tolist()


def test_few_points(spark):
    points = spark.createDataFrame([(i, 1.0, 1.0, float(i), 1.0) for i in range(6)], POINTS)
    assert sorted(map(tuple, outliers.point_outliers(points).collect())) == [
        (0, 5.0), (1, 4.0), (2, 3.0), (3, 3.0), (4, 4.0), (5, 5.0)]
    assert {r["distance"] for r in outliers.point_outliers(points.limit(5)).collect()} == {None}
    assert outliers.point_outliers(points.limit(0)).collect() == []


def test_points_table(spark):
    points = tables.points(spark, sf_dir("odd"))
    frame = points.toPandas()
    frame = frame[np.isfinite(frame[COLS].to_numpy(float)).all(axis=1)]
    want = dict(zip(frame.point_id, by_all_distances(frame[COLS].to_numpy(float))))
    assert dict(map(tuple, outliers.point_outliers(points, box=64).collect())) == want
