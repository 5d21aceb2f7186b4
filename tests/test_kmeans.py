"""k-means against a brute-force NumPy version of the same rules, plus the
hand-made edge cases: ties, vanishing centres, the streak rule, zero rounds,
run folders and resuming."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from murmuration.operators import kmeans as km
from murmuration.plans import clustering
from murmuration.schemas import CENTERS, POINTS
from murmuration.session import scratch_path
from murmuration.sources import fs
from tests.conftest import sf_dir

COLS = ("w", "x", "y", "z")


def brute_force_fit(points: pd.DataFrame, seeds: list[tuple], max_rounds=20, threshold=1.0):
    """Lloyd rounds in NumPy with the same tie, vanishing and stopping rules."""
    valid = points[list(COLS)].to_numpy(dtype=float)
    valid = valid[np.isfinite(valid).all(axis=1)]
    history = [[(cid, tuple(c)) for cid, c in seeds]]
    shifts, unchanged = [], []
    while True:
        rounds = len(history) - 1
        if shifts and (shifts[-1] <= threshold or (len(unchanged) >= 2 and unchanged[-1] and unchanged[-2])):
            break
        if rounds >= max_rounds:
            break
        current = history[-1] if rounds == 0 else sorted(history[-1])
        centres = np.array([c for _, c in current])
        d2 = ((valid[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d2.argmin(axis=1)
        new = []
        for j, (cid, _) in enumerate(current):
            mask = labels == j
            if mask.any():
                new.append((cid, tuple(valid[mask].mean(axis=0))))
        before = dict(history[-1])
        moves = [math.dist(before[cid], c) for cid, c in new if cid in before]
        shifts.append(max(moves) if moves else 0.0)
        unchanged.append(shifts[-1] <= 1e-9)
        history.append(sorted(new))
    return history, shifts, unchanged


def _points(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], POINTS)


def test_fit_matches_brute_force(spark):
    data = sf_dir("sf0.01")
    points = pd.read_parquet(os.path.join(data, "points.parquet"))
    centres = pd.read_parquet(os.path.join(data, "centers.parquet")).sort_values("seed_order")
    seeds = [(r.cluster_id, (r.w, r.x, r.y, r.z)) for r in centres.itertuples()]
    history, shifts, _ = brute_force_fit(points, seeds)
    got = clustering.kmeans_history(spark, data).collect()
    by_round = {}
    for r in got:
        by_round.setdefault(r["round"], []).append((r["cluster_id"], (r["w"], r["x"], r["y"], r["z"])))
    assert sorted(by_round) == list(range(len(history)))
    for i, expected in enumerate(history):
        actual = sorted(by_round[i])
        assert [c for c, _ in actual] == [c for c, _ in sorted(expected)]
        for (_, a), (_, b) in zip(actual, sorted(expected)):
            assert np.allclose(a, b, rtol=1e-12, atol=1e-9)
    report = clustering.kmeans_report(spark, data).first()
    assert report["rounds_run"] == len(history) - 1
    assert report["converged"] is True
    assert abs(report["max_shift_last"] - shifts[-1]) < 1e-6


def test_tie_goes_to_first_listed_centre(spark):
    points = _points(spark, [(5.0, 0.0, 0.0, 0.0)])
    seeds = [km.Center("b", (10.0, 0.0, 0.0, 0.0)), km.Center("a", (0.0, 0.0, 0.0, 0.0))]
    assert km.label_points(points, seeds).first()["cluster_id"] == "b"
    assert km.label_points(points, list(reversed(seeds))).first()["cluster_id"] == "a"


def test_invalid_points_are_ignored(spark):
    points = _points(spark, [(1.0, 2.0, 3.0, 4.0), (float("nan"), 1.0, 1.0, 1.0),
                             (float("inf"), 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)])
    labelled = km.label_points(points, [km.Center("c0", (0.0, 0.0, 0.0, 0.0))])
    assert [r["point_id"] for r in labelled.collect()] == [1]


def test_empty_centre_vanishes(spark):
    points = _points(spark, [(0.0, 0.0, 0.0, 0.0), (2.0, 0.0, 0.0, 0.0)])
    seeds = [km.Center("near", (1.0, 0.0, 0.0, 0.0)), km.Center("far", (1e9, 0.0, 0.0, 0.0))]
    fit = km.kmeans_fit(points, seeds, max_rounds=5, threshold=0.0)
    assert [c.cluster_id for c in fit.final] == ["near"]
    assert fit.shifts[0] == 0.0


def test_streak_rule_and_threshold(spark):
    points = _points(spark, [(0.0, 0.0, 0.0, 0.0), (2.0, 0.0, 0.0, 0.0), (10.0, 0.0, 0.0, 0.0),
                             (12.0, 0.0, 0.0, 0.0)])
    seeds = [km.Center("a", (1.0, 0.0, 0.0, 0.0)), km.Center("b", (11.0, 0.0, 0.0, 0.0))]
    at_zero = km.kmeans_fit(points, seeds, max_rounds=5, threshold=0.0)
    assert at_zero.rounds_run == 1 and at_zero.converged
    streak = km.kmeans_fit(points, seeds, max_rounds=5, threshold=-1.0)
    assert streak.rounds_run == 2 and streak.converged and streak.unchanged_streak == 2


def test_zero_rounds(spark):
    points = _points(spark, [(0.0, 0.0, 0.0, 0.0)])
    seeds = [km.Center("a", (1.0, 0.0, 0.0, 0.0))]
    fit = km.kmeans_fit(points, seeds, max_rounds=0)
    assert fit.final == seeds and not fit.converged and math.isinf(fit.max_shift_last)
    report = km.report_frame(spark, fit).first()
    assert report["rounds_run"] == 0 and report["converged"] is False


def test_no_valid_point_fails(spark):
    points = _points(spark, [(float("nan"), 0.0, 0.0, 0.0)])
    with pytest.raises(km.NoValidPointError):
        km.kmeans_fit(points, [km.Center("a", (0.0, 0.0, 0.0, 0.0))])


def test_run_folder_and_resume(spark):
    data = sf_dir("sf0.01")
    points = spark.read.parquet(os.path.join(data, "points.parquet"))
    seeds = spark.read.parquet(os.path.join(data, "centers.parquet"))
    out = scratch_path(spark, "test-run")
    fit = clustering.run_kmeans(points, seeds, out, output_mode="Assignments")
    names = fs.child_names(spark, out + "/centers")
    assert sorted(names) == sorted(f"iter_{i}" for i in range(fit.rounds_run + 1))
    summary = [r["value"] for r in spark.read.text(out + "/meta/convergence").collect()]
    assert len(summary) == 6 and summary[0] == "converged=true"
    assert spark.read.text(out + "/assignments/final").count() == km.valid_points(points).count()
    seeds_back = clustering._read_round(spark, out, 0, COLS)
    assert [c.cluster_id for c in seeds_back] == [r["cluster_id"] for r in seeds.orderBy("seed_order").collect()]

    staged = scratch_path(spark, "test-staged")
    clustering.run_kmeans(points, seeds, staged, stop_after=3)
    assert not fs.exists(spark, staged + "/meta/convergence")
    # A round folder without its commit marker, as left by an interrupted write.
    partial = spark.createDataFrame([("c0,1,2,3,4",)], "value string")
    partial.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .text(staged + "/centers/iter_4")
    resumed = clustering.resume_kmeans(points, staged)
    assert resumed.rounds_run == fit.rounds_run
    assert sorted(clustering.read_rounds(spark, staged).collect()) == \
        sorted(km.history_frame(spark, fit).collect())


def test_repeated_seed_id_fails(spark):
    points = _points(spark, [(0.0, 0.0, 0.0, 0.0)])
    seeds = spark.createDataFrame([("a", 0, 0.0, 0.0, 0.0, 0.0), ("a", 1, 1.0, 1.0, 1.0, 1.0)], CENTERS)
    with pytest.raises(km.DuplicateCenterError):
        clustering.run_kmeans(points, seeds, scratch_path(spark, "test-dup"))


def test_stats_and_cost_agree(spark):
    data = sf_dir("sf0.01")
    stats = clustering.kmeans_cluster_stats(spark, data).collect()
    cost = clustering.kmeans_cost(spark, data).first()
    assert sum(r["points"] for r in stats) == cost["points"]
    assert abs(sum(r["sse"] for r in stats) - cost["cost"]) <= 1e-6 * cost["cost"]
    assignments = clustering.kmeans_assignments(spark, data)
    assert assignments.count() == cost["points"]


def test_kmeans_from_text_and_plus_plus(spark):
    data = sf_dir("sf0.01")
    centres = clustering.kmeans_from_text(spark, data).collect()
    assert 0 < len(centres) <= 12
    pp = clustering.kmeans_plus_plus_fit(spark, data, k=4).collect()
    assert len(pp) == 4
    again = clustering.kmeans_plus_plus_fit(spark, data, k=4).collect()
    assert sorted(pp) == sorted(again)


def test_many_centres_with_ties_match_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = draw.integers(0, 6, (500, 4)).astype(float)
    centres = [km.Center(f"c{i}", tuple(map(float, c))) for i, c in enumerate(draw.integers(0, 6, (150, 4)))]
    got = km.label_points(_points(spark, [tuple(map(float, r)) for r in rows]), centres, with_distance=True).collect()
    d2 = ((rows[:, None, :] - np.array([c.coords for c in centres])[None]) ** 2).sum(axis=2)
    want = {i + 1: (f"c{d.argmin()}", d.min()) for i, d in enumerate(d2)}
    assert {r["point_id"]: (r["cluster_id"], r["d2"]) for r in got} == want


def test_cost_by_k_matches_brute_force(spark):
    data = sf_dir("sf0.001")
    points = pd.read_parquet(os.path.join(data, "points.parquet"))
    centres = pd.read_parquet(os.path.join(data, "centers.parquet")).sort_values("seed_order")
    seeds = [(r.cluster_id, (r.w, r.x, r.y, r.z)) for r in centres.itertuples()]
    valid = points[list(COLS)].to_numpy(dtype=float)
    valid = valid[np.isfinite(valid).all(axis=1)]
    got = {r["k"]: r for r in clustering.kmeans_cost_by_k(spark, data).collect()}
    assert set(got) == set(range(1, len(seeds) + 1))
    for k in (1, 5, len(seeds)):
        history = brute_force_fit(points, seeds[:k])[0]
        final = np.array([c for _, c in history[-1]])
        cost = ((valid[:, None, :] - final[None]) ** 2).sum(axis=2).min(axis=1).sum()
        assert (got[k]["clusters"], got[k]["rounds_run"]) == (len(final), len(history) - 1)
        assert got[k]["cost"] == pytest.approx(cost)
