"""Estimated reach against exact sets."""

from __future__ import annotations

import numpy as np

from murmuration.operators.reach import reach_sizes
from murmuration.schemas import FOLLOWS
from tests.conftest import stored_files


def _exact(pairs):
    followers = {v: set() for pair in pairs for v in pair}
    for follower, followee in pairs:
        followers[followee].add(follower)
    reached = {v: {v} for v in followers}
    sizes = {}
    for step in (1, 2, 3):
        reached = {v: near.union(*(reached[f] for f in followers[v])) for v, near in reached.items()}
        sizes |= {(v, step): len(near) - 1 for v, near in reached.items()}
    return sizes


def test_reach_is_close_to_exact_sets(spark):
    draw = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 3000, (12_000, 2))]
    pairs += [(i, 7) for i in range(0, 3000, 4)] + [(7, i) for i in range(0, 3000, 5)]  # follows and is followed widely
    pairs += [(5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)] + pairs[:50]
    follows = spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(pairs)], FOLLOWS)
    got = {(r["id"], r["steps"]): r["reach"] for r in reach_sizes(follows).collect()}
    want = _exact(pairs)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 10 for k, n in want.items() if n <= 100)
    assert all(got[k] == 0 for k, n in want.items() if n == 0)
    assert got[5000, 3] == 0 and got[5001, 3] == got[5002, 1] == 1
    for step in (1, 2, 3):
        errors = np.array([got[k] / n - 1 for k, n in want.items() if n > 100 and k[1] == step])
        assert len(errors) and np.sqrt(np.mean(errors ** 2)) <= 0.05
        assert np.mean(np.abs(errors) <= 0.1) >= 0.95


def test_reach_of_no_rows(spark):
    assert reach_sizes(spark.createDataFrame([], FOLLOWS)).collect() == []


def test_reach_of_fewer_ids_than_blocks(spark):
    follows = spark.createDataFrame([(1, 1, 2, None, None), (2, 2, 3, None, None)], FOLLOWS)
    got = {(r["id"], r["steps"]): r["reach"] for r in reach_sizes(follows).collect()}
    assert got == _exact([(1, 2), (2, 3)])


def test_no_sketch_is_sent_for_each_edge(spark):
    draw = np.random.default_rng(5)
    rows = [(i, int(a), int(b), None, None) for i, (a, b) in enumerate(draw.integers(0, 1000, (30_000, 2)))]
    before, parts = stored_files(spark), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert reach_sizes(spark.createDataFrame(rows, FOLLOWS)).count() == 3000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert sum(size for path, size in stored_files(spark).items() if path not in before) < 40_000_000
