"""Graph algorithms against brute-force NumPy and pure-Python versions."""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from murmuration.operators import graph, similar
from murmuration.operators.skew import salt_plan
from murmuration.schemas import FOLLOWS
from murmuration.sources import tables
from tests.conftest import sf_dir


def _follows(spark, pairs):
    return spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(pairs, 1)], FOLLOWS)


def _edges(data):
    return pd.read_parquet(os.path.join(data, "follows.parquet"))[["follower_id", "followee_id"]]


def test_pagerank_matches_power_iteration(spark):
    data = sf_dir("sf0.01")
    f = _edges(data)
    ids = np.unique(f.to_numpy().ravel())
    index = {v: i for i, v in enumerate(ids)}
    e = f[f.follower_id != f.followee_id].drop_duplicates()
    src = e.follower_id.map(index).to_numpy()
    dst = e.followee_id.map(index).to_numpy()
    n = len(ids)
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        nr = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-16:
            break
        r = nr
    got = {row["id"]: row["rank"] for row in graph.pagerank(tables.follows(spark, data)).collect()}
    assert set(got) == set(ids.tolist())
    assert max(abs(got[v] - r[index[v]]) / r[index[v]] for v in ids) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_small_graph_with_dangling_node(spark):
    f = _follows(spark, [(1, 2), (2, 1), (1, 3), (1, 3), (3, 3)])
    got = {r["id"]: r["rank"] for r in graph.pagerank(f, tolerance=1e-12).collect()}
    # Solved by hand: out(1) = 2, out(2) = 1, node 3 is dangling.
    a = np.array([[-1.0, 0.85, 0.85 / 3], [0.425, -1.0, 0.85 / 3], [0.425, 0.0, 0.85 / 3 - 1.0]])
    b = -np.full(3, 0.05)
    expected = np.linalg.solve(a, b)
    assert np.allclose([got[1], got[2], got[3]], expected, rtol=1e-9)


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    pairs = [(1, 2), (3, 2), (5, 4), (6, 6), (9, 8), (8, 7), (10, 9)]
    got = {r["id"]: r["component"] for r in graph.weak_components(_follows(spark, pairs)).collect()}
    assert got == _union_find_components(pairs)
    reversed_pairs = [(b, a) for a, b in pairs] + pairs
    again = {r["id"]: r["component"] for r in graph.weak_components(_follows(spark, reversed_pairs)).collect()}
    assert again == got
    data = sf_dir("odd")
    f = _edges(data)
    truth = _union_find_components(f.itertuples(index=False, name=None))
    got = {r["id"]: r["component"] for r in graph.weak_components(tables.follows(spark, data)).collect()}
    assert got == truth


def test_components_on_long_chains_and_random_graphs(spark):
    rng = np.random.default_rng(11)
    # A path numbered against the edge direction, then a star whose centre
    # has the largest id: both take many rounds for label spreading.
    chain = [(i + 1, i) for i in range(1, 120)]
    star = [(1000, 1000 - i) for i in range(1, 60)] + [(2000, 1001)]
    cases = [chain, chain[::-1] + [(500, 500)], star]
    for _ in range(3):
        n = int(rng.integers(20, 200))
        m = int(rng.integers(1, 2 * n))
        cases.append([tuple(int(v) for v in rng.integers(1, n, 2)) for _ in range(m)])
    for pairs in cases:
        got = {r["id"]: r["component"] for r in graph.weak_components(_follows(spark, pairs)).collect()}
        assert got == _union_find_components(pairs)


def test_components_fail_rather_than_return_unsettled_labels(spark):
    chain = _follows(spark, [(i + 1, i) for i in range(1, 40)])
    try:
        graph.weak_components(chain, max_iterations=1).collect()
    except RuntimeError:
        pass
    else:
        raise AssertionError("an unsettled run returned labels")


def test_component_sizes(spark):
    pairs = [(1, 2), (3, 2), (5, 4), (6, 6), (9, 8)]
    got = {r["component"]: r["members"] for r in graph.component_sizes(_follows(spark, pairs)).collect()}
    assert got == {1: 3, 4: 2, 6: 1, 8: 2}


def test_hops_match_breadth_first_search(spark):
    pairs = [(7, 1), (1, 2), (2, 3), (3, 7), (7, 7), (4, 7), (2, 5), (1, 5)]
    got = {r["id"]: r["hops"] for r in graph.hops_from(_follows(spark, pairs), 7).collect()}
    adjacency = {}
    for a, b in pairs:
        adjacency.setdefault(a, set()).add(b)
    seen, queue = {7: 0}, deque([7])
    while queue:
        v = queue.popleft()
        for w in adjacency.get(v, ()):
            if w not in seen:
                seen[w] = seen[v] + 1
                queue.append(w)
    assert got == seen


def test_suggestions_rank_by_shared_intermediates(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (2, 1), (1, 4), (2, 6), (3, 6), (2, 6)]
    got = [(r["user_id"], r["rank"], r["candidate_id"], r["paths"])
           for r in graph.follow_suggestions(_follows(spark, pairs)).orderBy("user_id", "rank").collect()]
    assert (1, 1, 6, 2) in got and (1, 2, 5, 1) in got
    assert all(c != u for u, _, c, _ in got)
    assert not any(u == 1 and c in (2, 3, 4) for u, _, c, _ in got)


@pytest.mark.parametrize("query", [graph.follow_suggestions, graph.follow_triangles])
def test_two_step_paths_are_no_rows(spark, query):
    # 300 x 300 paths lead through member 7.
    result = query(_follows(spark, [(i, 7) for i in range(100, 400)] + [(7, i) for i in range(400, 700)] + [(100, 400)]))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join Inner" not in plan
    if query is graph.follow_suggestions:
        got = {(r["user_id"], r["rank"]): (r["candidate_id"], r["paths"]) for r in result.collect()}
        assert len(got) == 1500 and got[100, 1] == (401, 1) and got[101, 5] == (404, 1)
    else:
        assert {r["id"]: r["triangles"] for r in result.filter("triangles > 0").collect()} == {7: 1, 100: 1, 400: 1}


def test_salted_graph_jobs_agree_with_plain(spark):
    data = sf_dir("sf0.01")
    f = tables.follows(spark, data)
    plain = sorted(graph.follow_suggestions(f).collect())
    salted = sorted(graph.follow_suggestions(f, share=0.001).collect())
    assert plain == salted
    hops = sorted(graph.hops_from(f, 7).collect())
    assert hops == sorted(graph.hops_from(f, 7).collect())


def _core_numbers_by_peeling(pairs):
    near = {v: set() for pair in pairs for v in pair}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda u: len(near[u]))
        k = max(k, len(near[v]))
        core[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return core


def test_core_numbers_match_peeling(spark):
    draw = np.random.default_rng(8)
    dense = [(int(a), int(b)) for a, b in draw.integers(0, 40, (300, 2))]
    loose = [(int(a), int(b)) for a, b in draw.integers(30, 200, (200, 2))]
    for pairs in (dense + loose + [(500, 500)] + [(7, i) for i in range(300, 400)], [(1, 1)], [(i, i + 1) for i in range(30)]):
        got = {r["id"]: r["core"] for r in graph.core_numbers(_follows(spark, pairs)).collect()}
        assert got == _core_numbers_by_peeling(pairs)


def test_similar_members_match_all_pairs(spark):
    draw = np.random.default_rng(9)
    sets = {}
    for member in range(1000, 1120):
        base = sets[int(draw.choice(list(sets)))] if sets and draw.random() < 0.6 else set()
        fresh = {int(i) for i in draw.integers(0, 300, draw.integers(0, 25))}
        sets[member] = {i for i in base if draw.random() < 0.85} | (fresh if not base else set(list(fresh)[:3])) | {7}
    sets |= {member: set(range(10)) | {member} for member in range(2000, 2020)}  # equal but for self-follows
    sets |= {3000: set(range(20)), 3001: set(range(10))}                          # exactly half in common
    pairs = [(m, i) for m, ids in sets.items() for i in ids] * 2
    want = []
    for a in sets:
        for b in sets:
            x, y = sets[a] - {a}, sets[b] - {b}
            if a < b and min(len(x), len(y)) >= 10 and len(x & y) / len(x | y) >= 0.5:
                want.append((a, b, len(x & y), round(len(x & y) / len(x | y), 9)))
    got = similar.similar_members(_follows(spark, pairs)).collect()
    assert sorted((*r[:3], round(r[3], 9)) for r in got) == sorted(want) and len(want) > 190
    assert similar.similar_members(_follows(spark, [(1, 2)])).collect() == []


def test_bitmaps_rule_out_unlike_sets_only(spark):
    draw = np.random.default_rng(4)
    sets = {m: set(draw.choice(1200, 80, replace=False).tolist()) for m in range(60)}
    sets |= {m + 100: set(sorted(sets[m])[:54 + m % 20]) | set(range(2000, 2026 - m % 20)) for m in range(60)}
    bits = (spark.createDataFrame([(m, i) for m, ids in sets.items() for i in ids], "set bigint, id bigint")
            .groupBy("set").agg(F.count("id").alias("size"), *similar._bitmap("id")).cache())
    a, b = (bits.select(*[F.col(name).alias(f"{name}_{s}") for name in bits.columns]) for s in "ab")
    met = {tuple(r) for r in a.join(b, F.col("set_a") < F.col("set_b")).filter(similar._may_be_similar(0.5))
           .select("set_a", "set_b").collect()}
    alike = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5}
    assert len(alike) >= 60 and alike <= met
    assert len(met - alike) < 0.02 * len(sets) * (len(sets) - 1) / 2


def test_laid_out_edges_are_not_sorted_again(spark):
    edges = spark.createDataFrame([(i % 50, i) for i in range(500)], "src bigint, dst bigint")
    plan = salt_plan(edges, ["src"]).checkpoint()
    laid_out = graph.partitioned_edges(edges, plan)
    values = spark.range(50).select(F.col("id").alias("src"), F.lit(1).alias("value"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = graph.join_on_src(laid_out, values, plan)
        assert joined.count() == 500
        steps = joined._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
        assert "Sort [" not in steps.split("InMemoryTableScan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        laid_out.unpersist()
