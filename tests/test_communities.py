"""Communities against a sequential Louvain run on the same links."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from murmuration.operators import communities as community_ops
from murmuration.operators.communities import communities
from murmuration.operators.neighbourhoods import Neighbourhoods
from murmuration.schemas import FOLLOWS


def _modularity(links, of):
    inside = sum(of[a] == of[b] for a, b in links)
    ends = Counter(of[v] for link in links for v in link)
    return inside / len(links) - sum((n / (2 * len(links))) ** 2 for n in ends.values())


def _louvain(links, seed):
    draw, total = random.Random(seed), 2 * len(links)
    graph = defaultdict(Counter)
    for a, b in links:
        graph[a][b] += 1
        graph[b][a] += 1
    label = {v: v for v in graph}
    while True:
        degree = {v: sum(near.values()) for v, near in graph.items()}
        of, size, moved = {v: v for v in graph}, Counter(degree), True
        while moved:
            moved = False
            for v in draw.sample(sorted(graph), len(graph)):
                size[of[v]] -= degree[v]
                near = Counter({of[v]: 0})
                for u, w in graph[v].items():
                    if u != v:
                        near[of[u]] += w
                gain = {c: w - degree[v] * size[c] / total for c, w in near.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[of[v]] + 1e-9:
                    of[v], moved = best, True
                size[of[v]] += degree[v]
        if len(set(of.values())) == len(graph):
            return label
        label = {v: of[c] for v, c in label.items()}
        merged = defaultdict(Counter)
        for v, near in graph.items():
            for u, w in near.items():
                merged[of[v]][of[u]] += w
        graph = merged


def _follows(spark, pairs):
    return spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(pairs)], FOLLOWS)


def _connected(links, of):
    near = defaultdict(set)
    for a, b in links:
        if of[a] == of[b]:
            near[a].add(b)
            near[b].add(a)
    for c in set(of.values()):
        seen, ahead = {c}, [c]
        while ahead:
            new = near[ahead.pop()] - seen
            seen |= new
            ahead += new
        if seen != {v for v in of if of[v] == c}:
            return False
    return True


def test_communities_are_as_good_as_sequential_ones(spark):
    draw = random.Random(4)
    pairs = []
    for _ in range(2500):  # 12 circles of 25 ids; three follows in ten leave the circle
        a = draw.randrange(300)
        pairs.append((a, a // 25 * 25 + draw.randrange(25) if draw.random() < 0.7 else draw.randrange(300)))
    pairs += [(i, 7) for i in range(0, 300, 3)]                     # followed from everywhere
    pairs += [(1000 + i, 1001 + i) for i in range(40)]              # a chain
    pairs += [(2000, 2000), (2001, 2002), (2002, 2001)] + pairs[:30]
    links = sorted({(min(p), max(p)) for p in pairs if p[0] != p[1]})
    got = {r["id"]: r["community"] for r in communities(_follows(spark, pairs)).collect()}
    assert got.keys() == {v for p in pairs for v in p}
    assert got[2000] == 2000 and got[2001] == got[2002] == 2001
    assert _connected(links, got)
    usual = sorted(_modularity(links, _louvain(links, seed)) for seed in range(5))[2]
    assert _modularity(links, got) >= usual - 0.01


def test_communities_without_links(spark):
    assert communities(_follows(spark, [])).collect() == []
    assert [tuple(r) for r in communities(_follows(spark, [(3, 3)])).collect()] == [(3, 3)]


def test_long_chains_stay_together_and_torn_communities_are_split(spark):
    chain = [(i, i + 1, 1) for i in range(150)]
    torn = [(200, 201, 1), (202, 203, 1), (201, 300, 1), (300, 202, 1)]  # held together by another community only
    arcs = [arc for a, b, w in chain + torn for arc in ((a, b, w), (b, a, w))]
    around = Neighbourhoods(spark.createDataFrame(arcs, "src bigint, dst bigint, w bigint").localCheckpoint())
    try:
        member = spark.createDataFrame([(i, 5 if i <= 150 else i // 100) for i in {a for a, *_ in arcs}], "id bigint, community bigint")
        got = {r["id"]: r["community"] for r in community_ops._connected(around, member).collect()}
    finally:
        around.release()
    assert got == {i: 0 for i in range(151)} | {200: 200, 201: 200, 202: 202, 203: 202, 300: 300}
