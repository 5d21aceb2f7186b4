"""Recommendations and follower counts over time on small made-up logs."""

from __future__ import annotations

import random
from collections import Counter

from murmuration.operators import followers_over_time, paths, purge, recommend
from murmuration.schemas import ACTIVITY, FOLLOWS
from murmuration.session import scratch_path
from murmuration.sources import tables
from tests.conftest import sf_dir


def _activity(spark, rows):
    return spark.createDataFrame([(i, who, page, "view", time) for i, (who, page, time) in enumerate(rows)], ACTIVITY)


def test_visits_are_not_collected_for_recommendations(spark):
    activity = spark.createDataFrame([(i, i % 40, i % 7, "view", i) for i in range(200)], ACTIVITY)
    plan = recommend.page_recommendations(activity)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 3  # one for each step of a walk


def test_recommended_pages_are_those_of_members_with_the_same_interests(spark):
    # Two circles with pages of their own; each member has left out some of them.
    visits = [(who, 100 * (who % 2) + page, 0) for who in range(40) for page in range(12) if (who + page) % 4]
    activity = _activity(spark, visits * 2 + [(99, 999, 0)])
    got = recommend.page_recommendations(activity, k=3).collect()
    seen = {(who, page) for who, page, _ in visits}
    assert {r["user_id"] for r in got} == set(range(40))
    assert all((r["user_id"], r["page_id"]) not in seen and r["page_id"] // 100 == r["user_id"] % 2 for r in got)
    assert sorted(got) == sorted(recommend.page_recommendations(activity.repartition(7), k=3).collect())
    assert recommend.page_recommendations(activity.limit(0)).collect() == []


def test_walks_estimate_the_exact_probability(spark):
    visits = {1: [10, 11], 2: [10, 12], 3: [11, 12, 13]}
    activity = _activity(spark, [(who, page, 0) for who, pages in visits.items() for page in pages])
    visitors = {page: [w for w in visits if page in visits[w]] for page in (10, 11, 12, 13)}
    exact = sum(1 / 2 / len(visitors[p]) / len(visits[v]) for p in visits[1] for v in visitors[p] if 12 in visits[v])
    got = {(r["user_id"], r["page_id"]): r["score"] for r in recommend.page_recommendations(activity, walks=20_000).collect()}
    assert abs(got[1, 12] - exact) < 0.02


def test_followers_of_a_page_that_fills_several_partitions(spark):
    relations = [(i, i, 7, i % 50 or None, None) for i in range(2000)] + [(9000, 1, 8, 5, None)]
    follows = spark.createDataFrame(relations * 2, FOLLOWS)
    times = [(3, page, time) for page in (7, 8, 9) for time in (None, 0, 1, 4, 5, 25, 49, 80)]
    got = followers_over_time.followers_at_action(_activity(spark, times).unionAll(_activity(spark, times)), follows).collect()
    count = lambda page, time: sum(r[2] == page and r[3] is not None and r[3] <= time for r in relations)
    assert sorted(r["action_id"] for r in got) == list(range(len(times)))
    for r in got:
        page, time = times[r["action_id"]][1:]
        assert (r["page_id"], r["action_time"]) == (page, time)
        assert r["followers"] == (None if time is None else count(page, time))


def test_second_purge_removes_nothing(spark):
    data, out = sf_dir("odd"), scratch_path(spark, "purge-test")
    profiles = tables.profiles(spark, data)
    follows, activity = tables.follows(spark, data), tables.activity(spark, data)
    removed = purge.purge(follows, activity, profiles, out).collect()
    purged = [spark.read.parquet(f"{out}/{name}.parquet") for name in ("follows", "activity")]
    known = {r["id"] for r in profiles.select("id").collect()}
    stays = lambda df, a, b: sorted(tuple(map(str, r)) for r in df.collect() if r[a] in known and r[b] in known)
    assert stays(follows, "follower_id", "followee_id") == sorted(tuple(map(str, r)) for r in purged[0].collect())
    assert stays(activity, "by_who", "what_page") == sorted(tuple(map(str, r)) for r in purged[1].collect())
    assert removed and purge.purge(*purged, profiles, scratch_path(spark, "purge-test")).collect() == []


def _paths_by_sessions(actions, gap=1800, least=3):
    """Common paths from every stretch of every session; ``actions``: id to member, page and time."""
    sessions, last = [], None
    for member, time, _, page in sorted((who, time, i, page) for i, (who, page, time) in actions.items() if time is not None):
        if last is None or last[0] != member or time - last[1] > gap:
            sessions.append([])
        if not sessions[-1] or sessions[-1][-1] != page:
            sessions[-1].append(page)
        last = member, time
    held = Counter()
    for pages in sessions:
        held.update({tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 2, min(len(pages), i + 12) + 1)})
    return {path: n for path, n in held.items() if n >= least}


def test_common_paths_match_all_stretches_of_all_sessions(spark):
    draw = random.Random(6)
    tour = [1, 2, 3, 1, 2, 4, 5, 6]
    rows = []
    for who in range(60):
        pages = tour[draw.randrange(4):][:draw.randrange(9)] + [draw.randrange(1, 9) for _ in range(draw.randrange(6))]
        rows += [(who % 25, page, 5000 * who + 900 * i) for i, page in enumerate(pages)]
    activity = _activity(spark, rows + [(1, 2, None)])
    want = _paths_by_sessions(dict(enumerate(rows)))
    got = paths.common_page_paths(activity.unionAll(activity).repartition(5)).collect()
    assert {tuple(r["path"]): r["sessions"] for r in got} == want and max(map(len, want)) > 4
    assert all(r["length"] == len(r["path"]) for r in got)
    assert paths.common_page_paths(activity.limit(0)).collect() == []


def test_common_paths_of_the_log(spark):
    activity = tables.activity(spark, sf_dir("odd"))
    actions = {r["action_id"]: (r["by_who"], r["what_page"], r["action_time"]) for r in activity.collect()}
    got = {tuple(r["path"]): r["sessions"] for r in paths.common_page_paths(activity).collect()}
    assert got == _paths_by_sessions(actions)
