"""Hand-made cases for the edge semantics of the social-network queries, and
invariants and plan shapes on the regular tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmuration.operators import activity, follows, profiles
from murmuration.schemas import ACTIVITY, FOLLOWS, PROFILES
from murmuration.sources import tables
from tests.conftest import sf_dir


def _profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILES)


def _follows(spark, pairs):
    return spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(pairs, 1)], FOLLOWS)


def _activity(spark, rows):
    return spark.createDataFrame([(i, w, p, "view", t) for i, (w, p, t) in enumerate(rows, 1)], ACTIVITY)


def test_hobby_match_case_and_padding(spark):
    p = _profiles(spark, [(1, "a", "j", 1, "Swimming"), (2, "b", None, 1, "swimming"),
                          (3, "c", " x ", 1, "\tSwimming "), (4, "d", "j", 1, None)])
    assert profiles.hobby_users(p).count() == 3
    assert profiles.hobby_users_exact(p).count() == 1
    assert profiles.hobby_frequency(p).count() == 4
    trimmed = {r["job_title"] for r in profiles.hobby_users(p).collect()}
    assert trimmed == {"j", None, "x"}
    assert {r["hobby"]: r["frequency"] for r in profiles.hobby_frequency_normalized(p).collect()} == {
        "swimming": 3, None: 1}


def test_fewer_than_k_accessed_pages(spark):
    p = _profiles(spark, [(1, "one", "t1", 1, "h"), (2, "two", "t2", 1, "h"), (3, "three", None, 1, "h")])
    a = _activity(spark, [(1, 1, 5), (2, 1, 6), (3, 9, 7)])
    top = [(r["page_id"], r["nickname"]) for r in activity.top_pages(a, p).collect()]
    assert top == [(1, "one"), (9, "N/A"), (2, "two"), (3, "three")]
    counted = [(r["rank"], r["page_id"], r["accesses"]) for r in activity.top_pages_with_counts(a, p).collect()]
    assert counted == [(1, 1, 2), (2, 9, 1)]
    assert [r["page_id"] for r in activity.top_pages_known(a, p).collect()] == [1]


def test_degree_direction(spark):
    p = _profiles(spark, [(1, "a", None, 1, None), (2, "b", None, 1, None), (3, "c", None, 1, None)])
    f = _follows(spark, [(1, 2), (3, 2), (1, 9)])
    fc = {r["id"]: (r["nickname"], r["followers"]) for r in follows.follower_counts(f, p).collect()}
    assert fc == {1: ("a", 0), 2: ("b", 2), 3: ("c", 0), 9: ("N/A", 1)}
    pf = {r["id"]: r["followers"] for r in follows.profile_follower_counts(f, p).collect()}
    assert pf == {1: 0, 2: 2, 3: 0}
    out = {r["id"]: r["following"] for r in follows.following_counts(f, p).collect()}
    assert out == {1: 2, 2: 0, 3: 1}


def test_denominator_of_the_mean(spark):
    p = _profiles(spark, [(i, str(i), None, 1, None) for i in range(1, 5)])
    f = _follows(spark, [(2, 1), (3, 1), (4, 1), (1, 2), (3, 2)])
    assert {r["id"] for r in follows.popular_ids(f).collect()} == {1}
    assert {r["id"] for r in follows.popular_profiles(f, p).collect()} == {1, 2}


def test_equal_to_the_mean_is_not_popular(spark):
    p = _profiles(spark, [(1, "a", None, 1, None), (2, "b", None, 1, None)])
    f = _follows(spark, [(1, 2), (2, 1)])
    assert follows.popular_ids(f).count() == 0
    assert follows.popular_profiles(f, p).count() == 0


def test_inactivity_boundary(spark):
    p = _profiles(spark, [(1, "a", None, 1, None), (2, "b", None, 1, None), (3, "c", None, 1, None)])
    a = _activity(spark, [(1, 1, 997_839), (2, 2, 997_840), (4, 4, -5)])
    fixed = {r["id"]: r["nickname"] for r in activity.inactive_users_fixed(a, p).collect()}
    assert fixed == {1: "a", 3: "c", 4: "N/A"}
    relative = {r["id"] for r in activity.inactive_users_relative(a, p).collect()}
    assert relative == {3}
    assert {r["id"] for r in activity.inactive_users_relative(a, p, window=0).collect()} == {1, 3}


def test_reciprocity(spark):
    p = _profiles(spark, [(1, "a", None, 5, None), (2, "b", None, 5, None), (3, "c", None, 5, None),
                          (4, "d", None, None, None)])
    f = _follows(spark, [(1, 2), (1, 2), (1, 3), (1, 3), (3, 1), (2, 2), (1, 4)])
    rows = sorted((r["follower_id"], r["followee_id"])
                  for r in follows.one_way_follows_same_region(f, p).collect())
    assert rows == [(1, 2), (1, 2)]
    region = follows.region_follow_reciprocity(f, p).collect()
    assert [(r["region_code"], r["same_region_edges"], r["one_way_edges"], r["reciprocated_edges"])
            for r in region] == [(5, 6, 2, 4)]
    mutual = follows.mutual_follow_pairs(f).collect()
    assert [(r["member_a"], r["member_b"], r["a_to_b"], r["b_to_a"]) for r in mutual] == [(1, 3, 2, 1)]


def test_directed_pairs_match_brute_force(spark):
    pairs = [(1, 2), (1, 2), (2, 1), (3, 4), (5, 5), (5, 5), (6, None), (None, 6),
             (7, 8), (8, 9), (9, 8), (9, 8), (9, 8)]
    got = {(r["a"], r["b"]): (r["n"], r["reciprocated"])
           for r in follows.directed_pairs(_follows(spark, pairs)).collect()}
    rows = [(a, b) for a, b in pairs if a is not None and b is not None]
    expected = {(a, b): (rows.count((a, b)), (b, a) in rows) for a, b in set(rows)}
    assert got == expected


def test_hobby_reciprocity_counts_rows_to_unknown_followees(spark):
    f = _follows(spark, [(1, 2), (2, 1), (1, None), (None, 2), (3, 3), (3, 1), (1, 2)])
    p = _profiles(spark, [(1, "a", "j", 1, " Swim "), (2, "b", "j", 1, "swim"),
                          (3, "c", "j", 2, "Golf"), (4, "d", "j", 2, None)])
    got = {r["hobby"]: (r["follow_rows"], r["followed_back"])
           for r in follows.hobby_reciprocity(f, p).collect()}
    # Member 1 makes three rows (two to 2, one to nobody), member 2 one; the
    # self-follow of 3 is its own reverse.
    assert got == {"swim": (4, 3), "golf": (2, 1)}


def test_invariants_on_tables(spark):
    data = sf_dir("sf0.01")
    p, f, a = (tables.read_table(spark, data, n) for n in ("profiles", "follows", "activity"))
    assert profiles.hobby_frequency(p).agg(F.sum("frequency")).first()[0] == p.count()
    assert follows.follower_counts(f, p).agg(F.sum("followers")).first()[0] == f.count()
    swimming = profiles.hobby_frequency(p).filter(F.col("hobby") == "Swimming").first()
    assert profiles.hobby_users_exact(p).count() == (swimming["frequency"] if swimming else 0)
    assert activity.user_activity_stats(a).agg(F.sum("total_actions")).first()[0] == a.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_builtin_operators(spark):
    data = sf_dir("sf0.01")
    p, a = tables.read_table(spark, data, "profiles"), tables.read_table(spark, data, "activity")
    exact = _plan(profiles.hobby_users_exact(p))
    assert "Exchange" not in exact and "PushedFilters: [IsNotNull(hobby), EqualTo(hobby,Swimming)]" in exact
    assert "Exchange" not in _plan(profiles.hobby_users(p))
    top = _plan(activity.top_pages_with_counts(a, p))
    assert "TakeOrderedAndProject" in top
    for df in (activity.top_pages(a, p), activity.user_activity_stats(a), profiles.hobby_users(p)):
        text = _plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text
