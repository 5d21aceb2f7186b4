"""How often the follow queries read the follows table."""

from __future__ import annotations

import pytest

from murmuration.operators import follows as ops
from murmuration.schemas import FOLLOWS, PROFILES
from murmuration.session import scratch_path


@pytest.fixture(scope="module")
def network(spark):
    """A member followed by half of all others, which follows some back."""
    pairs = [(i, 7) for i in range(10, 1000)] + [(7, i) for i in range(10, 300)] + [(i, i + 1) for i in range(10, 900)]
    folder = scratch_path(spark, "network")
    rows = [(i, a, b, None, None) for i, (a, b) in enumerate(pairs)]
    spark.createDataFrame(rows, FOLLOWS).write.parquet(f"{folder}/follows.parquet")
    members = [(i, f"m{i}", None, i % 3, None) for i in range(7, 1000)]
    spark.createDataFrame(members, PROFILES).write.parquet(f"{folder}/profiles.parquet")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("follows", "profiles")], pairs


@pytest.mark.parametrize("query", [ops.one_way_follows_same_region, ops.region_follow_reciprocity])
def test_follows_are_read_once_beside_the_search_for_heavy_members(spark, network, query):
    (follows, profiles), pairs = network
    result = query(follows, profiles)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [rel_id") == 1
    same = [(a, b) for a, b in pairs if a % 3 == b % 3 and a in range(7, 1000) and b in range(7, 1000)]
    one_way = [(a, b) for a, b in same if (b, a) not in set(pairs)]
    if query is ops.one_way_follows_same_region:
        assert sorted((r["follower_id"], r["followee_id"]) for r in result.collect()) == sorted(one_way)
    else:
        assert sum(r["one_way_edges"] for r in result.collect()) == len(one_way)
