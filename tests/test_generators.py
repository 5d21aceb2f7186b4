"""Generators: shapes, exact row counts and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmuration.operators import generators as gen
from murmuration.operators.indexing import dense_index
from murmuration.sources import tables
from tests.conftest import sf_dir


def test_dense_index_is_a_rank(spark):
    ids = spark.createDataFrame([(v,) for v in [50, 7, 7, 3, 1000, 12]], "id bigint").repartition(3)
    got = sorted((r["id"], r["idx"]) for r in dense_index(ids, "id").collect())
    assert got == [(3, 0), (7, 1), (12, 2), (50, 3), (1000, 4)]


def test_profiles_and_points(spark):
    data = sf_dir("sf0.01")
    ids = tables.profiles(spark, data).select("id")
    p = gen.generate_profiles(ids, seed=7)
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.min(F.length("nickname")).alias("lo"),
                  F.max(F.length("nickname")).alias("hi"), F.min("region_code").alias("rmin"),
                  F.max("region_code").alias("rmax")).first()
    assert stats["n"] == ids.distinct().count() and 10 <= stats["lo"] and stats["hi"] <= 20
    assert 1 <= stats["rmin"] and stats["rmax"] <= 50
    assert p.filter(F.col("nickname").rlike("[^a-z]")).count() == 0
    assert sorted(gen.generate_profiles(ids.repartition(5), seed=7).collect()) == sorted(p.collect())
    pts = gen.generate_points(tables.points(spark, data).select("point_id"), seed=3)
    for c, (lo, hi) in gen.POINT_RANGES.items():
        assert pts.filter(~F.col(c).between(lo, hi) | (F.col(c) != F.floor(c))).count() == 0


def test_follows_are_repeatable_and_never_self(spark):
    ids = tables.profiles(spark, sf_dir("sf0.01")).select("id")
    one = gen.generate_follows(ids, n=5000, seed=1, partitions=2)
    two = gen.generate_follows(ids.repartition(7), n=5000, seed=1, partitions=9)
    assert sorted(one.collect()) == sorted(two.collect())
    assert one.filter(F.col("follower_id") == F.col("followee_id")).count() == 0
    known = {r["id"] for r in ids.collect()}
    assert {r["follower_id"] for r in one.collect()} <= known
    assert one.agg(F.min("rel_id"), F.max("rel_id"), F.countDistinct("rel_id")).first() == (1, 5000, 5000)


def test_activity_has_exactly_n_dense_ids(spark):
    ids = tables.profiles(spark, sf_dir("sf0.01")).select("id")
    a = gen.generate_activity(ids, n=20_000, seed=5, block=1000, partitions=3)
    stats = a.agg(F.count(F.lit(1)), F.countDistinct("action_id"), F.min("action_id"), F.max("action_id"),
                  F.min(F.length("action_type")), F.max(F.length("action_type"))).first()
    assert tuple(stats) == (20_000, 20_000, 1, 20_000, 20, 50)
    b = gen.generate_activity(ids.repartition(4), n=20_000, seed=5, block=1000, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = {r["action_id"]: r for r in a.collect()}
    follow_ups = [r for r in rows.values() if not r["action_type"].startswith(gen.VIEW_TEXT)]
    assert 0.2 < len(follow_ups) / len(rows) < 0.3
    for r in follow_ups:
        view = rows[r["action_id"] - 1]
        assert view["action_type"].startswith(gen.VIEW_TEXT)
        assert (view["by_who"], view["what_page"]) == (r["by_who"], r["what_page"])
        assert 0 <= r["action_time"] - view["action_time"] <= 5
