"""Graph algorithms over the follow relation, as iterative DataFrame jobs.

PageRank and breadth-first hops iterate one join of the edge table with the
current per-node values and one aggregation by node. Their edge table is
salted (heavy source ids spread over buckets), hash-partitioned on
``(src, salt)`` and persisted once per job, so an iteration shuffles only
the per-node values, never the edges. Components instead contract the edge
set itself, which shrinks from round to round. Every round's result is cut
from its lineage with ``checkpoint()``, which writes it to the session's
checkpoint folder: plans stay one round deep, and a lost executor costs at
most one round.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from murmuration.operators.neighbourhoods import Block, Neighbourhoods
from murmuration.operators.ranking import top_k_per_group
from murmuration.operators.skew import (SALT, join_by_unique_key, salt_large_side, salt_plan,
                                        salt_small_side)
from murmuration.operators.two_steps import Paths, over_two_steps
from murmuration.session import ensure_checkpoint_dir, scratch_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    The rows are cached while the checkpoint is written, so they are
    computed once rather than once for the count and again for the write.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


class RoundState:
    """The per-round results of an iterative job.

    ``keep`` ends a round: every ``interval``-th kept result is written to
    the checkpoint folder, which cuts its lineage, and every cache taken
    since the previous write is dropped; other kept results are cached
    (memory, spilling to disk). ``cache`` holds a round's intermediate
    result until the next write. With the default interval of 1 the
    shared file system sees one write per round and plans stay one round
    deep; a lost executor recomputes at most ``interval`` rounds.
    """

    def __init__(self, interval: int = 1):
        self.interval = max(1, int(interval))
        self.kept = 0
        self.cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.cached.append(cached)
        return cached

    def keep(self, df: DataFrame) -> DataFrame:
        self.kept += 1
        if self.kept % self.interval == 0:
            written = cut_lineage(df)
            self.release()
            return written
        return self.cache(df)

    def finish(self, df: DataFrame) -> DataFrame:
        """The job's result, depending on no cached round: ``df`` itself when
        it only projects the last written round, else ``df`` written to the
        checkpoint folder. Every cache is dropped."""
        if self.cached:
            df = cut_lineage(df)
        self.release()
        return df

    def release(self) -> None:
        for cached in self.cached:
            cached.unpersist()
        self.cached = []


def partitioned_edges(edges: DataFrame, plan: DataFrame) -> DataFrame:
    """Edges salted on ``src``, laid out and sorted by ``(src, salt)``, persisted.
    Each round's join finds them in order and doesn't sort them again."""
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (salt_large_side(edges, ["src"], plan).repartition(parts, "src", SALT)
            .sortWithinPartitions("src", SALT).persist(StorageLevel.MEMORY_AND_DISK))


def join_on_src(edges: DataFrame, per_node: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Join laid-out edges with per-node values keyed by ``src``; only the
    per-node side moves."""
    return edges.join(salt_small_side(per_node, ["src"], plan), ["src", SALT], how).drop(SALT)


def distinct_edges(follows: DataFrame) -> DataFrame:
    """Distinct ordered pairs ``src -> dst`` without self-follows."""
    return (follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def graph_nodes(follows: DataFrame) -> DataFrame:
    """Every id occurring on either side of a follow row."""
    return (follows.select(F.col("follower_id").alias("id"))
            .union(follows.select(F.col("followee_id").alias("id"))).distinct())


def pagerank(follows: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
             max_iterations: int = 200, **skew) -> DataFrame:
    """PageRank of every id: the unique solution, summing to 1, of
    r(v) = (1 - d)/N + d * (sum over u->v of r(u)/out(u) + dangling mass / N),
    where nodes without out-edges spread their rank over all nodes.

    Power iteration stops when no rank changes by more than ``tolerance``
    relative to itself; with d = 0.85 the remaining error is then below
    about 6 * tolerance. Each round is one pass that computes the new ranks
    and each node's change together and writes them to the checkpoint
    folder; the largest change and the next dangling mass are observed
    metrics of that same pass (``Dataset.observe``), so no second job reads
    the ranks back.
    """
    ensure_checkpoint_dir(follows.sparkSession)
    edges = cut_lineage(distinct_edges(follows))
    out_deg = cut_lineage(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")))
    nodes = cut_lineage(graph_nodes(follows).join(out_deg.withColumnRenamed("src", "id"), "id", "left")
                        .select("id", F.col("out").isNull().alias("dangling")))
    n = nodes.count()
    weighted = (join_by_unique_key(edges, out_deg, "src", "out")
                .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")))
    plan = salt_plan(edges, ["src"], **skew).checkpoint()
    weighted = partitioned_edges(weighted, plan)
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"), "dangling")
    dangling_mass = ranks.filter("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    try:
        for _ in range(max_iterations):
            src_ranks = ranks.select(F.col("id").alias("src"), F.col("rank").alias("r"))
            contrib = (join_on_src(weighted, src_ranks, plan)
                       .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("w")).alias("c")))
            base = (1.0 - damping) / n + damping * dangling_mass / n
            new_rank = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
            new = (ranks.join(contrib, "id", "left")
                   .select("id", new_rank.alias("rank"), "dangling",
                           (F.abs(new_rank - F.col("rank")) / new_rank).alias("change")))
            stats = Observation("pagerank_round")
            new = cut_lineage(new.observe(
                stats, F.max("change").alias("change"),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")))
            change, dangling_mass = stats.get["change"], stats.get["dm"]
            ranks = new.select("id", "rank", "dangling")
            if change is None or change <= tolerance:
                break
        else:
            raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    finally:
        weighted.unpersist()
    return ranks.select("id", "rank")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Per node with a smaller neighbour: ``node``, ``low`` (the smallest
    one) and ``lower`` (how many it has)."""
    return edges.groupBy(F.col("hi").alias("node")).agg(
        F.min("lo").alias("low"), F.count(F.lit(1)).alias("lower"))


def connected_components(links: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Components of the undirected graph with the edges ``a, b``: for every
    id that is linked to another one, ``id`` and ``component``, the smallest
    id it is connected to.

    The edges, each kept once as ``(hi, lo)`` with ``hi > lo``, are
    contracted by alternating large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014):

    * large-star moves every edge's lower end to the smallest neighbour of
      that end: ``(hi, lo) -> (hi, low(lo))``;
    * small-star hangs every node and its smaller neighbours off the
      smallest of them: ``(hi, lo) -> (lo, low(hi))`` and ``(hi, low(hi))``.

    Neither step adds edges, both keep components intact, and the graph is
    a set of stars around each component's smallest id after O(log^2 n)
    rounds, however long the shortest paths are. As it contracts, most edges
    come to share a lower end. The per-node rows of such ends are broadcast
    (``join_by_unique_key``), so their edges are never sent to one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    rounds = RoundState()
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .filter(F.col("hi") != F.col("lo")).distinct())
    try:
        for _ in range(max_iterations):
            low = _lowest_neighbours(edges).select(F.col("node").alias("lo"), "low")
            ends = rounds.cache(edges.groupBy("lo").agg(F.count(F.lit(1)).alias("higher"))
                                .join(low, "lo", "left"))
            large = rounds.cache(
                join_by_unique_key(edges, ends, "lo", "higher")
                .groupBy("hi", F.coalesce("low", "lo").alias("lo"))
                .agg(F.max(F.col("low").isNotNull()).alias("_moved")))
            moved = not large.filter("_moved").isEmpty()
            large = large.select("hi", "lo")
            lows = rounds.cache(_lowest_neighbours(large).withColumnRenamed("node", "hi"))
            if not moved and lows.filter(F.col("lower") > 1).isEmpty():
                edges = large
                break
            hung = (join_by_unique_key(large, lows, "hi", "lower")
                    .filter(F.col("lo") != F.col("low"))
                    .select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
            edges = rounds.keep(hung.union(lows.select("hi", F.col("low").alias("lo"))).distinct())
        else:
            raise RuntimeError(f"components did not settle within {max_iterations} rounds")
        edges = rounds.finish(edges)
    finally:
        rounds.release()
    return (edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            .union(edges.select("lo", "lo").distinct()))


def weak_components(follows: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Weakly connected components: ``id, component`` = smallest id linked to
    ``id`` by follow rows, ignoring direction."""
    linked = connected_components(follows.select(F.col("follower_id").alias("a"),
                                                 F.col("followee_id").alias("b")), max_iterations)
    return (graph_nodes(follows).join(linked, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(follows: DataFrame) -> DataFrame:
    """Members per weakly connected component: ``component``, ``members``."""
    return (weak_components(follows).groupBy("component")
            .agg(F.count(F.lit(1)).alias("members")))


def hops_from(follows: DataFrame, source: int, max_hops: int | None = None, **skew) -> DataFrame:
    """Fewest follow steps from ``source`` to every id it reaches (0 for the
    source itself), by breadth-first expansion of a frontier. Each round writes
    the ids that it is the first to reach, in a folder of its own."""
    spark = follows.sparkSession
    ensure_checkpoint_dir(spark)
    edges = distinct_edges(follows)
    plan = salt_plan(edges, ["src"], **skew).checkpoint()
    edges = partitioned_edges(edges, plan)
    folder = scratch_path(spark, "hops")

    def written(reached: DataFrame, hops: int) -> DataFrame:
        reached.write.parquet(f"{folder}/hops={hops}")
        return spark.read.schema("id bigint").parquet(f"{folder}/hops={hops}")

    def visited() -> DataFrame:
        return spark.read.schema("id bigint, hops int").parquet(folder)

    frontier = written(spark.createDataFrame([(int(source),)], "id bigint"), 0)
    hops = 0
    try:
        while (max_hops is None or hops < max_hops) and not frontier.isEmpty():
            hops += 1
            reached = (join_on_src(edges, frontier.withColumnRenamed("id", "src"), plan, "left_semi")
                       .select(F.col("dst").alias("id")).distinct())
            frontier = written(reached.join(visited(), "id", "left_anti"), hops)
    finally:
        edges.unpersist()
    return visited()


def distinct_links(follows: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ids that at least one row joins, in either direction."""
    return (follows.filter("follower_id <> followee_id")
            .select(F.least("follower_id", "followee_id").alias("a"),
                    F.greatest("follower_id", "followee_id").alias("b")).distinct())


def ranked_links(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each link from its end with fewer links (``low``, an id) to the other
    (``high``, a struct of its number of links and id), and the number of ``links`` by
    ``id``. Both are written once, and a member with many links is looked up
    without sending them to one task."""
    ensure_checkpoint_dir(follows.sparkSession)
    links = cut_lineage(distinct_links(follows))
    degree = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("id"))
                         .groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    ranked = links
    for end in "ab":
        rank = degree.select(F.col("id").alias(end), "links", F.struct("links", "id").alias(f"{end}_rank"))
        ranked = join_by_unique_key(ranked, rank, end, "links").drop("links")
    return cut_lineage(ranked.select(F.least("a_rank", "b_rank")["id"].alias("low"),
                                     F.greatest("a_rank", "b_rank").alias("high"))), degree


def _triangles(paths: Paths) -> pa.Table:
    """Per id the triangles of the paths whose start and end are linked."""
    linked = np.zeros(len(paths.starts) << paths.bits, bool)
    linked[paths.linked] = True
    closed = linked[paths.pairs]
    pair = paths.pairs[closed]
    ids, counts = [], []
    for names, at in ((paths.starts, pair >> paths.bits), (paths.ends, pair & ((1 << paths.bits) - 1)),
                      (paths.middles, np.repeat(np.arange(len(paths.lengths)), paths.lengths)[closed])):
        count = np.bincount(at, minlength=len(names))
        ids.append(names[count > 0])
        counts.append(count[count > 0])
    ids, at = np.unique(np.concatenate(ids), return_inverse=True)
    return pa.table({"id": ids, "triangles": np.bincount(at, np.concatenate(counts), len(ids)).astype(np.int64)})


def follow_triangles(follows: DataFrame) -> DataFrame:
    """Per id: ids it is linked to in either direction, triangles among them,
    and the share of its pairs of contacts that are linked (``clustering``).

    Each link points from the end with fewer links to the other, so even the
    most followed member starts few of them: at most the square root of twice
    the number of links. Triangles are found from their lowest end, as paths of two
    steps whose ends are linked (``two_steps``).
    """
    ids = graph_nodes(follows)
    arcs, degree = ranked_links(follows)
    triangles = (over_two_steps(arcs.select(F.col("low").alias("src"), F.col("high.id").alias("dst")), _triangles,
                                "id bigint, triangles bigint")
                 .groupBy("id").agg(F.sum("triangles").alias("triangles")))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return (ids.join(degree, "id", "left").join(triangles, "id", "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("links"),
                    F.coalesce("triangles", F.lit(0)).alias("triangles"))
            .withColumn("clustering", F.when(F.col("links") < 2, 0.0).otherwise(F.col("triangles") / pairs)))


def _supported(block: Block) -> pa.Table:
    """Each id's greatest h for which h neighbours have at least h, no more than it had.
    Neighbours in the same block see it at once, until nothing changes there."""
    core = block.values["core"].copy()
    before, starts = core[block.own], block.starts
    while True:
        own = core[block.own]
        enough = np.add.reduceat(core[block.near] >= np.repeat(own, block.lengths), starts, dtype=np.int64) >= own
        if enough.all():
            return pa.table({"id": block.ids, "core": own, "changed": own < before})
        lengths = block.lengths[~enough]
        near = core[block.near[np.repeat(~enough, block.lengths)]].astype(np.int64)
        # Sorted as one number: the id, then its neighbours' greatest values first.
        most = int(near.max())
        bits = most.bit_length()
        near = most - (np.sort((np.repeat(np.arange(len(lengths)), lengths) << bits) + most - near) & ((1 << bits) - 1))
        begin = np.cumsum(lengths) - lengths
        place = np.arange(1, len(near) + 1) - np.repeat(begin, lengths)
        core[block.own[~enough]] = np.add.reduceat(near >= place, begin, dtype=np.int64)


def core_numbers(follows: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """The greatest k for which each id belongs to a group whose members are all
    linked to k others in it: ``id`` and ``core``, 0 for an id without links.

    Every id starts with its number of links. In each round it takes the
    greatest h for which h of its neighbours have at least h, until nothing changes
    (Lü et al., "The H-index of a network node and its relation to degree and
    coreness", 2016). A round moves one number for each id and block of
    neighbours (``neighbourhoods``).
    """
    ensure_checkpoint_dir(follows.sparkSession)
    links = cut_lineage(distinct_links(follows))
    arcs = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a"))
    cores = cut_lineage(arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core")))
    around = Neighbourhoods(arcs.withColumn("w", F.lit(1).cast("bigint")))
    try:
        for _ in range(max_rounds):
            stats = Observation("core_round")
            cores = cut_lineage(around.look_around(cores, _supported, "id bigint, core int, changed boolean")
                                .observe(stats, F.count_if("changed").alias("changed")).drop("changed"))
            if not stats.get["changed"]:
                break
        else:
            raise RuntimeError(f"core numbers did not settle within {max_rounds} rounds")
    finally:
        around.release()
    return graph_nodes(follows).join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def _most_reached(paths: Paths, k: int) -> pa.Table:
    """For each start the k ends with most paths, ties by smaller id, without
    itself and those it has an edge to."""
    pair = np.sort(paths.pairs)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(pair)), bool), pair[1:] != pair[:-1]]))
    count, pair = np.diff(first, append=len(pair)), pair[first]
    itself = np.searchsorted(paths.ends, paths.starts)
    there = np.isin(paths.starts, paths.ends)
    known = np.concatenate([paths.linked, (np.flatnonzero(there) << paths.bits) + itself[there]])
    at = np.searchsorted(pair, known.astype(pair.dtype))
    known, at = known[at < len(pair)], at[at < len(pair)]
    count[at[pair[at] == known]] = 0
    # Sorted as one number: the start, the most paths first, the smaller end.
    most, fresh = int(count.max(initial=0)), count > 0
    count, pair = count[fresh], pair[fresh].astype(np.int64)
    end_bits, end_mask = paths.bits + most.bit_length(), (1 << paths.bits) - 1
    ranked = np.sort((pair >> paths.bits << end_bits) + (most - count << paths.bits) + (pair & end_mask))
    start = ranked >> end_bits
    runs = np.flatnonzero(np.diff(start, prepend=-1))
    best = np.arange(len(start)) - np.repeat(runs, np.diff(runs, append=len(start))) < k
    ranked, start = ranked[best], start[best]
    return pa.table({"user_id": paths.starts[start], "candidate_id": paths.ends[ranked & end_mask],
                     "paths": most - ((ranked >> paths.bits) & ((1 << most.bit_length()) - 1))})


def follow_suggestions(follows: DataFrame, k: int = 5, share: float | None = None) -> DataFrame:
    """Up to k ids per member to suggest following: ids followed by the
    members it follows, ranked by the number of such intermediates (ties by
    smaller id), excluding itself and ids it already follows.

    Paths to candidates are counted without listing them (``two_steps``). Each task
    keeps the best k of its candidates for a member, and the best of these are
    the result.
    """
    ensure_checkpoint_dir(follows.sparkSession)
    best = over_two_steps(cut_lineage(distinct_edges(follows)), partial(_most_reached, k=k),
                          "user_id bigint, candidate_id bigint, paths bigint", share)
    return (top_k_per_group(best, ["user_id"], [F.desc("paths"), F.asc("candidate_id")], k)
            .select("user_id", "rank", "candidate_id", "paths"))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id),
p AS (SELECT a.s AS user_id, b.d AS candidate_id, count(*) AS paths
      FROM e a JOIN e b ON a.d = b.s WHERE b.d <> a.s GROUP BY 1, 2),
f AS (SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.s = p.user_id AND e.d = p.candidate_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY paths DESC, candidate_id) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, paths FROM r WHERE rank <= 5"""

FOLLOW_HOPS_FROM_PROFILE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows),
walk(id, hops) AS (
  SELECT CAST(7 AS BIGINT), 0
  UNION
  SELECT e.d, walk.hops + 1 FROM walk JOIN e ON e.s = walk.id WHERE walk.hops < 64)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY id"""

FOLLOW_TRIANGLES_SQL = """
WITH l AS (SELECT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id
           UNION SELECT followee_id, follower_id FROM follows WHERE follower_id <> followee_id),
i AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows),
n AS (SELECT a AS id, count(*) AS links FROM l GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = y.b AND z.b = x.a
      WHERE x.b < y.b GROUP BY x.a)
SELECT id, coalesce(links, 0) AS links, coalesce(triangles, 0) AS triangles,
       CASE WHEN links >= 2 THEN coalesce(triangles, 0) / (links * (links - 1) / 2) ELSE 0.0 END AS clustering
FROM i LEFT JOIN n USING (id) LEFT JOIN t USING (id)"""
