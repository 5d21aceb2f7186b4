"""Communities of the follow graph, by maximising modularity in parallel."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from murmuration.operators.graph import connected_components, cut_lineage, distinct_links, graph_nodes
from murmuration.operators.neighbourhoods import Block, Neighbourhoods
from murmuration.operators.skew import join_by_unique_key
from murmuration.session import ensure_checkpoint_dir

#: Rounds in which ids may move before their communities are merged.
ROUNDS = 12
#: A level is settled when at most this share of its ids would still move.
RESTLESS = 0.002
#: Rounds in which low ids spread through their communities, to see whether these are connected.
SPREAD = 6


def _linked_communities(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a block with each community that it has links to: the id's place,
    the place of one member among the block's values, the community, and the links' weight."""
    names, one, community = np.unique(block.values["community"], return_index=True, return_inverse=True)
    pair = np.repeat(np.arange(len(block.ids)) * len(names), block.lengths) + community[block.near]
    if block.w is None:
        pair, links = np.unique(pair, return_counts=True)
    else:
        order = np.argsort(pair)
        pair, first = np.unique(pair[order], return_index=True)
        links = np.add.reduceat(block.w[order], first)
    at, near = np.divmod(pair, len(names))
    return at, one[near], names[near], links


def _best_offers(block: Block, weight: int) -> pa.Table:
    """Each id's best other community, and whether it is better than its own."""
    at, one, near, links = _linked_communities(block)
    own, total, degree = (block.values[name][block.own] for name in ("community", "total", "degree"))
    gain = links - degree[at] * block.values["total"][one] / float(weight)
    home = near == own[at]
    held = np.zeros(len(own), np.int64)
    held[at[home]] = links[home]
    gain[home] = -np.inf
    first = np.searchsorted(at, np.arange(len(own)))
    best = np.maximum.reduceat(gain, first)
    # Of equally good ones, the smallest: communities stand in order.
    top = np.flatnonzero((gain == best[at]) & ~home)
    _, earliest = np.unique(at[top], return_index=True)
    offer = own.copy()
    offer[at[top[earliest]]] = near[top[earliest]]
    better = best > held - degree * (total - degree) / float(weight) + 1e-9
    return pa.table({"id": block.ids, "offer": offer, "better": better})


def _settle(around: Neighbourhoods, nodes: DataFrame, weight: int, rounds: int) -> tuple[DataFrame, bool]:
    """Move ``nodes`` (``id``, ``community``, ``degree``) to the neighbouring
    communities that raise modularity most, and tell whether any moved.

    ``weight`` is the sum of all degrees. In each round, a pseudo-random half of the
    ids may move, all at once: if all could, neighbours would keep swapping places. Gains
    come from whole numbers and ties go to the smaller id, so reruns agree.
    """
    count, any_moved = nodes.count(), False
    for turn in range(rounds):
        totals = nodes.groupBy("community").agg(F.sum("degree").alias("total"), F.count(F.lit(1)).alias("members"))
        state = join_by_unique_key(nodes, totals, "community", "members", n_rows=count).drop("members")
        offers = around.look_around(state, partial(_best_offers, weight=weight), "id bigint, offer bigint, better boolean")
        better = F.coalesce("better", F.lit(False))
        moves = better & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0)
        stats = Observation("community_round")
        nodes = cut_lineage(
            nodes.join(offers, "id", "left")
            .select("id", F.when(moves, F.col("offer")).otherwise(F.col("community")).alias("community"),
                    "degree", better.alias("_better"), moves.alias("_moves"))
            .observe(stats, F.count_if("_better").alias("better"), F.count_if("_moves").alias("moved"))
            .drop("_better", "_moves"))
        any_moved |= stats.get["moved"] > 0
        if stats.get["better"] <= RESTLESS * count:
            break
    return nodes, any_moved


def _between(block: Block) -> pa.Table:
    """The links between different communities that a block's ids have."""
    at, _, near, links = _linked_communities(block)
    own = block.values["community"][block.own][at]
    apart = own != near
    names, place = np.unique(np.concatenate([own[apart], near[apart]]), return_inverse=True)
    n = int(apart.sum())
    pair, at = np.unique(place[:n] * len(names) + place[n:], return_inverse=True)
    dst, src = np.divmod(pair, max(1, len(names)))
    return pa.table({"src": names[src], "dst": names[dst],
                     "w": np.bincount(at, links[apart], len(pair)).astype(np.int64)})


def _lowest_connected(block: Block) -> pa.Table:
    """The lowest label that reaches each id from inside its community. Neighbours
    in the same block see it at once, until nothing changes there."""
    community, label = block.values["community"], block.values["label"].copy()
    inside = community[block.near] == np.repeat(community[block.own], block.lengths)
    before, none = label[block.own], np.iinfo(np.int64).max
    while True:
        own = label[block.own]
        lowest = np.minimum(own, np.minimum.reduceat(np.where(inside, label[block.near], none), block.starts))
        if (lowest == own).all():
            return pa.table({"id": block.ids, "community": community[block.own], "label": own, "changed": own < before})
        label[block.own] = lowest


def _differing_labels(block: Block) -> pa.Table:
    """Pairs of labels that a link inside a community joins."""
    community, label = block.values["community"], block.values["label"]
    a, b = np.repeat(label[block.own], block.lengths), label[block.near]
    joined = (a < b) & (community[block.near] == np.repeat(community[block.own], block.lengths))
    return pa.table({"a": a[joined], "b": b[joined]}).group_by(["a", "b"]).aggregate([])


def _connected(around: Neighbourhoods, member: DataFrame) -> DataFrame:
    """``member`` with each community split into parts that its links connect, named
    by their smallest id. Low ids spread for some rounds, which settles all but long chains;
    what they reached is then connected like single ids."""
    labels = member.select("id", "community", F.col("id").alias("label"))
    for _ in range(SPREAD):
        stats = Observation("label_round")
        labels = cut_lineage(around.look_around(labels, _lowest_connected, "id bigint, community bigint, label bigint, changed boolean")
                             .observe(stats, F.count_if("changed").alias("changed")).drop("changed"))
        if not stats.get["changed"]:
            return labels.select("id", F.col("label").alias("community"))
    joined = cut_lineage(around.look_around(labels, _differing_labels, "a bigint, b bigint").distinct())
    names = connected_components(joined).select(F.col("id").alias("label"), "component")
    return labels.join(names, "label", "left").select("id", F.coalesce("component", "label").alias("community"))


def communities(follows: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Groups of ids with far more links inside than chance would give:
    ``id`` and ``community``, the smallest id in its group.

    As in the Louvain method (Blondel et al., "Fast unfolding of communities in
    large networks", 2008), ids move between communities, each community then
    becomes one id of a smaller graph, and so on until nothing moves. At the end
    the ids themselves may move once more, which mends early mistakes, and a
    community whose links don't connect it is split. An id without links is alone.
    """
    ensure_checkpoint_dir(follows.sparkSession)
    links = cut_lineage(distinct_links(follows))
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a"))
    arcs = cut_lineage(both.withColumn("w", F.lit(1).cast("bigint")))
    degrees = cut_lineage(arcs.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("degree")))
    weight = arcs.count()
    nodes = degrees.select("id", F.col("id").alias("community"), "degree")
    member = nodes.select("id", "community")
    first = around = Neighbourhoods(arcs)
    moved = weight > 0
    try:
        while moved:
            nodes, moved = _settle(around, nodes, weight, rounds)
            if moved:
                sizes = nodes.groupBy("community").agg(F.sum("degree").alias("degree"))
                now = nodes.select(F.col("id").alias("community"), F.col("community").alias("merged"))
                held = member.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
                member = cut_lineage(join_by_unique_key(member, cut_lineage(now.join(held, "community")), "community", "members")
                                     .select("id", F.col("merged").alias("community")))
                arcs = cut_lineage(around.look_around(nodes.select("id", "community"), _between, "src bigint, dst bigint, w bigint")
                                   .groupBy("src", "dst").agg(F.sum("w").alias("w")))
                nodes = cut_lineage(sizes.select(F.col("community").alias("id"), "community", "degree"))
                moved = not arcs.isEmpty()
                if around is not first:
                    around.release()
                around = Neighbourhoods(arcs)
        if weight:
            member, _ = _settle(first, cut_lineage(member.join(degrees, "id")), weight, rounds)
        parts = _connected(first, member.select("id", "community"))
    finally:
        first.release()
        around.release()
    return graph_nodes(follows).join(parts, "id", "left").select("id", F.coalesce("community", "id").alias("community"))
