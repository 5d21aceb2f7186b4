"""Conversations that begin alike, as a trie of their turns.

A node stands for the first ``depth`` turns of all conversations that share them.
It says how often a prefix recurs, so a server knows which prefixes are worth
keeping in its cache, and what training on every prefix only once would save.

Turns are hashed in blocks of ``BLOCK``. Conversations are first grouped by the
hash of a whole block and of everything before it. Where all conversations that
reach a block share it, its turns need no further grouping. Only where they
diverge is the block taken apart into turns, from one row for each distinct
block instead of one for each conversation. Blocks also carry the sums
over subtrees: a turn adds to at most ``BLOCK`` turns above it in its block, and
whole blocks are summed along the trie by paths that double in length, so long
conversations take few rounds.

A prefix is known by two 64-bit hashes. Neither a long conversation, nor a prefix
that most conversations share, is ever collected in one task.

Odd input: turns without a number come first, and equal numbers are ordered by
content. A null role or text counts as empty. Rows without ``conv_id`` are
ignored. A conversation without turns belongs to the root only. Without any
conversation there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.common import running_total, written
from murmuration.operators.skew import join_by_unique_key

BLOCK = 8
#: A running value is carried through pieces of two to this many turns or blocks.
PIECE_BITS = 10
#: Conversation ids that are joined to one text at a time.
IDS_AT_ONCE = 4096
SUMS = ("n_leaves", "saved_tokens")


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("bigint").alias("depth"), a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation cut into blocks: ``conv_id``, ``top`` (the node above the
    block) and ``path`` (the nodes of its turns, with the bytes of their texts)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.shiftright("turn", PIECE_BITS), F.lit(-1 << 63)).alias("piece"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
        F.octet_length(text).alias("size"), F.lit(1).alias("one"))
    placed = running_total(written(told, "turns"), "conv_id", "piece", ["turn", "key"], "one", "before")
    cut = (placed.groupBy("conv_id", F.floor(F.col("before") / BLOCK).alias("block"))
           .agg(F.sort_array(F.collect_list(F.struct("before", "key", "size"))).alias("turns")))
    keys = lambda n: F.slice(F.transform("turns", lambda t: t["key"]), F.lit(1), n)
    hashed = lambda seed: F.transform(F.sequence(F.lit(1), F.size("turns")),
                                      lambda n: F.xxhash64(F.lit(seed), F.col("block"), keys(n)))
    cut = written(cut.select("conv_id", "block", F.shiftright("block", PIECE_BITS).alias("piece"),
                             F.transform("turns", lambda t: t["size"]).alias("sizes"),
                             hashed(0).alias("a"), hashed(1).alias("b")), "blocks")
    # A block's top is known by the exclusive or of the blocks before it.
    ends = {c: F.element_at(c, -1) for c in "ab"}
    within = Window.partitionBy("conv_id", "piece").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    along = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (cut.groupBy("conv_id", "piece").agg(*[F.bit_xor(end).alias(c) for c, end in ends.items()])
               .select("conv_id", "piece", *[F.coalesce(F.bit_xor(c).over(along), F.lit(0)).alias(f"earlier_{c}")
                                             for c in ends]))
    above = {c: F.coalesce(F.bit_xor(end).over(within), F.lit(0)).alias(f"top_{c}") for c, end in ends.items()}
    joined = cut.select("*", *above.values()).join(earlier, ["conv_id", "piece"])
    top = {c: F.col(f"top_{c}").bitwiseXOR(F.col(f"earlier_{c}")) for c in ends}
    depth = F.col("block") * BLOCK
    joined = joined.select("conv_id", "sizes", "a", "b", _node(depth, top["a"], top["b"]).alias("top"))
    path = F.transform("sizes", lambda size, i: F.struct(
        _node(F.col("top.depth") + i + 1, F.get("a", i).bitwiseXOR(F.col("top.a")),
              F.get("b", i).bitwiseXOR(F.col("top.b"))).alias("node"), size.alias("size")))
    return written(joined.select("conv_id", "top", path.alias("path")), "paths")


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """One row for each node but the root: ``node``, ``parent``, ``top``, ``above`` (its
    ancestors in the block), ``conv_id``, ``n_convs`` and ``size``."""
    groups = written(blocks.groupBy("top", F.element_at("path", -1)["node"].alias("end"))
                     .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                          F.any_value("path").alias("path")), "groups")
    siblings = groups.groupBy("top").agg(F.count(F.lit(1)).alias("siblings"))
    turns = (join_by_unique_key(groups, siblings, "top", "siblings")
             .select("*", F.posexplode("path").alias("at", "turn"))
             .select("siblings", "top", "conv_id", "n_convs", "turn.node", "turn.size",
                     F.slice(F.transform("path", lambda t: t["node"]), F.lit(1), F.col("at")).alias("above")))
    shared = turns.filter("siblings = 1").drop("siblings")
    divided = (turns.filter("siblings > 1").groupBy("node")
               .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                    *[F.any_value(c).alias(c) for c in ("top", "size", "above")]))
    return shared.unionByName(divided).withColumn(
        "parent", F.coalesce(F.try_element_at("above", F.lit(-1)), "top"))


def _below(tree: DataFrame) -> DataFrame:
    """``tree`` (``node``, ``up``: its parent or null, and ``SUMS``) with the sums taken over
    whole subtrees. ``up`` doubles its distance in each round."""
    while not tree.filter("up is not null").isEmpty():
        gains = (tree.filter("up is not null").groupBy("up")
                 .agg(F.count(F.lit(1)).alias("below"), *[F.sum(c).alias(f"more_{c}") for c in SUMS]))
        gained = written(tree.join(gains.withColumnRenamed("up", "node"), "node", "left")
                         .select("node", "up", "below", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
                                                          for c in SUMS]), "subtrees")
        further = gained.filter("below is not null").select(F.col("node").alias("up"), F.col("up").alias("next"), "below")
        climbing = join_by_unique_key(gained.filter("up is not null").drop("below"), further, "up", "below")
        tree = written(climbing.select("node", F.col("next").alias("up"), *SUMS)
                       .unionByName(gained.filter("up is null").select("node", "up", *SUMS)), "subtrees")
    return tree.select("node", *SUMS)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ``ids``, joined by commas. A node's rows are
    neighbours and in order, but may lie in several batches."""
    node, running = None, None

    def finished() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node["depth"]], pa.int64()), pa.array([node["a"]], pa.int64()),
                                pa.array([node["b"]], pa.int64()), pa.array([running.hexdigest()])],
                               ["depth", "a", "b", "ends_sha256"])

    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                running.update(b",")
            else:
                if node is not None:
                    done.append(finished())
                node, running = key, hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node is not None:
        yield finished()


def _ends(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the hash of the ids of all conversations that end
    there, in order. Lists are joined in pieces, and one task hashes the pieces."""
    last = blocks.groupBy("conv_id").agg(F.max(F.element_at("path", -1)["node"]).alias("node"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = (members.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node"))
              .groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece"))
              .agg(F.array_join(ids, ",").alias("ids")))
    hashed = (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
              .mapInArrow(_hash_in_order, "depth bigint, a bigint, b bigint, ends_sha256 string"))
    return hashed.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The trie of the conversations in ``members`` (``conv_id``), whose ``turns`` have
    ``conv_id``, ``turn``, ``role`` and ``text``. One row for each node:

    ``conv_id`` (the smallest that has this prefix), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree), ``saved_tokens`` (bytes of text that the
    subtree's conversations repeat) and ``ends_sha256`` (see ``_ends``).
    """
    members = members.select("conv_id").filter("conv_id is not null").distinct()
    blocks = _blocks(turns.join(members, "conv_id", "left_semi"))
    nodes = written(_turn_nodes(blocks), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    root = (members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(_root().alias("node"), "conv_id", "n_convs", F.lit(0).alias("size"),
                    F.lit(None).cast(nodes.schema["node"].dataType).alias("parent"),
                    F.lit(None).cast(nodes.schema["node"].dataType).alias("top"),
                    F.array().cast(nodes.schema["above"].dataType).alias("above")))
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = written(nodes.unionByName(root).join(children, "node", "left").select(
        "node", "parent", "top", "above", "conv_id", "n_convs", n_children.alias("n_children"),
        (n_children == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "nodes")

    # What hangs below each block's last turn, then the sums within each block.
    hanging = nodes.filter("top is not null").groupBy(F.col("top").alias("node")).agg(*[F.sum(c).alias(c) for c in SUMS])
    below = _below(written(hanging.join(nodes.select("node", F.col("top").alias("up")), "node"), "hanging"))
    below = below.select("node", *[F.col(c).alias(f"more_{c}") for c in SUMS])
    sums = (nodes.join(below, "node", "left")
            .select(F.explode(F.array_append("above", F.col("node"))).alias("node"),
                    *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS])
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS]))
    whole = written(nodes.drop(*SUMS, "top", "above").join(sums, "node")
                    .join(_ends(blocks, members), "node", "left"), "trie")

    parents = whole.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    linked = join_by_unique_key(whole.filter("parent is not null"), parents, "parent", "rows").drop("rows")
    top = whole.filter("parent is null").withColumn("parent_conv_id", F.lit(None).cast(whole.schema["conv_id"].dataType))
    return linked.unionByName(top).select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", *SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
