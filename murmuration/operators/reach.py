"""How far a post spreads when followers pass it on, estimated for every id at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators.graph import cut_lineage, distinct_edges, graph_nodes
from murmuration.operators.indexing import dense_index
from murmuration.operators.skew import salted_join
from murmuration.session import ensure_checkpoint_dir

#: Registers of a sketch, for a standard error of 1.6%. The sets of
#: many ids overlap and err together, so the error must be small for each.
REGISTERS = 1 << 12
#: Ids are dealt to blocks, and the registers of their sketches to slices. A task merges one slice
#: for one block. Every sketch is sent once for each block, and every edge once for each slice,
#: so both numbers stay the same however large the graph is.
BLOCKS, SLICES = 8, 8
WIDTH = REGISTERS // SLICES
_SKETCHES = "block int, slice int, ids int, registers binary, zeros binary, total binary"


def _sketch_rows(block: int, slices: list[int], sketches: list[np.ndarray]) -> pa.Table:
    """Slices of a block's sketches, with what the estimate needs of each id: the registers
    that are zero, and the sum of 2^-register over the others."""
    weight = np.append(0, 0.5 ** np.arange(1, 256)).astype(np.float32)
    step = 1 << 12
    totals = [np.concatenate([weight[s[i:i + step]].sum(axis=1) for i in range(0, len(s), step)]) for s in sketches]
    return pa.table({
        "block": pa.array([block] * len(slices), pa.int32()), "slice": pa.array(slices, pa.int32()),
        "ids": pa.array([len(s) for s in sketches], pa.int32()),
        "registers": pa.array([pa.compress(s.tobytes(), codec="zstd", asbytes=True) for s in sketches], pa.binary()),
        "zeros": pa.array([(WIDTH - np.count_nonzero(s, axis=1)).astype(np.int16).tobytes() for s in sketches], pa.binary()),
        "total": pa.array([t.tobytes() for t in totals], pa.binary())})


def _alone(key: tuple, nodes: pa.Table) -> pa.Table:
    """The sketches of a block's ids before the first step: each holds the id itself."""
    place, register, rank = (nodes[name].to_numpy() for name in ("place", "register", "rank"))
    rows = []
    for part in range(SLICES):
        sketches = np.zeros((len(place), WIDTH), np.uint8)
        inside = register // WIDTH == part
        sketches[place[inside], register[inside] % WIDTH] = rank[inside]
        rows.append(_sketch_rows(key[0].as_py(), [part], [sketches]))
    return pa.concat_tables(rows)


def _packed(key: tuple, edges: pa.Table) -> pa.Table:
    """The edges from one block to another: the places they come from, in the order of
    those they lead to, and where each of these begins."""
    src, dst = (edges[name].to_numpy() for name in ("src", "dst"))
    order = np.lexsort((src, dst))
    ends, begin = np.unique(dst[order], return_index=True)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "other": pa.array([key[1].as_py()], pa.int32()),
                     **{name: pa.array([pa.compress(values.astype(np.int32).tobytes(), codec="zstd", asbytes=True)], pa.binary())
                        for name, values in (("near", src[order]), ("ends", ends), ("begin", begin))},
                     "sizes": pa.array([[len(src), len(ends)]], pa.list_(pa.int32()))})


def _unpacked(data: pa.Scalar, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), count * np.dtype(kind).itemsize, codec="zstd"), kind)


def _merge(key: tuple, edges: pa.Table, sketches: pa.Table) -> pa.Table:
    """One slice of the merged sketches of all followers, for each id of a block."""
    block, part = (k.as_py() for k in key)
    at = {other: i for i, other in enumerate(sketches["block"].to_pylist())}
    if block not in at:  # fewer ids than blocks
        return _sketch_rows(block, [], [])
    merged = np.zeros((sketches["ids"][at[block]].as_py(), WIDTH), np.uint8)
    for i, other in enumerate(edges["other"].to_pylist()):
        ids = sketches["ids"][at[other]].as_py()
        values = _unpacked(sketches["registers"][at[other]], ids * WIDTH, np.uint8).reshape(ids, WIDTH)
        links, count = edges["sizes"][i].as_py()
        near = _unpacked(edges["near"][i], links, np.int32)
        begin = _unpacked(edges["begin"][i], count, np.int32).tolist()
        for end, low, high in zip(_unpacked(edges["ends"][i], count, np.int32).tolist(), begin, [*begin[1:], links]):
            np.maximum(merged[end], values[near[low:high]].max(axis=0), out=merged[end])
    return _sketch_rows(block, [part], [merged])


def _estimated(key: tuple, slices: pa.Table) -> pa.Table:
    """The size of each id's set, the id itself left out (Ertl, "New cardinality
    estimation algorithms for HyperLogLog sketches", 2017)."""
    block, step = (k.as_py() for k in key)
    zeros, total = (sum(np.frombuffer(part.as_buffer(), kind).astype(np.float64) for part in slices[name])
                    for name, kind in (("zeros", np.int16), ("total", np.float32)))
    power = zeros / REGISTERS
    empty = power.copy()
    for k in range(24):  # beyond that, all powers are 0, as no sketch is empty
        power = power * power
        empty += power * 2.0 ** k
    sizes = REGISTERS ** 2 / (2 * np.log(2) * (REGISTERS * empty + total))
    return pa.table({"at": np.arange(len(sizes)) * BLOCKS + block, "steps": pa.array([step] * len(sizes), pa.int32()),
                     "reach": np.rint(sizes - 1).astype(np.int64)})


def reach_sizes(follows: DataFrame, steps: int = 3) -> DataFrame:
    """Other ids that a post of each id reaches in at most 1 to ``steps``
    steps, each from an id to its followers: ``id``, ``steps``, ``reach``.

    Listing who is reached would take a row for every path. Instead each id has
    a distinct-count sketch (HyperLogLog) of those reached so far, and a step merges the
    sketches of an id's followers. Every id also counts as its own follower,
    which keeps earlier steps in the sketch and the id itself in it exactly
    once, to be taken off at the end. The first step is counted exactly. No sketch is sent along an edge: they move
    packed by blocks of ids, and tasks follow the edges in NumPy.
    """
    spark = follows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = cut_lineage(dense_index(graph_nodes(follows), "id", "at"))
    edges = cut_lineage(distinct_edges(follows))
    followers = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("reach"))
    first = nodes.join(followers, "id", "left").select("id", F.lit(1).alias("steps"), F.coalesce("reach", F.lit(0)).alias("reach"))
    for end in ("src", "dst"):
        edges = salted_join(edges, nodes.select(F.col("id").alias(end), F.col("at").alias(f"{end}_at")), [end]).drop(end)
    block = lambda at: F.pmod(at, F.lit(BLOCKS)).cast("int")
    place = lambda at: F.floor(F.col(at) / BLOCKS).cast("int")
    edges = (edges.select("src_at", "dst_at").union(nodes.select("at", "at"))
             .select(block("dst_at").alias("block"), block("src_at").alias("other"),
                     place("src_at").alias("src"), place("dst_at").alias("dst"))
             .groupBy("block", "other").applyInArrow(
                 _packed, "block int, other int, near binary, ends binary, begin binary, sizes array<int>").checkpoint())
    edges = (edges.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
             .repartition(parts, "block", "slice").persist(StorageLevel.MEMORY_AND_DISK))
    bits = F.xxhash64("id")
    rest = F.shiftrightunsigned(bits, 12)
    reached = (nodes.select(block("at").alias("block"), place("at").alias("place"),
                            bits.bitwiseAND(F.lit(REGISTERS - 1)).cast("int").alias("register"),
                            # One more than the zeros at the end of the other bits.
                            F.bit_count(rest.bitwiseXOR(rest - 1)).cast("int").alias("rank"))
               .groupBy("block").applyInArrow(_alone, _SKETCHES).checkpoint())
    sizes = []
    try:
        for step in range(1, steps + 1):
            sent = reached.select(F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("to"),
                                  "slice", "block", "ids", "registers").repartition(parts, "to", "slice")
            reached = (edges.groupBy("block", "slice").cogroup(sent.groupBy("to", "slice"))
                       .applyInArrow(_merge, _SKETCHES).checkpoint())
            if step > 1:
                sizes.append(reached.select("block", F.lit(step).alias("steps"), "zeros", "total"))
    finally:
        edges.unpersist()
    result = first
    for size in sizes:
        result = result.union(size.groupBy("block", "steps").applyInArrow(_estimated, "at bigint, steps int, reach bigint")
                              .join(nodes, "at").select("id", "steps", "reach"))
    return result
