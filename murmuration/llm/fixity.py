"""Fixity audit of web archives: where do two replicas differ?

An archive is a file of records, each at its own offset. Every record is
hashed, and the hashes of a range of offsets are hashed together in order.
``FANOUT`` neighbouring ranges make a wider one, and so on up to a single root
for each archive. Two replicas whose roots agree are equal, however large they
are. Where roots differ, the audit goes down one level at a time and looks
only at the ranges below those that differ, until it arrives at the records.

Trees are small next to the archives and are written once, so an archive is
read once for each replica. In practice a storage site builds its own tree and
only trees and hashes travel.

Odd input: a null record hashes like an empty one. A null archive name is a
name of its own. Records without an offset are treated as at offset 0. Rows
that repeat an offset are hashed together in order of their hashes, and
reported once. If a replica is empty, all records of the other are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.common import written

#: Bytes of an archive under one node of the lowest range level.
SPAN = 1 << 16
FANOUT = 16


def _combined(order: str) -> Column:
    """One hash of the children's hashes in order. A node has few children:
    ``FANOUT`` ranges, or the records that fit into ``SPAN`` bytes."""
    children = F.sort_array(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[order], c["digest"])), ","), 256)


def merkle_tree(records: DataFrame, span: int = SPAN, fanout: int = FANOUT) -> list[DataFrame]:
    """The hash tree of ``records`` (``archive``, ``offset``, ``record``), one table
    for each level with ``archive``, ``node``, ``parent`` and ``digest``: records
    first, roots last. Both replicas need the same ``span`` and ``fanout``."""
    name = F.coalesce(F.concat(F.lit("="), "archive"), F.lit(""))
    leaves = (records.select(name.alias("archive"), F.coalesce("offset", F.lit(0)).cast("bigint").alias("node"),
                             F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
              .groupBy("archive", "node").agg(F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest")))
    levels = [written(leaves.withColumn("parent", F.floor(F.col("node") / span)), "records")]
    while True:
        nodes = levels[-1].groupBy("archive", F.col("parent").alias("node")).agg(_combined("node").alias("digest"))
        levels.append(written(nodes.withColumn("parent", F.floor(F.col("node") / fanout)), "ranges"))
        if levels[-1].filter("node > 0").isEmpty():
            return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one side has."""
    return (ours.select("archive", "node", F.col("digest").alias("ours"))
            .join(theirs.select("archive", "node", F.col("digest").alias("theirs")), ["archive", "node"], "full")
            .filter(~F.col("ours").eqNullSafe(F.col("theirs"))))


def _raised(levels: list[DataFrame], height: int, fanout: int) -> list[DataFrame]:
    """The tree with further roots on top, for a replica whose archives are
    all shorter than the longest of the other."""
    levels = list(levels)
    while len(levels) < height:
        nodes = levels[-1].groupBy("archive", F.col("parent").alias("node")).agg(_combined("node").alias("digest"))
        levels.append(nodes.withColumn("parent", F.floor(F.col("node") / fanout)))
    return levels


def audit(ours: list[DataFrame], theirs: list[DataFrame], fanout: int = FANOUT) -> DataFrame:
    """Records that differ between two replicas, given their trees: ``archive``,
    ``offset``, ``finding`` (changed, missing or extra in the second replica)
    and the hashes ``expected`` and ``found``."""
    height = max(len(ours), len(theirs))
    ours, theirs = _raised(ours, height, fanout), _raised(theirs, height, fanout)
    differing = _differing(ours[-1], theirs[-1])
    for our_level, their_level in zip(ours[-2::-1], theirs[-2::-1]):
        suspects = written(differing.select("archive", F.col("node").alias("parent")), "suspects")
        differing = _differing(*(level.join(suspects, ["archive", "parent"], "left_semi")
                                 for level in (our_level, their_level)))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    archive = F.when(F.col("archive") != "", F.substring("archive", 2, 1 << 30))
    return differing.select(archive.alias("archive"), F.col("node").alias("offset"), finding.alias("finding"),
                            F.col("ours").alias("expected"), F.col("theirs").alias("found"))
