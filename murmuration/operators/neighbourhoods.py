"""Rounds in which every id of a graph looks at the values of its neighbours.

Ids are dealt to blocks by their hash. A block keeps the arcs that lead to its ids as
NumPy arrays, written once for all rounds. In a round, each block gets one value for
every id that is next to one of its own, however many arcs lead there, and
works in NumPy. So a round moves values of ids, packed by pairs of blocks, and no
arcs, and no row is made for an arc.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.session import ensure_checkpoint_dir

#: Arcs that a block holds on average, and the least number of blocks, so that all tasks have work.
ARCS_PER_BLOCK, LEAST_BLOCKS = 4_000_000, 16
_LAID_OUT = "block int, other int, ids binary, lengths binary, near binary, w binary, own binary"


class Block(NamedTuple):
    """Some ids with all arcs that lead to them.

    The arcs to an id stand together, in the order of ``ids``, and ``lengths`` has their
    number, at least one. ``near`` is the place of each arc's other end in the arrays of
    ``values``, and ``own`` the places of ``ids``. ``w`` are the arcs' weights, or None if all are 1.
    """
    ids: np.ndarray
    lengths: np.ndarray
    near: np.ndarray
    w: np.ndarray | None
    own: np.ndarray
    values: dict[str, np.ndarray]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def _lay_out(key: tuple, arcs: pa.Table) -> pa.Table:
    """A block's arrays, and for every block the ids whose values this one asks for."""
    block = key[0].as_py()
    src, dst, w, home = (arcs[name].to_numpy() for name in ("src", "dst", "w", "home"))
    order = np.argsort(dst, kind="stable")
    ids, lengths = np.unique(dst, return_counts=True)
    asked, first, place = np.unique(np.concatenate([src[order], ids]), return_index=True, return_inverse=True)
    homes = np.concatenate([home[order], np.full(len(ids), block, home.dtype)])[first]
    by_home = np.argsort(homes, kind="stable")
    rank = np.empty(len(asked), np.int32)
    rank[by_home] = np.arange(len(asked), dtype=np.int32)
    place = rank[place]
    others, begin = np.unique(homes[by_home], return_index=True)
    rows = [{"block": block, "ids": ids.tobytes(), "lengths": lengths.tobytes(), "near": place[:len(src)].tobytes(),
             "w": None if (w == 1).all() else w[order].tobytes(), "own": place[len(src):].tobytes()}]
    rows += [{"block": other, "other": block, "ids": part.tobytes()}
             for other, part in zip(others.tolist(), np.split(asked[by_home], begin[1:]))]
    names = [field.split()[0] for field in _LAID_OUT.split(", ")]
    return pa.table({name: pa.array([row.get(name) for row in rows], pa.int32() if name in ("block", "other") else pa.binary())
                     for name in names})


def _answer(key: tuple, values: pa.Table, asked: pa.Table) -> pa.Table:
    """The values of a block's ids, packed for each block that asks for some."""
    names = [name for name in values.column_names if name not in ("id", "block")]
    ids = values["id"].to_numpy()
    order = np.argsort(ids)
    ids = ids[order]
    columns = {name: values[name].to_numpy()[order] for name in names}
    packed = {name: [] for name in names}
    for wanted in asked["ids"]:
        at = np.searchsorted(ids, np.frombuffer(wanted.as_buffer(), np.int64))
        for name in names:
            packed[name].append(columns[name][at].tobytes())
    return pa.table({"block": asked["other"], "other": pa.array([key[0].as_py()] * len(asked), pa.int32()),
                     **{name: pa.array(packed[name], pa.binary()) for name in names}})


class Neighbourhoods:
    """``arcs`` (``src``, ``dst``, ``w``; each link in both directions, and once in each) laid out for
    rounds. They are read twice and should be a written table. ``release`` frees the copy."""

    def __init__(self, arcs: DataFrame):
        spark = arcs.sparkSession
        ensure_checkpoint_dir(spark)
        self.blocks = max(LEAST_BLOCKS, -(-arcs.count() // ARCS_PER_BLOCK))
        laid_out = (arcs.select("src", "dst", "w", self._block("src").alias("home"), self._block("dst").alias("block"))
                    .groupBy("block").applyInArrow(_lay_out, _LAID_OUT).checkpoint())
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.graph, self.asked = (part.repartition(parts, "block").persist(StorageLevel.MEMORY_AND_DISK) for part in (
            laid_out.filter("other is null").drop("other"), laid_out.filter("other is not null").select("block", "other", "ids")))

    def _block(self, id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(self.blocks)).cast("int")

    def look_around(self, values: DataFrame, look: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """The rows that ``look`` returns for every block, given ``values``: one row for each
        ``id`` with arcs, and numbers that are never null. Ids without arcs are left out."""
        kinds = {field.name: np.dtype({"int": "i4", "bigint": "i8", "double": "f8"}[field.dataType.simpleString()])
                 for field in values.schema if field.name != "id"}
        answers = (values.withColumn("block", self._block("id")).groupBy("block").cogroup(self.asked.groupBy("block"))
                   .applyInArrow(_answer, ", ".join(["block int", "other int", *[f"{name} binary" for name in kinds]])))

        def in_block(graph: pa.Table, answers: pa.Table) -> pa.Table:
            row = {name: graph[name][0] for name in ("ids", "lengths", "near", "w", "own")}
            array = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
            answers = answers.sort_by("other")
            return look(Block(array("ids", np.int64), array("lengths", np.int64), array("near", np.int32),
                              array("w", np.int64) if row["w"].is_valid else None, array("own", np.int32),
                              {name: np.concatenate([np.frombuffer(part.as_buffer(), kind) for part in answers[name]])
                               for name, kind in kinds.items()}))

        return self.graph.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(in_block, schema)

    def release(self) -> None:
        self.graph.unpersist()
        self.asked.unpersist()
