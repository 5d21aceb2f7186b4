"""Rounds in which ids look at their neighbours' values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from murmuration.operators.neighbourhoods import Neighbourhoods


def _weighted_sums(block):
    w = 1 if block.w is None else block.w
    return pa.table({"id": block.ids, "value": block.values["value"][block.own],
                     "total": np.add.reduceat(w * block.values["value"][block.near], block.starts)})


def test_ids_see_their_neighbours_and_no_row_is_made_for_an_arc(spark):
    links = {(min(p), max(p)): w for *p, w in np.random.default_rng(1).integers(1, 90, (700, 3)).tolist() if p[0] != p[1]}
    for weigh in (lambda w: w, lambda w: 1):
        arcs = [(*p, weigh(w)) for (a, b), w in links.items() for p in ((a, b), (b, a))]
        around = Neighbourhoods(spark.createDataFrame(arcs, "src bigint, dst bigint, w bigint").localCheckpoint())
        try:
            values = spark.range(200).selectExpr("id", "id * id as value")  # some have no neighbours
            sums = around.look_around(values, _weighted_sums, "id bigint, value bigint, total bigint")
            want = {}
            for a, b, w in arcs:
                want[b] = want.get(b, 0) + w * a * a
            assert sorted(map(tuple, sums.collect())) == [(i, i * i, want[i]) for i in sorted(want)]
            assert "Join" not in sums._jdf.queryExecution().optimizedPlan().toString()
            assert around.graph.count() == around.blocks < len(arcs) / 50
        finally:
            around.release()
