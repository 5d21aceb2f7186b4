"""Mixing sources to target weights on a low-discrepancy schedule.

A training run reads slots of equally many words. Slot k belongs to the point
``frac(k * golden ratio)`` of the unit interval, on which every source holds
a stretch as wide as its target share. These points fill the interval far
more evenly than random ones, so any stretch of the run, however short, has
the sources close to their shares.

Within a source the documents are shuffled and cut into blocks of a slot's
size. The source's slots are ranked and take its blocks in turn, starting
over after the last one, up to ``PASSES`` times.

A source of fewer than ``LEAST_BLOCKS`` such blocks would get a slot or two too
many or too few, which may be all it has. Its blocks are halved until there
are enough. Sources with blocks of one size share a schedule.

Sources take their weights from ``WEIGHTS`` in order of their names, null
last. Together they ask for ``GROWTH`` times the words there are. A source
whose share exceeds ``PASSES`` times its size stops there, and the others take
the excess by weight.

Everything is DataFrame expressions. Running totals along a source are taken
in buckets, so that a source with a third of all documents is spread over
many tasks.

Odd input: a null text has no words. Documents without words are taken 0
times over. Null sources are one source. Repeated rows are documents of their
own. An empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.common import numbered_rows, running_total, written
from murmuration.operators.indexing import dense_index

WEIGHTS = (5, 2, 1)
GROWTH = 1.5
PASSES = 2
#: All documents together are cut into about this many blocks.
BLOCKS = 1 << 20
#: Blocks of a source, if it has as many words.
LEAST_BLOCKS = 64
#: Rows in a bucket of a running total.
BUCKET = 10_000
GOLDEN = (math.sqrt(5) - 1) / 2


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row for each ``source_key`` of ``sizes``: ``source_size``, its
    position ``idx`` in name order, and ``target`` in words."""
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("idx") % len(WEIGHTS) + 1).cast("int"))
    sources = written(sources.join(dense_index(sources, "source_key"), "source_key")
                      .withColumn("weight", weight.cast("double"))
                      .withColumn("most", PASSES * F.col("source_size").cast("double")), "sources")
    total = GROWTH * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Words for each unit of weight, raised until no further source is full.
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= F.col("most")
        now = sources.agg(F.count_if(is_full).alias("n"),
                          F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)).alias("held"),
                          F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if now["n"] == full or not now["open"]:
            break
        level, full = (total - now["held"]) / now["open"], now["n"]
    return sources.withColumn("target", F.least(F.col("weight") * level, "most"))


def _with_blocks(sources: DataFrame, block: int) -> DataFrame:
    """``sources`` with ``unit``: the words in a block of each, ``block`` at most."""
    units = [block]
    while units[-1] > 1:
        units.append(math.ceil(units[-1] / 2))
    fitting = [F.when(F.col("source_size") >= LEAST_BLOCKS * unit, F.lit(unit)) for unit in units]
    return sources.withColumn("unit", F.coalesce(*fitting, F.lit(1)).cast("bigint"))


def _schedule(sources: DataFrame) -> DataFrame:
    """How often the schedules take each block: ``source_key``, ``block``,
    ``times``."""
    # One row for each size of block, so not more than the size can be halved.
    schedules = sources.groupBy("unit").agg(F.sum("target").alias("total"), F.count(F.lit(1)).alias("n")).collect()
    of_unit = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("unit"))
    stretches = running_total(
        sources.withColumn("bucket", F.floor(F.col("idx") / BUCKET)), "unit", "bucket", ["idx"], "target", "before")
    # Points and stretches meet in cells, about as many as there are stretches.
    cells = of_unit({r["unit"]: 4 * r["n"] for r in schedules})
    total = of_unit({r["unit"]: r["total"] for r in schedules})
    stretches = (stretches.filter("target > 0").withColumn("low", F.col("before") / total)
                 .withColumn("high", (F.col("before") + F.col("target")) / total)
                 .select("source_key", "source_size", "unit", "low", "high",
                         F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell")))
    slot = F.col("id").cast("double") + 0.5
    slots = [sources.sparkSession.range(math.ceil(r["total"] / r["unit"])).withColumn("unit", F.lit(r["unit"]).cast("bigint"))
             for r in schedules]
    slots = (reduce(DataFrame.unionAll, slots)
             .withColumn("point", slot * GOLDEN - F.floor(slot * GOLDEN))
             .withColumn("cell", F.floor(F.col("point") * cells)))
    taken = (slots.join(stretches, ["unit", "cell"]).filter("point >= low and point < high")
             .select("source_key", "source_size", "unit", "id", F.lit(1).alias("one"),
                     F.floor(F.col("id") / BUCKET).alias("bucket")))
    blocks = F.ceil(F.col("source_size") / F.col("unit"))
    return (running_total(written(taken, "slots"), "source_key", "bucket", ["id"], "one", "rank")
            .filter(F.col("rank") < PASSES * blocks)
            .groupBy("source_key", (F.col("rank") % blocks).alias("block"))
            .agg(F.count(F.lit(1)).alias("times")))


def mix(rows: DataFrame) -> DataFrame:
    """For each of ``rows`` (``row``, a unique number, ``doc_id``, ``text``,
    ``source``): ``row``, ``doc_id``, ``source``, ``size`` and ``source_size`` in
    words, ``target`` (its source's) and ``taken``: the words of it that the
    mix takes, repeats counted."""
    order = F.xxhash64("doc_id", "text", F.lit("mix"))
    sizes = written(rows.select(
        "row", "doc_id", "source", n_words(F.col("text")).alias("size"), order.alias("order"),
        # Not null, and in order of the names' code points with null last.
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")), "sizes")
    sources = written(source_targets(sizes), "targets")
    totals = sources.agg(F.sum("source_size")).first()[0] or 0
    if not totals:
        return (sizes.join(sources, "source_key")
                .select("row", "doc_id", "source", "size", "source_size", "target", F.lit(0).cast("bigint").alias("taken")))
    sources = written(_with_blocks(sources, math.ceil(totals / BLOCKS)), "blocks")
    buckets = math.ceil(sizes.count() / BUCKET)
    shuffled = running_total(
        sizes.withColumn("bucket", F.pmod("order", F.lit(buckets))),
        "source_key", "bucket", ["order", "doc_id", "size", "row"], "size", "start")
    end = F.col("start") + F.col("size")
    unit = F.col("unit")
    parts = shuffled.filter("size > 0").join(sources.select("source_key", "unit"), "source_key").select(
        "row", "source_key", "unit", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / unit), F.floor((end - 1) / unit))).alias("block"))
    words = F.least("end", (F.col("block") + 1) * unit) - F.greatest("start", F.col("block") * unit)
    taken = (parts.join(_schedule(sources), ["source_key", "block"])
             .groupBy("row").agg(F.sum(words * F.col("times")).alias("taken")))
    return (sizes.join(taken, "row", "left")
            .join(sources.select("source_key", "source_size", "target"), "source_key")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes them. As blocks are taken in turn, a
    document is taken whole, but for one on the edge of each source's last
    pass: it counts when at least half of it is taken."""
    rows = numbered_rows(docs)
    times = (mix(rows.select("row", "doc.doc_id", "doc.text", "doc.source"))
             .select("row", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times"))
             .filter("times > 0"))
    return (rows.join(times, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
            .select("doc.*"))
