"""Packing documents into sequences that all hold the same mix of sources.

Each source is a queue of tokens. Deficit round-robin fills one window of
``WINDOW`` tokens after the other: every window credits each source with its
share of the corpus, a source puts in as many whole tokens as its credit
allows, and what is left of the credit is carried to the next window.

Packs of about ``PACK`` tokens are filled in parallel. A pack takes the same
stretch of every queue, from one rounded multiple of the queue's quota to the
next. What rounding leaves of a quota is carried from pack to pack, as if a
single worker had filled them in order.

Documents are cut freely, and no token is lost or repeated. What remains of a
pack after its last full window becomes sequences with a power of two of
tokens, so nothing is padded.

Odd input: a null text counts as empty and packs as its end token alone. Null
sources form a queue. Repeated rows and ids are packed as documents of their
own. An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.common import texts, written
from murmuration.llm.pretokens import ByteLevelEncoder, encoder

WINDOW = 2048
PACK = 1 << 22
TOKENS = "queue string, part int, doc_id bigint, start bigint, doc_tokens bigint, ids binary"
PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id``, and where they start among those of
    its source (``queue``) in its input partition (``part``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, length = encoder(ByteLevelEncoder, tokenizer), defaultdict(int)
        end = np.array([end_id], of.type).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                ids = [of.encode(t.decode()) + end for t in texts(rows["text"])]
                counts, starts = [len(i) // of.type.itemsize for i in ids], []
                for queue, n in zip(rows["queue"].to_pylist(), counts):
                    starts.append(length[queue])
                    length[queue] += n
                yield pa.RecordBatch.from_arrays(
                    [rows["queue"], rows["part"], rows["doc_id"], pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["queue", "part", "doc_id", "start", "doc_tokens", "ids"])

    return docs.select(F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("queue"),
                       F.spark_partition_id().alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       "text").mapInArrow(encode, TOKENS)


def fill_windows(queues: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """Deficit round-robin over queues of so many tokens: yields the sequence,
    the queue and the number of tokens that it puts in next."""
    total = sum(queues)
    credit, left = np.zeros(len(queues)), np.array(queues)
    share = left / max(total, 1)
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length() - 1, -1, -1)
                                            if total % window >> b & 1]
    for sequence, room in enumerate(sizes):
        credit += share * room
        take = np.minimum(np.maximum(np.floor(credit), 0).astype(np.int64), left)
        # Rounding leaves a few places; the largest credits get them, or give them back.
        while gap := room - int(take.sum()):
            step = 1 if gap > 0 else -1
            able = np.flatnonzero(take < left if step > 0 else take > 0)
            first = able[np.argsort(step * (take - credit)[able], kind="stable")][:abs(gap)]
            take[first] += step
        credit -= take
        left -= take
        for queue in np.flatnonzero(take).tolist():
            yield sequence, queue, int(take[queue])


def _pack(group: pa.Table, width: int, window: int) -> pa.Table:
    """The pieces of one pack."""
    rows = group.sort_by([("queue", "ascending"), ("at", "ascending")]).to_pydict()
    queues: dict[str, list[int]] = defaultdict(list)
    for i, queue in enumerate(rows["queue"]):
        queues[queue].append(i)
    waiting = [iter(q) for q in queues.values()]
    count = [len(ids) // width for ids in rows["ids"]]
    now, used = [next(q) for q in waiting], [0] * len(waiting)
    out: list[tuple] = []
    last, offset = -1, 0
    for sequence, queue, take in fill_windows([sum(count[i] for i in q) for q in queues.values()], window):
        if sequence != last:
            last, offset = sequence, 0
        while take:
            if used[queue] == count[now[queue]]:
                now[queue], used[queue] = next(waiting[queue]), 0
            i, at = now[queue], used[queue]
            n = min(take, count[i] - at)
            ids = np.frombuffer(rows["ids"][i], f"<u{width}", n, at * width).astype("<u4").tobytes()
            out.append((rows["doc_id"][i], rows["start"][i] + at, n, rows["doc_tokens"][i],
                        (rows["pack"][i] << 32) + sequence, offset, ids))
            used[queue] += n
            offset += n
            take -= n
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                names=[c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``, ``source``) in sequences of at most
    ``window`` tokens: ``doc_id``, ``start`` and ``length`` of the piece in its
    document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and ``ids`` as little-endian 32-bit numbers. ``window`` is a power of two."""
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    width = encoder(ByteLevelEncoder, tokenizer).type.itemsize
    tokens = written(tokenized(docs, tokenizer, end_id), "tokens")
    lengths = written(tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n")), "lengths")
    packs = max(1, round((lengths.agg(F.sum("n")).first()[0] or 0) / PACK))
    by_part = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths = (lengths.withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0)))
               .join(lengths.groupBy("queue").agg(F.sum("n").alias("queue_tokens")), "queue").drop("n"))
    # Pack p takes tokens floor(p * quota) to floor((p + 1) * quota) of a queue.
    quota = F.col("queue_tokens") / packs
    edge = lambda p: F.when(p >= packs, F.col("queue_tokens")).otherwise(F.floor(p * quota))
    end = F.col("at") + F.col("doc_tokens")
    # A source with fewer tokens than packs puts one into some of them: those
    # beside each token's place are enough, give or take one for rounding.
    around = lambda first, last: F.sequence(F.greatest(F.lit(0), F.floor(first / quota) - 1),
                                            F.least(F.lit(packs - 1), F.floor(last / quota) + 1))
    near = F.when(quota >= 1, around(F.col("at"), end)).otherwise(F.array_distinct(F.flatten(F.transform(
        F.sequence("at", end - 1), lambda token: around(token + 1, token + 1)))))
    parts = F.filter(F.transform(near, lambda p: F.struct(
        p.alias("pack"), F.greatest("at", edge(p)).alias("low"), F.least(end, edge(p + 1)).alias("high"))),
        lambda x: x["low"] < x["high"])
    dealt = (tokens.join(lengths, ["queue", "part"]).withColumn("at", F.col("before") + F.col("start"))
             .select("queue", "doc_id", "at", "doc_tokens", "ids", F.explode(parts).alias("part"))
             .select("part.pack", "queue", "doc_id", F.col("part.low").alias("at"), 
                     (F.col("part.low") - F.col("at")).alias("start"), "doc_tokens",
                     F.expr(f"substring(ids, cast({width} * (part.low - at) as int) + 1, "
                            f"cast({width} * (part.high - part.low) as int))").alias("ids")))
    return dealt.groupBy("pack").applyInArrow(lambda group: _pack(group, width, window), PIECES)
