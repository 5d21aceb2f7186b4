"""Near-duplicates by SimHash fingerprints, compared bit-sliced.

Every text gets a 64-bit fingerprint: a bit is set when it is set in over
half of the hashes of the text's word shingles. Texts link when their
fingerprints differ in at most ``max_distance`` bits, and a group is
everything that can be reached over links.

**Finding links.** Fingerprints are cut into ``max_distance + 2`` blocks. Two
that link agree in at least two whole blocks, so only fingerprints that share
two blocks are compared. Each such bucket is stored as vertical bit planes,
64 fingerprints to a machine word. One pass over the planes adds up the
distances of a fingerprint to 64 others at once in carry-save counters, and a
word is abandoned as soon as all its distances are too large.

**Large buckets.** Comparing within a bucket takes quadratic time, so a bucket
beyond ``COMPARED`` different fingerprints is split before it is compared: the
bits that its fingerprints don't share yet are cut into blocks in turn, and two
that link again agree in two of them. Buckets with few free bits left hold few
fingerprints, so splitting ends.

Copies cost nothing extra, as links are sought between different fingerprints.

Odd input: a null text counts as empty. Texts without a word have fingerprint
zero and link like any other. A text with fewer words than a shingle has one
shingle of all its words. A null ``doc_id`` never names a group that has
another id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.common import numbered_rows, texts, written
from murmuration.operators.graph import connected_components
from murmuration.operators.skew import join_by_unique_key

SEED = 42
#: Different fingerprints in a bucket that are compared with each other.
COMPARED = 1024
#: Comparisons, each of a fingerprint with 64 others, held in memory at once.
AT_ONCE = 1 << 18
#: Hashes whose bits are unpacked at once.
UNPACKED = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = text.lower().split()  # of bytes: A-Z only, and splits at [ \t\n\v\f\r]
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j - 1], SEED)
                       for i, j in zip(starts, ends[size - 1:])], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), UNPACKED):
        part = hashes[at:at + UNPACKED]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column."""

    @F.arrow_udf("bigint")
    def of(text: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts(text)], pa.int64())

    return of(text)


def _buckets(max_distance: int, shared: int = 0) -> list[int]:
    """Masks of the bits that two linked fingerprints share in some bucket, if
    they share the bits of ``shared`` already."""
    free = [1 << b for b in range(64) if not shared >> b & 1]
    edges = [len(free) * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [sum(free[a:b]) for a, b in zip(edges, edges[1:])]
    return [shared | a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(prints: np.ndarray, bucket: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i < j`` of fingerprints in the same bucket that differ in at
    most ``max_distance`` bits. ``bucket`` is sorted; ``prints`` is unsigned."""
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[first, len(bucket)])
    words = -(-sizes // 64)                                   # machine words per bucket
    word0 = np.cumsum(words) - words
    rank = np.arange(len(bucket)) - np.repeat(first, sizes)   # place within the bucket
    lane = np.repeat(word0, sizes) * 64 + rank
    table = np.zeros(words.sum() * 64, dtype=np.uint64)
    table[lane] = prints
    owner = np.full(len(table), -1)
    owner[lane] = np.arange(len(bucket))
    planes = [np.packbits((table >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view("<u8")
              for b in range(64)]
    unused = np.packbits(owner < 0, bitorder="little").view("<u8")
    # Each fingerprint meets its own word and the later ones of its bucket.
    meets = np.repeat(words, sizes) - rank // 64
    counters = (max_distance + 1).bit_length()
    offset = (1 << counters) - max_distance - 1               # so that max_distance + 1 overflows
    found: list[tuple[np.ndarray, np.ndarray]] = []
    cuts = np.searchsorted(np.cumsum(meets), np.arange(AT_ONCE, meets.sum() + AT_ONCE, AT_ONCE))
    for lo, hi in zip(np.r_[0, cuts + 1], np.minimum(cuts + 1, len(bucket))):
        many = meets[lo:hi]
        who = np.repeat(np.arange(lo, hi), many)
        word = lane[who] // 64 + np.arange(len(who)) - np.repeat(np.cumsum(many) - many, many)
        count = [np.full(len(who), ALL if offset >> k & 1 else 0, dtype=np.uint64) for k in range(counters)]
        over = unused[word].copy()
        for bit in range(64):
            carry = planes[bit][word] ^ (np.uint64(0) - (prints[who] >> np.uint64(bit) & np.uint64(1)))
            for k in range(counters):
                carry, count[k] = carry & count[k], carry ^ count[k]
            over |= carry
            if bit % 8 == 7:
                alive = over != ALL
                who, word, over, count = who[alive], word[alive], over[alive], [c[alive] for c in count]
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, at = np.nonzero(near)
        i, j = who[pair], owner[word[pair] * 64 + at]
        found.append((i[i < j], j[i < j]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _stars(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest one it is connected to by pairs."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within buckets, as a star around the first fingerprint of
    each connected set. For a large bucket, its fingerprints ``a`` come back
    with the bits ``shared`` in each of the smaller buckets that take its place.

    Rows are sorted by bucket. No more than a batch and a bucket that is
    compared are in memory.
    """

    def result(a: np.ndarray, b: np.ndarray | None, shared: np.ndarray | None) -> pa.RecordBatch:
        column = lambda values: pa.nulls(len(a), pa.int64()) if values is None else pa.array(values, pa.int64())
        return pa.RecordBatch.from_arrays([column(a), column(b), column(shared)], names=["a", "b", "shared"])

    def is_large(size: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """With fewer free bits than blocks, a bucket can't be split and needn't be."""
        return (size > COMPARED) & (np.bitwise_count(shared.view(np.uint64)) <= 62 - max_distance)

    def compared(rows: np.ndarray, large: int | None) -> Iterator[pa.RecordBatch]:
        bucket, shared, prints = map(np.ascontiguousarray, rows.T)
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        size = np.diff(np.r_[starts, len(bucket)])
        size = np.repeat(size, size)
        split = is_large(size, shared) | (bucket == large)
        for mask in np.unique(shared[split]).tolist():
            parted = prints[split & (shared == mask)]
            for smaller in _buckets(max_distance, mask % (1 << 64)):
                yield result(parted, None, np.full(len(parted), _signed(smaller)))
        some = (size > 1) & ~split
        if some.any():
            prints = prints[some]
            root = _stars(len(prints), *close_pairs(prints.view(np.uint64), bucket[some], max_distance))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield result(prints[linked], prints[root[linked]], None)

    rows, large = np.zeros((0, 3), np.int64), None
    for batch in batches:
        rows = np.r_[rows, np.column_stack([batch[c].to_numpy() for c in ("bucket", "shared", "fingerprint")])]
        if not len(rows):
            continue
        last, before = rows[-1, 0], large
        whole = np.searchsorted(rows[:, 0], last)  # the last bucket may go on
        if last == large or is_large(len(rows) - whole, rows[-1:, 1].copy())[0]:
            whole, large = len(rows), last
        if whole:
            yield from compared(rows[:whole], before)
            rows = rows[whole:]
    if len(rows):
        yield from compared(rows, large)


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints within
    ``max_distance`` bits of each other, directly or over further links."""
    first = F.array(*[F.lit(_signed(mask)) for mask in _buckets(max_distance)])
    members = prints.select("fingerprint", F.explode(first).alias("shared"))
    links = None
    while links is None or not members.isEmpty():
        bucket = F.xxhash64("shared", F.col("fingerprint").bitwiseAND(F.col("shared")))
        bucketed = (members.select(bucket.alias("bucket"), "shared", "fingerprint")
                    .repartition("bucket").sortWithinPartitions("bucket"))
        compared = written(bucketed.mapInArrow(lambda it: _compare(it, max_distance),
                                               "a bigint, b bigint, shared bigint"), "links")
        found = compared.filter("b is not null").select("a", "b")
        links = found if links is None else links.union(found)
        # Different large buckets may be split into the same smaller one.
        members = compared.filter("shared is not null").select(F.col("a").alias("fingerprint"), "shared").distinct()
    return links


def near_duplicate_groups(rows: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """For each of ``rows`` (``row``, ``doc_id``, ``text``): ``row``, ``doc_id``,
    ``fingerprint``, ``component_id`` (the smallest ``doc_id`` in its group) and
    ``kept`` (true for one row of each group, one that has this id).
    """
    prints = written(rows.select("row", "doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")),
                     "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    different = written(prints.groupBy("fingerprint").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")),
                        "different-fingerprints")
    component = connected_components(_links(different, max_distance))
    grouped = written(different.join(component.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
                      .withColumn("component", F.coalesce("component", "fingerprint")), "grouped-fingerprints")
    names = grouped.groupBy("component").agg(F.min("first").alias("first"),
                                             F.count(F.lit(1)).alias("members"))
    named = written(join_by_unique_key(grouped.drop("first"), names, "component", "members"), "named-fingerprints")
    return (join_by_unique_key(prints, named, "fingerprint", "copies")
            .select("row", "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
                    (F.col("row") == F.col("first.row")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates."""
    rows = numbered_rows(docs)
    kept = near_duplicate_groups(rows.select("row", "doc.doc_id", "doc.text"), shingle, max_distance)
    return rows.join(kept.filter("kept").select("row"), "row", "left_semi").select("doc.*")
