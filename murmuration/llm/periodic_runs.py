"""Passages that repeat themselves over and over, found in whole texts.

A run is a stretch of words in which every word equals the one ``period`` words
before it, and which no neighbouring word prolongs. Here a run has at least
``LEAST`` words and holds its period ``TURNS`` times or more: a looping
generator, a stuck crawler, a table of equal rows. A text is collapsed by
keeping the first period of each run.

Runs are found through squares, passages that stand twice in a row (Stoye and
Gusfield, 2002), over a suffix array with its lengths of common prefixes
(Abouelhoda, Kurtz and Ohlebusch, 2004). All suffixes that begin with the same
``depth`` words lie side by side in the array. Where such an interval falls into
two parts that go on differently, each suffix ``i`` of the smaller part asks
whether the suffix ``depth`` words after or before it lies in the other part. If
so, the two make a square that cannot move to the right. Moved to the left as
far as it goes, it is the whole run. Each word is asked for at most log2(n) times.

In a run of 24 words or more, each 16 words in a row are found twice. Only the
passages made of such words enter the suffix array, which leaves out most prose.

Odd input: a null text counts as empty, and a text without words has no runs. A
text is handled in one task, in memory in proportion to its own length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from murmuration.llm.common import texts

LEAST = 24
TURNS = 3
#: A run's words agree with those one period on, over this many words at least.
SHARED = LEAST - LEAST // TURNS
#: Texts are handled together until they have this many words.
WORDS_AT_ONCE = 1 << 18
#: Suffixes that are asked for their neighbour at a time.
ASKED_AT_ONCE = 1 << 20

Run = tuple[int, int, int]  # start, length, period


def repeated_passages(ids: np.ndarray) -> np.ndarray:
    """Which words lie in ``SHARED`` words in a row that are found twice. Clashing
    hashes may mark more words, never fewer."""
    inside = np.zeros(len(ids) + 1, np.int64)
    if len(ids) > SHARED:
        mixed = np.zeros(len(ids) - SHARED + 1, np.uint64)
        for k in range(SHARED):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(mixed)].astype(np.uint64)
        order = np.argsort(mixed)
        same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
        found = np.unique(order[np.r_[same, same + 1]])
        np.add.at(inside, found, 1)
        np.add.at(inside, found + SHARED, -1)
    return np.cumsum(inside)[:-1] > 0


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the place of each suffix in that order. Sorts
    by one word, then by two, four and so on."""
    place = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        key = place * (len(ids) + 1)
        key[:-step] += place[step:] + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.r_[0, np.cumsum(ranked[1:] != ranked[:-1])]
        if place[order[-1]] == len(ids) - 1:
            return order, place
        step *= 2


def common_prefixes(ids: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in the array. The next
    suffix of the text shares at most one word less, so the text is read once."""
    words, before = ids.tolist() + [-1], np.r_[-1, order[:-1]][place].tolist()
    shared, length = [], 0
    for i, j in enumerate(before):
        if j < 0:
            length = 0
        else:
            last = len(before) - max(i, j)
            while length < last and words[i + length] == words[j + length]:
                length += 1
        shared.append(length)
        length = max(length - 1, 0)
    return np.array(shared, np.int64)[order]


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border in the suffix array, where the suffixes begin and end that
    share at least as many words as the two beside the border."""
    first, last, open_borders = [0] * len(shared), [len(shared)] * len(shared), [0]
    values = shared.tolist()
    values[0] = -1
    for border in range(1, len(values)):
        value = values[border]
        while values[open_borders[-1]] > value:
            last[open_borders.pop()] = border
        first[border] = open_borders[-1]
        open_borders.append(border)
    return np.array(first), np.array(last)


def squares(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of the squares that cannot move to the right and may
    belong to a run."""
    order, place = suffix_array(ids)
    depth = common_prefixes(ids, order, place)
    first, last = intervals(depth)
    borders = np.flatnonzero(depth > 0)
    left_smaller = borders - first[borders] <= last[borders] - borders
    begin = np.where(left_smaller, first[borders], borders)
    size = np.where(left_smaller, borders, last[borders]) - begin
    low = np.where(left_smaller, borders, first[borders])     # the other part
    high = np.where(left_smaller, last[borders], borders)
    total = np.cumsum(size)
    at = 0
    while at < len(borders):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + ASKED_AT_ONCE)))
        n = size[at:to]
        asked = np.repeat(np.arange(at, to), n)
        suffix = order[np.repeat(begin[at:to] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        period = depth[borders[asked]]
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(ids))
            rank = place[np.where(inside, partner, 0)]
            found = inside & (rank >= low[asked]) & (rank < high[asked])
            start, q = np.minimum(suffix, partner)[found], period[found]
            # The words that a run needs to the left of its last square.
            more = np.maximum(LEAST, TURNS * q) - 2 * q
            fits = start >= more
            start, q, more = start[fits], q[fits], more[fits]
            same = (ids[start - 1] == ids[start - 1 + q]) & (ids[start - more] == ids[start - more + q])
            yield start[same], q[same]
        at = to


def moved_left(ids: np.ndarray, start: int, period: int) -> int:
    """Where the run begins that ends with the square at ``start``."""
    step = 32
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(ids[low:start] != ids[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def runs(ids: np.ndarray) -> list[Run]:
    """All runs of a sequence of numbers, by start and then period."""
    inside = repeated_passages(ids)
    if not inside.any():
        return []
    # Each passage with the word after it, which is replaced by one of its own.
    at = np.flatnonzero(inside | np.r_[False, inside[:-1]])
    kept = np.where(inside[at], ids[at], ids.max() + 1 + np.arange(len(at)))
    found = [np.concatenate(part) for part in zip(*squares(kept))]
    if not found:
        return []
    by_end = defaultdict(list)
    start, period = found
    for i in np.lexsort((period, start + 2 * period)).tolist():
        first, q = int(start[i]), int(period[i])
        same_end = by_end[first + 2 * q]
        # A multiple of a period that is known already makes the same run.
        if any(q % known == 0 and begin <= first for begin, known in same_end):
            continue
        begin = moved_left(kept, first, q)
        if first + 2 * q - begin >= max(LEAST, TURNS * q):
            same_end.append((begin, q))
    return sorted((int(at[begin]), end - begin, q) for end, same_end in by_end.items() for begin, q in same_end)


def runs_of_texts(documents: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each document, given as its words. Words of different
    documents get different numbers, so no run crosses a border."""
    numbers, ids = count(), []
    for words in documents:
        number = defaultdict(numbers.__next__)
        ids.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    ends = np.cumsum([len(words) for words in documents])
    found = [[] for _ in documents]
    for start, length, period in runs(np.concatenate(ids)):
        document = int(np.searchsorted(ends, start, "right"))
        found[document].append((start - int(ends[document]) + len(documents[document]), length, period))
    return found


def collapsed(words: list[bytes], found: list[Run]) -> bytes:
    """The words joined by spaces, with one period left of each run."""
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def _in_batches(column: pa.Array) -> Iterator[list[list[bytes]]]:
    batch, size = [], 0
    for text in texts(column):
        batch.append(text.split())
        size += len(batch[-1])
        if size >= WORDS_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


@F.arrow_udf(StructType().add("runs", ArrayType(RUN)).add("n_words", LongType()).add("collapsed", StringType()))
def find_runs(text: pa.Array) -> pa.Array:
    """The runs of a text in words, its number of words, and the collapsed text."""
    out_runs, out_words, out_text = [], [], []
    for documents in _in_batches(text):
        for words, found in zip(documents, runs_of_texts(documents)):
            out_runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            out_words.append(len(words))
            out_text.append(collapsed(words, found))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array(out_runs, pa.list_(run)), pa.array(out_words, pa.int64()),
         pa.array(out_text, pa.binary()).cast(pa.string())], names=["runs", "n_words", "collapsed"])
