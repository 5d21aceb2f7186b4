"""Scoring documents by masked pseudo-likelihood.

A small network predicts each word of a text from the two words on either
side of it, as if it were masked. The sum of the log-probabilities of all words
given their surroundings scores the document. Fluent text scores high for its
length; word salad, lists and noise score low.

**Network.** Each of the four surrounding places has its own table of word
vectors. Their sum goes through a tanh layer, and a two-step softmax predicts
first the word's class and then the word within its class. Words are numbered
by frequency. Rare words share numbers by their last letters, and each has the
part of its number's probability that it has of the number's occurrences. These
parts come from a count of every word in the corpus. Each task holds those of the
``COMMON`` most frequent words, and the others are joined.

**Training.** Every partition of the corpus trains a copy of the network in
numpy on its own documents, with each of their words masked once. The copies
are averaged in groups until one is left, which starts the next round on other
documents. So every document takes part, no task holds more than two copies of
the network, and the driver only passes on the average.

Odd input: a null text counts as empty. Texts without words have a score of 0
and no mean. Repeated rows and ids are scored one by one. With no words in the
whole table there is nothing to learn, and the same holds for all rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.common import most_frequent, texts, written

AROUND = (-2, -1, 1, 2)
CLASS = 64               # words in a class, and rare-word numbers
WORDS = CLASS * CLASS    # numbers; 0 stands for what lies outside the text
HIDDEN = 32
COMMON = 1 << 17         # words whose parts every task holds
LONGEST = 64             # bytes of a word that is kept as it is; longer ones are known by a hash
ROUNDS = 2
BATCH = 4096
GATHERED = 16 * BATCH    # words whose order is shuffled for training
RATE = 0.05
AVERAGED = 8             # copies that one task averages
PLACES = 1 << 15         # places that are scored at once
SHAPES = {"context": (len(AROUND), WORDS, HIDDEN), "bias": (HIDDEN,), "classes": (HIDDEN, CLASS),
          "class_bias": (CLASS,), "members": (CLASS, HIDDEN, CLASS), "member_bias": (CLASS, CLASS)}

Network = dict[str, np.ndarray]


def key_of(word: bytes) -> bytes:
    """How tables know a word: long ones are mostly data, and may be common too."""
    return word if len(word) <= LONGEST else hashlib.sha256(word).hexdigest().encode()


def numbers(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """A text's words as numbers, with two zeros at either end."""
    words = text.split()
    known = [vocabulary.get(w) or WORDS - CLASS + sum(w[-2:]) % CLASS for w in words]
    return np.array([0, 0, *known, 0, 0], np.int16)  # which sorts in linear time


def fresh_network(frequency: np.ndarray) -> Network:
    """A network that predicts every word by its frequency alone."""
    random = np.random.default_rng(0)
    net = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
    for name in ("context", "classes", "members"):
        net[name] = random.normal(0, 0.1, SHAPES[name]).astype(np.float32)
    table = frequency.reshape(CLASS, CLASS) + 0.5
    net["class_bias"] = np.log(table.sum(axis=1) / table.sum()).astype(np.float32)
    net["member_bias"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    return net


def _hidden(net: Network, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.tile(net["bias"], (len(at), 1))
    for k, step in enumerate(AROUND):
        total += net["context"][k].take(ids[at + step], axis=0)
    return np.tanh(total, out=total)


def _softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x`` turned into probabilities in place, up to a factor for each row, which is
    returned, and the log-probability of each row's ``chosen`` column."""
    if max(x.max(), -x.min()) > 80:  # whose powers may not fit
        x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), chosen]
    total = np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype)
    return 1 / total, picked - np.log(total)


def _by_class(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order of places by the class of their words, and where each class that occurs stands in it."""
    classes = ids[at] // CLASS
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASS + 1)).tolist()
    return order, [(c, slice(low, high)) for c, (low, high) in enumerate(zip(edges, edges[1:])) if low < high]


def _within_classes(net: Network, hidden: np.ndarray, spans: list[tuple[int, slice]]) -> np.ndarray:
    """The network's output for each word of the class that a place's word is in."""
    out = np.empty((len(hidden), CLASS), np.float32)
    for c, span in spans:
        np.matmul(hidden[span], net["members"][c], out=out[span])
        out[span] += net["member_bias"][c]
    return out


def log_probabilities(net: Network, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each place, given those around it."""
    order, spans = _by_class(ids, at)
    at = at[order]
    hidden, (classes, members) = _hidden(net, ids, at), np.divmod(ids[at], CLASS)
    out = np.empty(len(at), np.float32)
    out[order] = (_softmax(hidden @ net["classes"] + net["class_bias"], classes)[1]
                  + _softmax(_within_classes(net, hidden, spans), members)[1])
    return out


def gradients(net: Network, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, Network]:
    """The gradient of the mean log-probability at the masked places ``at``. Most word
    vectors play no part in it, so that of ``context`` has only some rows, which are returned first."""
    order, spans = _by_class(ids, at)
    at = at[order]
    hidden, (classes, members) = _hidden(net, ids, at), np.divmod(ids[at], CLASS)
    up = {name: np.zeros(SHAPES[name], np.float32) for name in ("members", "member_bias")}
    share, ones = np.float32(1 / len(at)), np.ones(len(at), np.float32)

    def missed(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        x *= (_softmax(x, chosen)[0] * -share)[:, None]
        x[np.arange(len(x)), chosen] += share
        return x

    miss = missed(hidden @ net["classes"] + net["class_bias"], classes)
    up["classes"], up["class_bias"] = hidden.T @ miss, ones @ miss
    back = miss @ net["classes"].T
    inner = missed(_within_classes(net, hidden, spans), members)
    for c, span in spans:
        back[span] += inner[span] @ net["members"][c].T
        np.matmul(hidden[span].T, inner[span], out=up["members"][c])
        np.matmul(ones[span], inner[span], out=up["member_bias"][c])
    back *= 1 - hidden ** 2
    up["bias"] = ones @ back
    around = [ids[at + step] + np.int64(k * WORDS) for k, step in enumerate(AROUND)]
    seen = np.zeros(len(AROUND) * WORDS, bool)
    for words in around:
        seen[words] = True
    row = (np.cumsum(seen) - 1) * HIDDEN
    rows = np.flatnonzero(seen)
    vectors, flat = np.zeros(len(rows) * HIDDEN, np.float32), back.ravel()
    for words in around:  # much faster over one dimension
        np.add.at(vectors, (row[words][:, None] + np.arange(HIDDEN)).ravel(), flat)
    up["context"] = vectors.reshape(-1, HIDDEN)
    return rows, up


def learn(net: Network, squares: Network, ids: np.ndarray, at: np.ndarray, rate: float = RATE) -> None:
    """One step of gradient ascent, smaller for weights that have moved much
    (Adagrad). ``squares`` sums up the squared gradients."""
    rows, up = gradients(net, ids, at)
    for name, g in up.items():
        weights, sums, part = net[name], squares[name], ...
        if name == "context":
            weights, sums, part = weights.reshape(-1, HIDDEN), sums.reshape(-1, HIDDEN), rows
        total = sums[part] + g * g
        sums[part] = total
        weights[part] += np.float32(rate) * g / np.sqrt(total)


def _packed(net: Network) -> bytes:
    return b"".join(net[name].tobytes() for name in SHAPES)


def _unpacked(data: bytes) -> Network:
    flat, net, at = np.frombuffer(data, np.float32), {}, 0
    for name, shape in SHAPES.items():
        net[name] = flat[at:at + math.prod(shape)].reshape(shape).copy()
        at += math.prod(shape)
    return net


NETWORK = "places bigint, network binary"


def _network_row(places: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([places], pa.int64()), pa.array([data], pa.binary())],
                                      names=["places", "network"])


def _train(batches: Iterator[pa.RecordBatch], start: bytes, vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    net, seen, waiting, size = _unpacked(start), 0, [], 0
    random = np.random.default_rng(0)
    squares = {name: np.full(shape, 1e-8, np.float32) for name, shape in SHAPES.items()}

    def step() -> int:
        ids = np.concatenate(waiting)
        at = random.permutation(np.flatnonzero(ids))
        for low in range(0, len(at), BATCH):
            learn(net, squares, ids, at[low:low + BATCH])
        return len(at)

    for batch in batches:
        for text in texts(batch["text"]):
            waiting.append(numbers(text, vocabulary))
            size += len(waiting[-1])
            if size >= GATHERED:
                seen, waiting, size = seen + step(), [], 0
    if waiting:
        seen += step()
    if seen:
        yield _network_row(seen, _packed(net))


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all networks, weighted by the places they were trained on."""
    total, places = None, 0
    for batch in batches:
        for n, data in zip(batch["places"].to_pylist(), batch["network"]):
            net = np.frombuffer(data.as_buffer(), np.float32) * np.float64(n)
            total, places = net if total is None else total + net, places + n
    if places:
        yield _network_row(places, (total / places).astype(np.float32).tobytes())


def vocabulary_of(docs: DataFrame) -> tuple[dict[bytes, int], np.ndarray, DataFrame]:
    """Numbers of the frequent words, how often each number occurs, and a table of
    all other words: ``word`` (see ``key_of``), ``n`` and ``part``, the log-probability of
    the word among those that share its number."""
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    counts = written(docs.select(F.explode(words).alias("word")).filter("word <> ''")
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")
    short = F.octet_length("word") <= LONGEST
    top = sorted(most_frequent(counts.filter(short), "n", WORDS - CLASS - 1).collect(), key=lambda r: (-r["n"], r["word"]))
    # As in numbers(): the sum of the last two bytes.
    ending = F.conv(F.hex(F.substring(F.encode("word", "utf-8"), -2, 2)), 16, 10).cast("int")
    shared = F.pmod(F.shiftright(ending, 8) + ending.bitwiseAND(F.lit(255)), F.lit(CLASS))
    frequency = np.zeros(WORDS)
    for r in counts.groupBy(shared.alias("number")).agg(F.sum("n").alias("n")).collect():
        frequency[WORDS - CLASS + r["number"]] = r["n"]
    vocabulary = {r["word"].encode(): i for i, r in enumerate(top, 1)}
    for (word, i), r in zip(vocabulary.items(), top):
        frequency[i] = r["n"]
        frequency[WORDS - CLASS + sum(word[-2:]) % CLASS] -= r["n"]
    of_number = F.element_at(F.array(*map(F.lit, frequency[-CLASS:].tolist())), shared + 1)
    if top:  # no other short word is as frequent as the last of these
        counts = counts.filter(~short | (F.col("n") < top[-1]["n"]))
    key = F.when(short, F.col("word")).otherwise(F.sha2("word", 256)).alias("word")
    return vocabulary, frequency, counts.select(key, "n", (F.log("n") - F.log(of_number)).alias("part"))


def train(docs: DataFrame, vocabulary: dict[bytes, int], frequency: np.ndarray, rounds: int = ROUNDS) -> Network:
    """A network trained on all of ``docs``, each document in one of the rounds."""
    context = docs.sparkSession.sparkContext
    network = _packed(fresh_network(frequency))
    for number in range(rounds):
        shared = context.broadcast((network, vocabulary))
        part = docs.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        copies = written(part.mapInArrow(lambda it: _train(it, *shared.value), NETWORK), "networks")
        while (left := copies.count()) > 1:
            copies = written(copies.repartition(math.ceil(left / AVERAGED)).mapInArrow(_average, NETWORK), "networks")
        if left:
            network = bytes(copies.first()["network"])
    return _unpacked(network)


def _sums(net: Network, docs: list[np.ndarray]) -> np.ndarray:
    """The summed log-probabilities of each document."""
    ids = np.concatenate(docs)
    at = np.flatnonzero(ids)
    owner = np.repeat(np.arange(len(docs)), [len(d) - 4 for d in docs])
    total = np.zeros(len(docs))
    for low in range(0, len(at), PLACES):
        part = slice(low, low + PLACES)
        total += np.bincount(owner[part], log_probabilities(net, ids, at[part]), len(docs))
    return total


def score(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``log_likelihood`` (summed over all words) and ``mean_log_likelihood``."""
    vocabulary, frequency, others = vocabulary_of(docs)
    common = {r["word"].encode(): r["part"] for r in most_frequent(others, "n", COMMON).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(
        (_packed(train(docs, vocabulary, frequency)), vocabulary, common))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, known, parts = shared.value
        net = _unpacked(data)
        for batch in batches:
            for low in range(0, len(batch), 64):
                rows = batch.slice(low, 64)
                ids, within, rest = [], [], []
                for text in texts(rows["text"]):
                    ids.append(numbers(text, known))
                    words = text.split()
                    rare = [words[i] for i in np.flatnonzero(ids[-1][2:-2] >= WORDS - CLASS).tolist()]
                    if len(max(rare, key=len, default=b"")) > LONGEST:
                        rare = list(map(key_of, rare))
                    found = list(map(parts.get, rare))
                    within.append(math.fsum(filter(None, found)))
                    rest.append([w for w, part in zip(rare, found) if part is None])
                yield pa.RecordBatch.from_arrays(
                    [rows["row"], rows["doc_id"], pa.array([len(i) - 4 for i in ids], pa.int64()),
                     pa.array(_sums(net, ids) + within, pa.float64()),
                     pa.array(rest, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                    names=["row", "doc_id", "n_words", "sum", "rest"])

    rated = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                        "text").mapInArrow(rate, "row bigint, doc_id bigint, n_words bigint, sum double, rest array<string>")
    # The first row of a document holds its sum. Its key is its own, as equal ones would all meet in one task.
    own = F.struct(F.concat(F.lit("row "), "row").alias("word"), "doc_id", "n_words", "sum")
    none = F.lit(None).cast("bigint")
    each = F.transform("rest", lambda w: F.struct(w.alias("word"), none.alias("doc_id"), none.alias("n_words"),
                                                  F.lit(0.0).alias("sum")))
    return (rated.select("row", F.inline(F.concat(F.array(own), each)))
            .join(others.select("word", "part"), "word", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                                F.sum(F.col("sum") + F.coalesce("part", F.lit(0.0))).alias("log_likelihood"))
            .drop("row")
            .withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_words", F.lit(0))))
