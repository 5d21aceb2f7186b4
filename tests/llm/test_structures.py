"""Repeating passages, conversation prefixes and the quality classifier against
brute force and held-out texts. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.llm import periodic_runs, prefix_trie, quality_classifier


def runs_by_comparison(words):
    """Every run, from comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // periodic_runs.TURNS + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            known = any((start, length) == run[:2] for run in found)
            if length >= max(periodic_runs.LEAST, periodic_runs.TURNS * period) and not known:
                found.append((start, length, period))
            i += 1
    return sorted(found)


def looping_words(draw):
    words = []
    while len(words) < draw.randrange(160):
        passage = [b"%d" % draw.randrange(3) for _ in range(draw.randrange(1, 14))]
        words += (passage * draw.randrange(1, 30))[:draw.randrange(1, 90)]
    return words


def test_runs_match_comparison_at_every_distance():
    draw = random.Random(5)
    batches = [[looping_words(draw) for _ in range(draw.randrange(1, 5))] for _ in range(400)]
    for documents in batches:
        assert periodic_runs.runs_of_texts(documents) == [runs_by_comparison(words) for words in documents]


def test_long_text_of_one_passage():
    words = [b"a", b"b", b"a", b"c"] * 50_000 + [b"end"]
    found = periodic_runs.runs_of_texts([[], words])
    assert found == [[], [(0, 200_000, 4)]]
    assert periodic_runs.collapsed(words, found[1]) == b"a b a c end"


def test_runs_of_odd_texts(spark):
    loop = "so it goes " * 10
    table = [(0, None), (1, ""), (2, " \t\n"), (3, loop), (3, loop), (4, "x " * 23), (None, "x y " * 24)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    got = docs.select("doc_id", periodic_runs.find_runs("text").alias("f")).select("doc_id", "f.*").collect()
    want = [(0, [], 0, ""), (1, [], 0, ""), (2, [], 0, ""), (3, [(0, 30, 3)], 30, "so it goes"),
            (3, [(0, 30, 3)], 30, "so it goes"), (4, [], 23, " ".join("x" * 23)), (None, [(0, 24, 1)], 24, "x y")]
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.n_words, r.collapsed) for r in got] == want
    assert docs.limit(0).select(periodic_runs.find_runs("text")).collect() == []


def trie_by_prefixes(conversations):
    """The trie's rows, from every prefix of every conversation (id to turns)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    joined = lambda prefix: ",".join(map(str, sorted(ends[prefix]))).encode()
    return Counter((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), children[prefix],
                    leaves[prefix], saved[prefix], hashlib.sha256(joined(prefix)).hexdigest())
                   for prefix, ids in members.items())


@pytest.mark.parametrize("longest", [3, 50])  # within one block of turns, and over several
def test_trie_matches_all_prefixes(spark, longest):
    draw = random.Random(longest)
    conversations = {}
    for conv_id in range(0, 200_000, 4000):
        earlier = list(draw.choice(list(conversations.values()))) if conversations else []
        more = [(draw.choice(["", "user"]), draw.choice(["x", "yy", "é"])) for _ in range(draw.randrange(longest))]
        conversations[conv_id] = earlier[:draw.randrange(len(earlier) + 1)] + more
    conversations |= {conv_id: [("user", "x"), ("", "yy")] for conv_id in range(1, 40)}  # many equal ones
    rows = [(c, None if i == 0 else i, role or None, text, "extra") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string")
    members = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id bigint")
    got = prefix_trie.prefix_trie(turns, members).collect()
    assert Counter(map(tuple, got)) == trie_by_prefixes(conversations)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns).collect() == []


def test_classifier_separates_held_out_texts(spark):
    draw = random.Random(2)
    words = "the old town lies by a river and its people like the rain that falls on it in May".split()
    prose = lambda: " ".join(draw.choices(words, k=draw.randrange(20, 200))).capitalize() + "."
    junk = lambda: " ".join(w.upper() + draw.choice(["!!", "###", "$"]) for w in draw.choices(words, k=80))
    table = [(i, prose() if i % 3 else junk()) for i in range(400)]
    docs = spark.createDataFrame(table + [(400, None), (401, ""), (None, "x" * 100_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None), (6, 7), (999, 1), (None, 0)],
                                   "doc_id bigint, quality int")
    got = quality_classifier.score(docs, labels, F.col("doc_id") < 200).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out]) > 0.97
    # With labels of one class only, nothing can be told apart.
    got = quality_classifier.score(docs, labels.filter("quality = 1").limit(8), F.lit(True)).collect()
    assert {round(r.score, 9) for r in got} == {0.9}
    assert quality_classifier.score(docs.limit(0), labels, F.lit(True)).collect() == []


def test_log_density_is_that_of_a_normal_distribution():
    d = len(quality_classifier.STATISTICS)
    draw = np.random.default_rng(0)
    rows = [draw.normal(size=(n, d)) @ draw.normal(size=(d, d)) for n in (60, 80)]
    moments = np.array([np.c_[np.ones(len(x)), x].T @ np.c_[np.ones(len(x)), x] for x in rows])
    classifier = quality_classifier.fit(moments)
    spread = np.concatenate(rows).std(axis=0)
    x = draw.normal(size=(5, d))
    densities = []
    for part, data in zip((61 / 142, 81 / 142), rows):
        covariance = quality_classifier.shrunk(np.cov(data.T, bias=True) / np.outer(spread, spread), len(data))
        away = (x - data.mean(axis=0)) / spread
        densities.append(np.log(part) - 0.5 * np.linalg.slogdet(covariance)[1]
                         - 0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away))
    assert np.allclose(classifier.score(x), 1 / (1 + np.exp(densities[0] - densities[1])), atol=1e-5)
