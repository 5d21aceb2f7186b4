"""The corpus operators on small tables with nulls, ties, repeats and no rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from murmuration.llm import (exact_dedup, fixity, packing, pseudo_likelihood, simhash, source_mix, token_counts,
                             token_store, weak_supervision)
from murmuration.llm.common import most_frequent, numbered_rows
from murmuration.session import scratch_path

SCHEMA = "doc_id bigint, text string, source string, row string, doc int"
PROSE = "The cat sat on the mat and looked at the rain that fell on the old town"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(0)
    words = PROSE.split()
    texts = [None, "", " \t\n", PROSE, PROSE, PROSE.replace(" ", "  "), PROSE + "\n", "a b", "word " * 3000]
    texts += [" ".join(draw.choices(words, k=draw.randrange(1, 200))) for _ in range(60)]
    table = [(None if i == 5 else i, text, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, text in enumerate(texts)]
    return table + [table[3], table[3], (4, "other text", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def with_row(docs):
    return numbered_rows(docs).select("row", "doc.doc_id", "doc.text", "doc.source")


@pytest.mark.parametrize("length", [64, 1])  # one hex digit: most digests clash
def test_exact_duplicates_also_under_clashing_digests(docs, rows, length):
    digest = lambda text: F.substring(exact_dedup.content_digest(text), 1, length)
    got = exact_dedup.duplicate_groups(numbered_rows(docs), digest).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join((text or "").split())].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = Counter((r[3], min(g)[3], len(g)) for g in groups.values() for r in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_registry_goes_on_from_its_state(spark):
    folder = scratch_path(spark, "registry-test")
    schema = "digest string, doc_id bigint, n_chars int, row bigint"
    sizes = []
    for n in (1, 2):
        spark.createDataFrame([("d", n, 5, n), (f"only {n}", n, 5, n + 10)], schema).write.mode("append").parquet(
            f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        exact_dedup.start_registry(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        now = exact_dedup.upsert_log.read_current(spark, f"{folder}/out", ["digest"])
        sizes.append({r["digest"]: (r["group_size"], r["stays"]["doc_id"]) for r in now.collect()})
    assert sizes == [{"d": (1, 1), "only 1": (1, 1)}, {"d": (2, 1), "only 1": (1, 1), "only 2": (1, 2)}]


@pytest.mark.parametrize("compared", [1024, 2])  # the second splits buckets down to a few bits
def test_near_duplicates_match_all_comparisons(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(8)]
    prints = {b ^ sum(1 << p for p in draw.sample(range(64), k)) for b in base for k in (0, 1, 1, 2, 2, 3, 4, 5, 6)}
    prints |= {base[0] ^ draw.getrandbits(9) << 20 for _ in range(150)}  # a crowded bucket
    prints = sorted(simhash._signed(p) for p in prints)
    links = simhash._links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 2)
    groups = {p: {p} for p in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    near = {p: {p} for p in prints}
    for of, edges in ((groups, [tuple(r) for r in links.collect()]), (near, pairs)):
        for a, b in edges:
            joined = of[a] | of[b]
            for p in joined:
                of[p] = joined
    assert groups == near and pairs


def test_near_duplicate_groups_of_odd_rows(docs, rows):
    got = simhash.near_duplicate_groups(with_row(docs), 3, 2).collect()
    assert len(got) == len(rows)
    empties = [r for r in got if r.fingerprint == 0]
    assert {r.component_id for r in empties} == {0} and {0, 1, 2} <= {r.doc_id for r in empties}
    assert sum(r.kept for r in got) == len({r.component_id for r in got})


def test_mix_reaches_targets_within_two_passes(docs, rows):
    got = source_mix.mix(with_row(docs)).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for r in got:
        assert abs(taken[r.source] - r.target) <= 0.01 * r.target + 3
        assert r.target <= 2 * r.source_size
    assert abs(sum(taken.values()) - 1.5 * sum(r.size for r in got)) <= 20


def test_mix_gives_tiny_sources_their_target_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCKS", 100)  # blocks of about 2,000 words
    sizes = {"a": 200_000, "b": 1000, "c": 300, "d": 40, "e": 1}
    texts = [(source, min(100, size - at)) for source, size in sizes.items() for at in range(0, size, 100)]
    docs = spark.createDataFrame([(i, "word " * n, source) for i, (source, n) in enumerate(texts)],
                                 "doc_id bigint, text string, source string")
    taken, target = Counter(), {}
    for r in source_mix.mix(with_row(docs)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    for source, size in sizes.items():
        assert abs(taken[source] - target[source]) <= max(1, 0.05 * target[source]), source
    assert {r.source for r in source_mix.mixed_documents(docs).select("source").distinct().collect()} == set(sizes)


@pytest.mark.parametrize("pack", [1 << 22, 40])  # the second gives more packs than some sources have tokens
def test_packing_is_gapless_and_keeps_every_id(docs, rows, monkeypatch, pack):
    monkeypatch.setattr(packing, "PACK", pack)
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 7, "tiny").otherwise(F.col("source")))
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), 1, window=256).collect()
    sequences, documents = defaultdict(list), defaultdict(bytes)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id is not None and p.doc_id > 5:
            documents[p.doc_id] += bytes(p.ids)
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode
    for doc_id, text, *_ in rows:
        if doc_id and doc_id > 5:
            assert np.frombuffer(documents[doc_id], "<u4").tolist() == encode(text, add_special_tokens=False).ids + [1]


def test_token_counts_match_the_tokenizer(docs, rows, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    monkeypatch.setattr(token_counts, "FREQUENT", 3)  # sends most words to the join
    model = tokenizer("piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model).encode
    got = token_counts.count_tokens(docs, model).collect()
    assert Counter(map(tuple, got)) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or ""))) for doc_id, text, *_ in rows)


def test_long_pretokens_are_counted_but_not_sent(spark):
    from sentencepiece import SentencePieceProcessor
    model = tokenizer("piece_bpe_32k.model")
    texts = ["日本語の文" * 500, "日本語の文" * 500, "é" * 63, "é" * 64, "a " + "=" * 300 + " b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sent = token_counts.frequent_pieces(token_counts.pretoken_pieces(docs, model))
    assert len(sent) == 6 and max(map(len, sent)) == 64
    encode = SentencePieceProcessor(model_file=model).encode
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == {
        i: len(encode(text)) for i, text in enumerate(texts)}


def test_token_store_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    path = scratch_path(spark, "store-test")
    token_store.write_tokens(docs, path, tokenizer("word_bpe_49k.json"), 2)
    want, start = Counter(), 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want[doc_id, start, len(ids), zlib.crc32(ids.tobytes())] += 1
        start += len(ids)
    assert Counter(map(tuple, token_store.with_checksum(token_store.read_tokens(spark, path)).collect())) == want


def test_likelihood_prefers_held_out_prose_to_shuffled_words(spark):
    draw = random.Random(2)
    parts = [["the", "a"], ["old", "red", "big"], ["cat", "dog", "bird"], ["sees", "hears"], ["the", "a"], ["man", "sea"]]
    sentence = lambda: [draw.choice(p) for p in parts]
    texts = [" ".join(w for _ in range(60) for w in sentence()) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate([None, "", *texts])), "doc_id bigint, text string")
    vocabulary, frequency, _ = pseudo_likelihood.vocabulary_of(docs)
    net = pseudo_likelihood.train(docs, vocabulary, frequency, rounds=1)
    words = [w for _ in range(60) for w in sentence()]
    mixed = draw.sample(words, len(words))
    fluent, salad = pseudo_likelihood._sums(net, [
        pseudo_likelihood.numbers(" ".join(w).encode(), vocabulary) for w in (words, mixed)])
    assert fluent > salad + 0.2 * len(words)
    scored = {r.doc_id: r for r in pseudo_likelihood.score(docs).collect()}
    assert scored[0].log_likelihood == 0 and scored[1].mean_log_likelihood is None and len(scored) == 122


def test_steps_follow_the_gradient_and_touch_only_words_in_sight():
    draw = np.random.default_rng(2)
    ids = np.array([0, 0, *draw.integers(1, 300, 500), 0, 0], np.int16)
    at = np.flatnonzero(ids)
    net = pseudo_likelihood.fresh_network(np.bincount(ids, minlength=pseudo_likelihood.WORDS).astype(float))
    rows, up = pseudo_likelihood.gradients(net, ids, at)
    assert len(rows) <= 4 * 300 and up["context"].shape == (len(rows), pseudo_likelihood.HIDDEN)
    for name, slope in up.items():
        aim = np.zeros_like(net[name])
        (aim.reshape(-1, pseudo_likelihood.HIDDEN) if name == "context" else aim)[rows if name == "context" else ...] = slope
        length = float(np.sqrt((aim.astype(float) ** 2).sum()))
        ahead, behind = (pseudo_likelihood.log_probabilities(
            net | {name: net[name] + np.float32(side * 0.02 / length) * aim}, ids, at).mean(dtype=float) for side in (1, -1))
        assert (ahead - behind) / 0.04 == pytest.approx(length, rel=0.02)


@pytest.mark.parametrize("common", [1 << 17, 2])  # the second joins most words
def test_likelihood_of_rare_words_follows_their_own_frequency(spark, monkeypatch, common):
    monkeypatch.setattr(pseudo_likelihood, "COMMON", common)
    frequent = [f"w{i}" for i in range(pseudo_likelihood.WORDS - pseudo_likelihood.CLASS - 1)]
    # All rare words end alike and so share a number. One is attested far better.
    rare = {"known-ing": 40, "other-ing": 4, "é-ing": 2, "typo-ing": 1}
    texts = [" ".join(frequent)] * 50 + [w for w, n in rare.items() for _ in range(n)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    vocabulary, frequency, others = pseudo_likelihood.vocabulary_of(docs)
    assert set(vocabulary) == {w.encode() for w in frequent} and frequency[-pseudo_likelihood.CLASS:].max() == 47
    assert {r["word"]: round(math.exp(r["part"]) * 47) for r in others.collect()} == rare
    got = {texts[r.doc_id]: r.log_likelihood for r in pseudo_likelihood.score(docs).collect()}
    for word, n in rare.items():
        assert got["known-ing"] - got[word] == pytest.approx(math.log(40 / n), abs=1e-4)


def test_training_masks_every_word():
    batch = pa.record_batch({"text": ["a b", None, "c", "", "a", "b a c"]})
    start = pseudo_likelihood._packed(pseudo_likelihood.fresh_network(np.ones(pseudo_likelihood.WORDS)))
    (trained,) = pseudo_likelihood._train(iter([batch]), start, {b"a": 1, b"b": 2})
    assert trained["places"].to_pylist() == [7]


def test_audit_finds_changed_missing_and_extra_records(spark):
    records = [(f"a{i % 3}", 100 * i, bytes([i % 251]) * 50) for i in range(400)] + [(None, None, None)]
    other = [r for r in records if r[1] != 700]
    other[20] = (*other[20][:2], b"overwritten")
    other.append(("new", 10_000_000, b"x"))
    table = lambda rows: fixity.merkle_tree(
        spark.createDataFrame(rows, "archive string, offset bigint, record binary"), span=1000, fanout=4)
    got = {(r.archive, r.offset, r.finding) for r in fixity.audit(table(records), table(other), fanout=4).collect()}
    assert got == {("a1", 700, "missing"), (*records[21][:2], "changed"), ("new", 10_000_000, "extra")}
    assert fixity.audit(table(records), table(records), fanout=4).isEmpty()


def test_filters_return_the_documents_columns(docs, rows):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({"".join((r[1] or "").split()) for r in rows})
    good = weak_supervision.keep_good(docs)
    assert good.columns == docs.columns and good.filter("text is null or text = ''").isEmpty()
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and not mixed.isEmpty()
    near = simhash.drop_near_duplicates(docs, 3, 2)
    assert near.columns == docs.columns and near.filter("doc_id = 3").count() == 1


def test_empty_tables(empty, spark):
    assert exact_dedup.duplicate_groups(numbered_rows(empty)).isEmpty()
    assert simhash.near_duplicate_groups(with_row(empty), 3, 2).isEmpty()
    assert source_mix.mix(with_row(empty)).isEmpty()
    assert weak_supervision.keep_good(empty).isEmpty()
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json"), 1).isEmpty()
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).isEmpty()
    assert pseudo_likelihood.score(empty).isEmpty()
    path = scratch_path(spark, "empty-store")
    token_store.write_tokens(empty, path, tokenizer("word_bpe_49k.json"), 2)
    assert token_store.read_tokens(spark, path).isEmpty()


def test_digest_ignores_white_space_only(spark):
    got = spark.createDataFrame([("a b c\n",), (None,)], "text string").select(
        exact_dedup.content_digest("text")).collect()
    assert [r[0] for r in got] == [hashlib.sha256(t.encode()).hexdigest() for t in ("ab c", "")]


@pytest.mark.parametrize("limit", [0, 1, 5, 30, 74, 75, 1000])
def test_most_frequent_rows_by_value(spark, limit):
    values = [1] * 40 + [2] * 20 + [3] * 9 + [1000, 1001, 1001, 1050, 5000, 10**9]
    counts = spark.createDataFrame([(v,) for v in values], "n bigint").repartition(5)
    want = [v for v in values if sum(other >= v for other in values) <= limit]
    assert sorted(r.n for r in most_frequent(counts, "n", limit).collect()) == want
    assert most_frequent(counts.limit(0), "n", limit).isEmpty()


def test_probabilities_sum_to_one():
    net = pseudo_likelihood.fresh_network(np.arange(pseudo_likelihood.WORDS, dtype=float))
    texts = np.zeros((pseudo_likelihood.WORDS, 5), np.int64)
    texts[:, 0], texts[:, 2] = 77, np.arange(pseudo_likelihood.WORDS)
    total = np.exp(pseudo_likelihood.log_probabilities(net, texts.ravel(), np.arange(2, texts.size, 5))).sum()
    assert total == pytest.approx(1, abs=1e-3)
