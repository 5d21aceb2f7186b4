"""Measures, spans, fingerprints, tokens and windows of small texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from murmuration.llm import packing, pretokens, private_data, simhash, weak_supervision

WORDS = "the of and Öl, naïve it's 3.5 don't  x\n\ny <|endoftext|> tab\t ! ,. é . a, 日本語 ABC".split(" ")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("kind, name", [(pretokens.ByteLevelEncoder, "byte_bpe_50k.json"),
                                        (pretokens.WordEncoder, "word_bpe_49k.json")])
def test_chunks_give_the_ids_of_the_whole_text(kind, name):
    encoder, draw = kind(tokenizer(name)), random.Random(0)
    encoder_size = pretokens.REMEMBERED
    for n in range(400):
        text = " ".join(draw.choices(WORDS, k=draw.randrange(12)))
        if n == 200:
            encoder.size = encoder_size + 1  # begins a new generation
        got = np.frombuffer(encoder.encode(text), encoder.type).tolist()
        assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", ["a" + " " * 500_000 + "b", "\n" * 500_000, "ab" * 100_000, "\x00\x7f\xad\u0378\U0010ffff"],
                         ids=["spaces", "line breaks", "one word", "rare characters"])
def test_byte_level_ids_of_odd_texts(text):
    encoder = pretokens.ByteLevelEncoder(tokenizer("byte_bpe_50k.json"))
    got = np.frombuffer(encoder.encode(text), encoder.type).tolist()
    assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids


# The identifiers below are made up for the test.
@pytest.mark.parametrize("text, kind, found", [
    ("write to jo.doe (at) example (dot) com now", "email", "jo.doe (at) example (dot) com"),
    ("jo at example dot com", "email", "jo at example dot com"),
    ("jо@exаmple.com", "email", "jо@exаmple.com"),
    ("call plus four four two zero seven nine four six zero one", "phone",
     "plus four four two zero seven nine four six zero one"),
    ("host one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ("card ４１１１ １１１１ １１１１ １１１１", "card", "４１１１ １１１１ １１１１ １１１１"),
    ("call plus 44 20 7946 0958", "phone", "plus 44 20 7946 0958"),
    ("call plus four (20) 7946 0958", "phone", "plus four (20) 7946 0958"),
    ("call +44 (zero) 20 7946 0958", "phone", "+44 (zero) 20 7946 0958"),
    ("4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
    ("four 111 1111 1111 1111", "card", "four 111 1111 1111 1111"),
    ("host one.nine.two.one", "ip", "one.nine.two.one"),
    ("host ten.1 or 10.0.0.ſix", "ip", "10.0.0.ſix"),
    ("jo@example dot com", "email", "jo@example dot com"),
    ("jo[at]example.com", "email", "jo[at]example.com"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    assert [(k, text[s:e], d) for k, s, e, d in private_data.personal_data(text)] == [(kind, found, True)]


def test_no_disguise_is_passed_over(monkeypatch):
    draw = random.Random(3)
    parts = ["plus", "+", "one", "Four", "zero", "44", "7", "4111", "0958", "at", "(at)", "dot", "<dot>", "jo", "@",
             "example", "com", "word"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", " ", " ", "-", ".", " (", ") ", "\n"])
                     for _ in range(draw.randrange(3, 16))) for _ in range(40_000)]
    found = [private_data.personal_data(t) for t in texts]
    monkeypatch.setattr(private_data, "_CUE", re.compile(""))  # looks for disguises in every text
    assert found == [private_data.personal_data(t) for t in texts]


def test_plain_prose_and_failing_numbers_have_no_spans():
    for text in ("", "We met at noon.Then he looked at polka dot dresses, one or two", "300.1.1.1",
                 "4111 1111 1111 1112", "+1 (2", "a@b", "9" * 5000):
        assert private_data.personal_data(text) == []


def test_open_spans_stay_beside_disguised_ones():
    text = "jo@example.com or +1 (555) 010-0000, ann [at] example.org"
    assert [(text[s:e], d) for _, s, e, d in private_data.personal_data(text)] == [
        ("jo@example.com", False), ("ann [at] example.org", True), ("+1 (555) 010-0000", False)]


def test_repeated_words_match_a_count_of_all_windows():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(60))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        many = Counter(windows)
        inside = {j for i, w in enumerate(windows) if many[w] > 1 for j in range(i, i + 5)}
        assert weak_supervision.repeated_words(words) == len(inside)


def test_votes_separate_good_from_bad_without_labels():
    n = len(weak_supervision.RULES)
    model = weak_supervision.fit_votes({"+" * n: 900, "-" + "+" * (n - 1): 40, "--" + "+" * (n - 2): 60, "0" * n: 10})
    assert model.posterior("+" * n) > 0.9 > 0.5 > model.posterior("--" + "+" * (n - 2))
    assert 0 < weak_supervision.fit_votes({}).posterior("+" * n) < 1


def test_close_pairs_match_all_comparisons():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(sum(1 << int(b) for b in draw.integers(0, 64, k)))
                                       for k in (0, 1, 2, 2, 3, 3, 4) for _ in range(5)]))
    bucket = np.sort(draw.integers(0, 3, len(prints)))
    for distance in (0, 2, 4):
        want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                if bucket[i] == bucket[j] and bin(int(prints[i] ^ prints[j])).count("1") <= distance}
        got = simhash.close_pairs(prints, bucket, distance)
        assert set(zip(*(side.tolist() for side in got))) == want


def test_windows_hold_each_source_in_proportion():
    queues, window = [10_000, 5_000, 1, 777, 0], 64
    total, taken, sizes = sum(queues), Counter(), Counter()
    for sequence, queue, n in packing.fill_windows(queues, window):
        taken[queue] += n
        sizes[sequence] += n
        if sizes[sequence] == window:
            for q, size in enumerate(queues):
                assert abs(taken[q] - size * (sequence + 1) * window / total) < 2
    assert [taken[q] for q in range(len(queues))] == queues
    assert all(n & (n - 1) == 0 for n in sizes.values())
