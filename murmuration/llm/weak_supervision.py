"""Quality filtering by rules that vote, instead of rules that must all pass.

Each rule looks at simple measures of a text and votes good, votes bad or
abstains. How far a vote can be trusted is learnt from the corpus itself:
expectation-maximisation over the votes of all documents estimates how often
each rule votes good for good and for bad texts, without any labels (Dawid
and Skene, 1979). A document's posterior probability of being good then
weighs its votes, and documents below ``THRESHOLD`` are rejected.

The corpus enters the estimate as the number of documents with each
combination of votes, of which there are at most three to the number of
rules, however large the corpus is.

Two hard limits stand before the vote: texts of under ten words and texts in
which over a fifth of the words lie in repeated five-word passages fail.

Odd input: a null text has no words and fails, like an empty or blank one. In
an empty table there is nothing to learn from, and the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from murmuration.llm.common import texts

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
#: Frequent short words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to in is that with for der die das und ist von mit zu le la les de des et est que el los en y".split())
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_lower", "n_shouts", "n_function_words")

#: Rules by name: when they vote good, and when they vote bad.
RULES = {
    "length": ("n_words >= 50", "n_words < 20"),
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "capitals": ("n_upper <= 0.15 * n_letters", "n_upper > 0.4 * n_letters"),
    "exclamations": ("n_shouts <= 0.05 * n_words", "n_shouts > 0.25 * n_words"),
    "word length": ("word_chars between 3 * n_words and 9 * n_words",
                    "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "function words": ("n_function_words >= 0.1 * n_words", "n_function_words < 0.02 * n_words"),
    "repeated lines": ("n_dup_lines <= 0.05 * n_lines", "n_dup_lines > 0.3 * n_lines"),
    "repeated passages": ("n_repeat_words <= 0.02 * n_words", "n_repeat_words > 0.1 * n_words"),
}
THRESHOLD = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(ids) - WINDOW + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    order = np.argsort(mixed)
    same = np.flatnonzero(mixed[order][1:] == mixed[order][:-1])
    if not len(same):
        return 0
    # Equal windows have equal hashes; the words themselves decide.
    maybe = np.unique(order[np.r_[same, same + 1]]).tolist()
    seen = Counter(tuple(words[i:i + WINDOW]) for i in maybe)
    inside = np.zeros(len(words) + 1, np.int64)
    for i in maybe:
        if seen[tuple(words[i:i + WINDOW])] > 1:
            inside[i] += 1
            inside[i + WINDOW if i + WINDOW < len(inside) else -1] -= 1
    return int((np.cumsum(inside)[:-1] > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    without = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.decode()) - without(WHITE_SPACE), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            without(UPPER), without(LOWER), text.count(b"!"), sum(map(FUNCTION_WORDS.__contains__, words)))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    rows = np.array([measure(t) for t in texts(text)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def votes() -> Column:
    """One character for each rule: + good, - bad, 0 abstains."""
    return F.concat(*[F.when(F.expr(bad), "-").when(F.expr(good), "+").otherwise("0")
                      for good, bad in RULES.values()])


def assessed(text: DataFrame) -> DataFrame:
    """``text`` (columns ``key`` and ``text``) with measures and votes instead
    of the text."""
    # Declared as not deterministic, so that Spark runs it once for each row.
    return (text.select("key", measures.asNondeterministic()("text").alias("m")).select("key", "m.*")
            .withColumn("n_letters", F.col("n_upper") + F.col("n_lower")).withColumn("votes", votes())
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


@dataclass(frozen=True)
class VoteModel:
    """``prior``: share of good documents. ``good[j]`` and ``bad[j]``: how often
    rule j, when it votes, votes good for good and for bad documents."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]

    def log_odds(self, rule: int, vote: str) -> float:
        g, b = self.good[rule], self.bad[rule]
        return {"+": math.log(g / b), "-": math.log((1 - g) / (1 - b)), "0": 0.0}[vote]

    def posterior(self, votes: str) -> float:
        odds = math.log(self.prior / (1 - self.prior)) + sum(
            self.log_odds(j, v) for j, v in enumerate(votes))
        return 1 / (1 + math.exp(-odds))

    def posterior_column(self) -> Column:
        """``posterior`` of the column ``votes``, as a Spark expression."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for j in range(len(self.good)):
            vote = F.substring("votes", j + 1, 1)
            odds = odds + (F.when(vote == "+", self.log_odds(j, "+"))
                           .when(vote == "-", self.log_odds(j, "-")).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_votes(counts: dict[str, int], rounds: int = 200, tolerance: float = 1e-7) -> VoteModel:
    """Estimate the rules' accuracies from the number of documents with each
    combination of votes. Starts from the belief that a bad vote means a bad
    document."""
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    plus = np.array([[v == "+" for v in p] for p in patterns], float).reshape(len(n), len(RULES))
    minus = np.array([[v == "-" for v in p] for p in patterns], float).reshape(len(n), len(RULES))
    p = np.where(minus.any(axis=1), 0.1, 0.95)
    model = VoteModel(0.5, (0.5,) * len(RULES), (0.5,) * len(RULES))
    for _ in range(rounds if len(n) else 0):
        share = lambda w: (w @ plus + 0.5) / (w @ (plus + minus) + 1)  # half a vote for either side
        model = VoteModel(float(np.clip((n @ p + 1) / (n.sum() + 2), 1e-6, 1 - 1e-6)),
                          tuple(share(n * p).tolist()), tuple(share(n * (1 - p)).tolist()))
        new = np.array([model.posterior(x) for x in patterns])
        if np.abs(new - p).max() < tolerance:
            break
        p = new
    return model


def quality(docs: DataFrame, key: Column) -> DataFrame:
    """For each of ``docs``: ``key``, the measures, ``votes``, ``base_failed``,
    ``posterior`` and ``kept``. ``key`` is any expression over ``docs``."""
    rated = assessed(docs.select(key.alias("key"), "text"))
    model = fit_votes({r["votes"]: r["n"] for r in
                       rated.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()})
    return (rated.withColumn("posterior", model.posterior_column())
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= THRESHOLD)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns."""
    return quality(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns])).filter("kept").select("key.*")
