"""A quality classifier learnt from labelled documents.

Every text is described by a few statistics that don't depend on its language:
lengths, shares of kinds of characters, repetition and entropy. Shares and counts
are transformed so that their spread is about even. Each class then gets a
normal distribution with a covariance of its own, which makes the border between
the classes quadratic (regularised discriminant analysis, Friedman, 1989). A
covariance is shrunk towards equal, independent spreads, and the amount of
shrinkage follows from the covariance and the number of documents (Chen, Wiesel
and Hero, 2010). A document's score is the probability of the good class, from
the difference of its log-densities. Covariances are factorised once.

The classes enter as sums over all labelled documents, so any number of labels
is used and only a few hundred numbers reach Spark's driver.

Odd input: a null text counts as empty. Labels other than 0 and 1, and labels
of unknown documents, are ignored; a repeated label counts as often as it
stands. If a class has no labelled document, every document gets the
same score, the share of good labels with one label of each class added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from murmuration.llm.common import texts, written

STATISTICS = ("words", "word length", "different words", "commonest word", "repeated lines", "capitals", "digits",
              "full stops and commas", "other marks", "white space", "other bytes", "entropy of bytes",
              "words that end in a mark")
#: The least part of a covariance that is replaced by equal, independent spreads.
LEAST_SHRINKAGE = 0.01


def _kinds() -> np.ndarray:
    """The column of ``STATISTICS`` that each byte value counts for; 0 for none."""
    kind = np.zeros(256, np.int64)
    for name, chars in {"capitals": range(65, 91), "digits": range(48, 58), "full stops and commas": b".,",
                        "other marks": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"],
                        "white space": b" \t\n\v\f\r", "other bytes": range(128, 256)}.items():
        kind[list(chars)] = STATISTICS.index(name)
    return kind


KINDS = _kinds()
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,")


def statistics(text: bytes) -> list[float]:
    """``STATISTICS`` of one text, transformed: logarithms of counts, and arc
    sines of the roots of shares."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = np.bincount(KINDS, weights=bytes_seen, minlength=len(STATISTICS)) / size
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share[2] = len(seen) / n
    share[3] = max(seen.values(), default=0) / n
    share[4] = (len(lines) - len(set(lines))) / max(len(lines), 1)
    share[12] = sum(times for word, times in seen.items() if word[-1] in MARKS) / n
    out = np.arcsin(np.sqrt(share))
    present = bytes_seen[bytes_seen > 0] / size
    out[0] = math.log1p(len(words))
    out[1] = math.log1p(sum(map(len, words)) / n)
    out[11] = -float(present @ np.log2(present))
    return out.tolist()


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    return pa.array([statistics(t) for t in texts(text)], pa.list_(pa.float64()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class the number of rows, their sum, and the sum of the products
    of each two statistics, one value a row."""
    d = len(STATISTICS)
    total = np.zeros((2, d + 1, d + 1))
    for batch in batches:
        x = np.c_[np.ones(batch.num_rows), _matrix(batch["statistics"])]
        good = batch["quality"].to_numpy() == 1
        total += [x[~good].T @ x[~good], x[good].T @ x[good]]
    yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])


@dataclass(frozen=True)
class NormalClass:
    """``whiten`` turns a document's distance from ``mean`` into independent
    values of spread 1; ``level`` is the log-density there, with the prior."""

    mean: np.ndarray
    whiten: np.ndarray
    level: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.level - 0.5 * np.square((x - self.mean) @ self.whiten).sum(axis=1)


def shrunk(covariance: np.ndarray, n: float) -> np.ndarray:
    """``covariance`` of ``n`` rows, mixed with equal, independent spreads."""
    d = len(covariance)
    square, trace = float((covariance ** 2).sum()), float(np.trace(covariance))
    away = (n + 1 - 2 / d) * (square - trace ** 2 / d)
    part = ((1 - 2 / d) * square + trace ** 2) / away if away > 0 else 1.0
    part = min(1.0, max(LEAST_SHRINKAGE, part))
    return (1 - part) * covariance + part * trace / d * np.eye(d)


@dataclass(frozen=True)
class Classifier:
    """``classes``: the bad and the good one, or none if one has no documents.
    ``share``: of good labels, with one label of each class added."""

    share: float
    classes: tuple[NormalClass, ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that documents with the statistics ``x`` are good."""
        if not self.classes:
            return np.full(len(x), self.share)
        bad, good = (c.log_density(x) for c in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit(moments: np.ndarray) -> Classifier:
    """The classifier from the sums of ``_moments``, of the bad class first."""
    n = moments[:, 0, 0]
    share = float((n[1] + 1) / (n.sum() + 2))
    if not n.all():
        return Classifier(share, ())
    mean = moments[:, 0, 1:] / n[:, None]
    covariance = moments[:, 1:, 1:] / n[:, None, None] - mean[:, :, None] * mean[:, None, :]
    # Statistics have different units. They are measured by their spread in all
    # documents, so that shrinking treats them alike.
    overall = moments[:, 0, 1:].sum(0) / n.sum()
    spread = np.sqrt(np.maximum(np.diag(moments[:, 1:, 1:].sum(0)) / n.sum() - overall ** 2, 1e-6))
    classes = []
    for k, prior in enumerate((1 - share, share)):
        scaled = shrunk(covariance[k] / np.outer(spread, spread) + 1e-9 * np.eye(len(spread)), n[k])
        factor = np.linalg.cholesky(scaled)
        whiten = np.linalg.inv(factor).T / spread[:, None]
        classes.append(NormalClass(mean[k], whiten, math.log(prior) - float(np.log(np.diag(factor)).sum())))
    return Classifier(share, tuple(classes))


def score(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of all ``docs``
    (``doc_id``, ``text``). ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    ``learn_from`` is a condition on ``doc_id`` that says which labels may be used."""
    described = written(docs.select("doc_id", text_statistics("text").alias("statistics")), "statistics")
    known = labels.filter(learn_from & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    moments = (described.join(known, "doc_id").select("statistics", "quality")
               .mapInArrow(_moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")))
    d = len(STATISTICS) + 1
    sums = np.zeros(2 * d * d)
    for place, value in moments.collect():
        sums[place] = value
    classifier = fit(sums.reshape(2, d, d))

    @F.arrow_udf(DoubleType())
    def scored(statistics: pa.Array) -> pa.Array:
        return pa.array(classifier.score(_matrix(statistics)))

    return described.select("doc_id", scored("statistics").alias("score"))
