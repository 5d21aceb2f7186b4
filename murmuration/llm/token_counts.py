"""Token counts of documents without making their token ids.

A sentence-piece tokenizer with byte-pair merges never joins a character to
the space behind it, so a text's tokens are those of its pre-tokens: runs of
spaces with what follows them. A corpus repeats its pre-tokens over and over.
Here every distinct pre-token goes through the tokenizer once, and only the
number of its pieces is kept. A document's count is the sum, over its
pre-tokens, of frequency times pieces.

The ``FREQUENT`` most frequent pre-tokens cover most of any text. Their counts
are sent to every task, which adds them up document by document. The rest of
each document's pre-token frequencies is joined with the table of counts.
Frequent pre-tokens never reach that join, so no key of it is hot. In text
without spaces a pre-token can be a whole document, so long ones are sent as
hashes.

Odd input: a null text counts as empty and has no tokens. Null, repeated or
equal ids do not matter, as rows are counted one by one. An empty table gives
no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.common import most_frequent, texts, written

#: Pre-tokens whose counts every task holds; bounds what is broadcast.
FREQUENT = 1 << 17
#: Characters up to which they are sent as they are. Hashes hold no space, so they
#: never equal a pre-token.
LONGEST = 64
#: A pre-token begins where a space, or the sign that stands for one, follows
#: another character.
BOUNDARY = "(?<=[^ ▁])(?=[ ▁])"


@lru_cache(maxsize=1)
def _processor(model: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


def _count_pieces(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    encode = _processor(model).encode
    # A single space at the end of a text, which can't be encoded on its own.
    last_space = len(encode("a ")) - len(encode("a"))
    for batch in batches:
        # The tokenizer puts a space before each text, in place of the one cut off here.
        ids = encode([p[1:] for p in batch["pretoken"].to_pylist()], num_threads=1)
        yield pa.RecordBatch.from_arrays([batch["pretoken"], batch["frequency"],
                                          pa.array([len(i) or last_space for i in ids], pa.int64())],
                                         names=["pretoken", "frequency", "pieces"])


def pretoken_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Every distinct ``pretoken`` of the texts with its ``frequency`` in the
    corpus and its number of ``pieces``."""
    spaced = F.concat(F.lit(" "), F.coalesce("text", F.lit("")))
    distinct = (docs.select(F.explode(F.split(spaced, BOUNDARY)).alias("pretoken"))
                .groupBy("pretoken").agg(F.count(F.lit(1)).alias("frequency")))
    return distinct.mapInArrow(lambda it: _count_pieces(it, model),
                               "pretoken string, frequency bigint, pieces bigint")


def _frequencies(batches: Iterator[pa.RecordBatch], frequent: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Each document with the sum over its frequent pre-tokens in ``n_tokens``,
    then a row for each other pre-token with its ``frequency`` in the document."""
    boundary = re.compile(BOUNDARY)
    for batch in batches:
        for at in range(0, len(batch), 1024):
            rows = batch.slice(at, 1024)
            out: list[tuple] = []
            for row, doc_id, text in zip(rows["row"].to_pylist(), rows["doc_id"].to_pylist(), texts(rows["text"])):
                spaced = " " + text.decode()
                if not text:
                    pretokens = []
                elif "  " in spaced or "▁" in spaced:
                    pretokens = boundary.split(spaced)
                else:
                    pretokens = [" " + word for word in spaced[1:].split(" ")]
                total, others = 0, []
                for pretoken, n in Counter(pretokens).items():
                    pieces = frequent.get(pretoken if len(pretoken) <= LONGEST else sha256(pretoken.encode()).hexdigest())
                    if pieces is None:
                        others.append((row, None, None, pretoken, n, 0))
                    else:
                        total += n * pieces
                # A key of its own, as equal ones would all meet in one task.
                out.append((row, doc_id, len(text), f"row {row}", 0, total))
                out += others
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)],
                names=["row", "doc_id", "n_bytes", "pretoken", "frequency", "n_tokens"])


def frequent_pieces(pieces: DataFrame) -> dict[str, int]:
    """The pieces of the most frequent pre-tokens, by pre-token or its hash."""
    key = F.when(F.length("pretoken") <= LONGEST, F.col("pretoken")).otherwise(F.sha2("pretoken", 256))
    top = most_frequent(pieces, "frequency", FREQUENT).select(key.alias("key"), "pieces")
    return {r["key"]: r["pieces"] for r in top.collect()}


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes`` and
    ``n_tokens``, as the sentence-piece ``model`` splits the whole text."""
    pieces = written(pretoken_pieces(docs, model), "pretokens")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(pieces))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       "text")
    parts = rows.mapInArrow(lambda it: _frequencies(it, shared.value),
                            "row bigint, doc_id bigint, n_bytes bigint, pretoken string, frequency bigint, "
                            "n_tokens bigint")
    return (parts.join(pieces.select("pretoken", "pieces"), "pretoken", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                F.sum(F.col("n_tokens") + F.col("frequency") * F.coalesce("pieces", F.lit(0)))
                                .alias("n_tokens"))
            .drop("row"))
