"""Token ids of whole texts, put together from the ids of their chunks.

Natural text repeats a limited stock of words, and a tokenizer that splits a
text into words first gives a word the same ids wherever it stands. Texts are
cut where their tokenizer never joins what lies on either side, the
``tokenizers`` library is asked once for each new chunk, and its answer is
remembered. Plain words go straight to the tokenizer's model, without the steps
that normalise and split a text. Byte-level tokenizers are faster still with
``tiktoken``, which gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Bytes of chunks and ids after which a new generation of them begins. Two
#: generations are remembered.
REMEMBERED = 72 << 20
#: Lower-case letters of ASCII and Latin-1, as ranges.
LOWER = "a-zß-öø-ÿ"
#: ASCII punctuation but for the apostrophe, which may begin a word's ending.
MARKS = "[!-&(-/:-@[-`{-~]*"


class _Encoder:
    #: Words of Latin letters, which the tokenizer takes as they are, and the
    #: signs between them, which are words of their own. Each group is a word.
    plain: re.Pattern

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Every id as it is stored.
        self.stored = [i.to_bytes(self.type.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        byte_signs = ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {ord(c): byte_signs.pre_tokenize_str(c)[0][0] for c in " \n" + bytes(range(0xC0, 0x100)).decode("latin-1")}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def chunks(self, text: str) -> list[str]:
        raise NotImplementedError

    def _word(self, word: str) -> bytes:
        if word.isascii():  # the same, but faster
            signs = word.replace(" ", self.signs[ord(" ")]).replace("\n", self.signs[ord("\n")])
        else:
            signs = word.translate(self.signs)
        stored = self.stored
        return b"".join([stored[token.id] for token in self.model.tokenize(signs)])

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """The ids of chunks that are not in the present generation."""
        found, others = {}, []
        for chunk in chunks:
            if (ids := self.older.get(chunk)) is not None:
                found[chunk] = ids
            elif match := self.plain.fullmatch(chunk):
                if match.end(1) == len(chunk):
                    found[chunk] = self._word(chunk)
                    continue
                parts = [part for part in match.groups() if part]
                for part in parts:
                    if part not in found:
                        found[part] = self.known.get(part) or self.older.get(part) or self._word(part)
                found[chunk] = b"".join([found[part] for part in parts])
            else:
                others.append(chunk)
        asked = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        return found | {chunk: np.array(e.ids, self.type).tobytes() for chunk, e in zip(others, asked)}

    def encode(self, text: str) -> bytes:
        """The text's ids, as little-endian numbers of ``self.type``."""
        chunks = self.chunks(text)
        ids = list(map(self.known.get, chunks))
        if None in ids:
            found = self._learn({chunk for chunk, known in zip(chunks, ids) if known is None})
            ids = [found[chunk] if known is None else known for chunk, known in zip(chunks, ids)]
            if self.size > REMEMBERED:
                self.older, self.known, self.size = self.known, {}, 0
            self.known.update(found)
            self.size += sum(map(len, found)) + 150 * len(found)
        return b"".join(ids)


class ByteLevelEncoder(_Encoder):
    """For byte-level BPE whose words begin with the space before them. ``tiktoken``
    applies the same merges in a fraction of the time."""

    #: How the tokenizer splits a text: endings, words, numbers, signs and white space.
    split = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: ``tiktoken`` fails on some hundred thousand of these in a row.
    long_space = re.compile(r"\s{10000}")

    def __init__(self, path: str):
        super().__init__(path)
        from tiktoken import Encoding

        # The file writes visible bytes of Latin-1 as themselves, and the others,
        # in order, as the characters from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(0x100) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Ranks are the order of the merges; ids may be any numbers.
        tokens = [*byte_of, *("".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"])]
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for rank, token in enumerate(tokens)}
        self.id_of = np.array([model["vocab"][token] for token in tokens], self.type)
        self.merges = Encoding("merges", pat_str=self.split, mergeable_ranks=ranks, special_tokens={})
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(map(text.__contains__, self.special)) or len(text) >= 10000 and self.long_space.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        return self.id_of[self.merges.encode_to_numpy(text, disallowed_special=())].tobytes()


class WordEncoder(_Encoder):
    """For BPE on words, whose tokenizer drops white space."""

    plain = re.compile(f"([{LOWER}]+)({MARKS})")

    def chunks(self, text: str) -> list[str]:
        if "<|" not in text:  # special tokens are told by their case
            text = text.encode().lower().decode()  # A-Z only
        return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def encoder(kind: type[_Encoder], path: str) -> _Encoder:
    """One encoder for each Python worker."""
    return kind(path)
