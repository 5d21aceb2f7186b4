"""Finding personal data, disguised or not, with offsets into the source text.

E-mail addresses, IP addresses, card numbers and phone numbers are first
looked for in the text as it stands. People also write them so that simple
patterns miss them: with look-alike letters from other alphabets, with digits
spelled out, or with "at" and "dot" for the signs. A chain of transducers
undoes these disguises. Each one rewrites the text and keeps, for every
character it writes, the stretch of the source it came from. What is found in
the plain version is mapped back, so every span can be cut from the original.

Rewriting is generous, as it only matters where an identifier appears. The one
exception is a bare "at", which becomes a sign only before a name, "dot" and a
common domain ending.

Odd input: a null or empty text has no spans. Ids and other columns are not
looked at. An empty table gives no rows.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from murmuration.llm.common import texts

KINDS = ("email", "ip", "card", "phone")

# Look-alikes of ASCII letters, Cyrillic and then Greek.
LOOK_ALIKES = dict(zip("аеіјорсухһԁѕӏԛԝАВЕІЈКМНОРСТХЅУοανικρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeijopcyxhdslqwABEIJKMHOPCTXSYoavikptuxABEZHIKMNOPTYX"))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DOMAIN_ENDINGS = "com|org|net|edu|gov|info|biz|io|co|ai|dev|app|eu|uk|us|de|fr|es|it|nl|ch|at|ca|au"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Runs of digits are taken whole, so that long ones are read only once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _is_ip(found: str) -> bool:
    return all(len(part := n.lstrip("0")) <= 3 and int(part or 0) <= 255 for n in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c not in " -"]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def identifiers(text: str) -> list[Span]:
    """Identifiers that stand openly in a text, by kind and then position."""
    spans = [("email", *span) for span in _emails(text)]
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


@dataclass(frozen=True)
class Traced:
    """A rewritten text. Character i came from ``starts[i]`` to ``ends[i]`` of the
    source."""

    text: str
    starts: list[int]
    ends: list[int]

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> Traced:
        """Replace all matches. Each character of a replacement stands for the
        whole match."""
        out, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            new, (low, high) = write(match), match.span()
            out += [self.text[at:low], new]
            starts += self.starts[at:low] + [self.starts[low]] * len(new)
            ends += self.ends[at:low] + [self.ends[high - 1]] * len(new)
            at = high
        if not at:
            return self
        return Traced("".join([*out, self.text[at:]]), starts + self.starts[at:], ends + self.ends[at:])


def _digit(word: str) -> str:
    """The digit of a spelled one. Letters that only count as equal when case is
    ignored, such as the long s, match as well."""
    return next(digit for name, digit in DIGITS.items() if re.fullmatch(name, word, re.I))


_NUMBER = "(?:" + "|".join(DIGITS) + ")"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:{_OPEN}dot{_CLOSE}|\s+dot\s+)"
_FOREIGN = re.compile(f"[{''.join(LOOK_ALIKES)}！-～]|(?![0-9])\\d")
#: In the order in which they are applied.
TRANSDUCERS = (
    (_FOREIGN, lambda m: LOOK_ALIKES.get(m[0]) or unicodedata.normalize("NFKC", str(unicodedata.digit(m[0], m[0])))),
    (re.compile(rf"{_OPEN}at{_CLOSE}|(?<=\w)\s+at\s+(?=[\w-]+(?:{_DOT}[\w-]+)*{_DOT}(?:{DOMAIN_ENDINGS})\b)", re.I),
     lambda m: "@"),
    (re.compile(rf"(?<=\w){_DOT}(?=\w)", re.I), lambda m: "."),
    (re.compile(rf"\bplus\s+(?=[0-9]|{_NUMBER}\b)", re.I), lambda m: "+"),
    # A spelled digit takes the space to the next one with it.
    (re.compile(rf"\b({_NUMBER})\b(?:[\s-]+(?={_NUMBER}\b))?", re.I), lambda m: _digit(m[1])),
)
#: Without one of these a text holds no disguise. A spelled digit only matters
#: beside another digit, spelled or not, with what may stand between them.
_BETWEEN = r"[\s().-]++"
_CUE = re.compile(rf"{_FOREIGN.pattern}|[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\sdot\s|\bplus\s+(?:[0-9]|{_NUMBER}\b)"
                  rf"|\b{_NUMBER}{_BETWEEN}(?:[0-9]|{_NUMBER}\b)|[0-9]{_BETWEEN}{_NUMBER}\b", re.I)


def disguised(text: str) -> list[Span]:
    """Identifiers in the text without its disguises, as spans of the source."""
    if not _CUE.search(text):
        return []
    plain = Traced(text, list(range(len(text))), list(range(1, len(text) + 1)))
    for pattern, write in TRANSDUCERS:
        plain = plain.rewrite(pattern, write)
    return [(kind, plain.starts[start], plain.ends[end - 1]) for kind, start, end in identifiers(plain.text)]


def personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans as kind, start, end and whether it was disguised, by kind and
    then start. A disguised span never overlaps an open one of its kind."""
    spans = [(*span, False) for span in identifiers(text)]
    for kind, start, end in disguised(text):
        if all(k != kind or e <= start or s >= end for k, s, e, _ in spans):
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("disguised", BooleanType())]))


@F.arrow_udf(SPANS)
def find_personal_data(text: pa.Array) -> pa.Array:
    """``personal_data`` of a text column, in code points with the end excluded."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    return pa.array([[dict(zip(("kind", "start", "end", "disguised"), span)) for span in personal_data(t.decode())]
                     for t in texts(text)], pa.list_(kind))
