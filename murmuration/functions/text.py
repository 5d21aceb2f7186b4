"""Text handling with the exact rules of the delivered exports.

The exports were written and read by tools that trim every character up to
U+0020 (not only spaces), split without quoting, and drop trailing empty
fields; these helpers reproduce those rules with built-in expressions so that
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a "trim" removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Patterns end in \z, the absolute end of input: "$" would also match before
# a final line terminator such as a carriage return.

# A base-10 integer as it stands: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction or a bare
# fraction, an optional exponent; or the words NaN and Infinity.
DECIMAL_PATTERN = (r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)"
                   r"([eE][+-]?[0-9]+)?))\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Remove every character up to U+0020 at both ends (null stays null)."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def tidy_text(c) -> Column:
    """Trimmed and lower-cased, so case and padding do not split a value."""
    return F.lower(java_trim(c))


def drop_trailing_cr(c) -> Column:
    """Remove one trailing carriage return, if any."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c, sep: str = ",") -> Column:
    """All fields of a line split on a literal separator, empties kept."""
    return F.split(_col(c), _regex_literal(sep), -1)


def fields_without_trailing_empties(c, sep: str = ",") -> Column:
    """Split on a literal separator and drop trailing empty fields."""
    stripped = F.regexp_replace(_col(c), _regex_literal(sep) + r"+\z", "")
    return F.split(stripped, _regex_literal(sep), -1)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line; null when the line is shorter."""
    return F.get(fields, position - 1)


def parse_long(c) -> Column:
    """A base-10 integer as it stands, else null (no spaces, no fraction)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_double(c) -> Column:
    """Trimmed decimal text as a double, NaN and infinities kept; else null."""
    t = java_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
