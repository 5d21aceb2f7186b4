"""Conditions on coordinates held in columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(cols: Sequence[str]) -> Column:
    """True when every column is non-null, not NaN and not infinite."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
        cond = ok if cond is None else cond & ok
    return cond
