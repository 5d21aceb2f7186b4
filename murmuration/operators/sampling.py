"""Repeatable Bernoulli samples that do not depend on partitioning.

``DataFrame.sample`` draws from a per-partition generator, so the rows it
keeps change when the input is split differently. Here each row is kept when
a seeded hash of its key falls below the fraction: the decision is
independent per row and identical however the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.hashing import uniform_unit


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    return df.filter(uniform_unit(seed, 0, key) < F.lit(float(fraction)))


def profile_sample(profiles: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the profiles, each kept independently."""
    return bernoulli_sample(profiles, "id", fraction, seed)
