"""Entry points for the synthetic-table generators.

Generated members are the distinct ids of the given ``profiles`` table (and
points the distinct ids of ``points``), so a generated network grows with
the table it stands in for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators import generators as gen
from murmuration.sources import tables

SEED = 42


def generate_profiles(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fresh uniform profile values for the ids of ``profiles``."""
    return gen.generate_profiles(tables.profiles(spark, data_dir).select("id"), seed)


def generate_follows(spark: SparkSession, data_dir: str, n: int = 20_000_000,
                     seed: int = SEED) -> DataFrame:
    """``n`` uniform follow rows between the ids of ``profiles``."""
    return gen.generate_follows(tables.profiles(spark, data_dir).select("id"), n, seed)


def generate_activity(spark: SparkSession, data_dir: str, n: int = 10_000_000,
                      view_probability: float = 0.75, seed: int = SEED) -> DataFrame:
    """``n`` actions by the members of ``profiles`` on their pages."""
    return gen.generate_activity(tables.profiles(spark, data_dir).select("id"), n,
                                 view_probability, seed)


def generate_points(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fresh uniform coordinates for the ids of ``points``."""
    return gen.generate_points(tables.points(spark, data_dir).select("point_id"), seed)
