"""Skew handling keeps results exact; sketches stay within their bounds;
samples are repeatable."""

from __future__ import annotations

import math
import os

import pandas as pd

from murmuration.operators import follows, sampling
from murmuration.operators.skew import expand_counts, heavy_keys, salted_join
from murmuration.sources import tables
from tests.conftest import rows_of, sf_dir


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(7 if i % 3 else i, i) for i in range(3000)], "k bigint, v bigint")
    small = spark.createDataFrame([(7, "hot"), (1, "one"), (4, "four")], "k bigint, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(small, ["k"], how)
        salted = salted_join(big, small, ["k"], how, share=0.01)
        assert rows_of(salted) == rows_of(plain), how
    hot = heavy_keys(big, ["k"], share=0.01).collect()
    assert len(hot) == 1 and hot[0]["_rows"] == 2000


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 23)], "name string, n bigint")
    got = expand_counts(df, "n", chunk=4).groupBy("name").count().collect()
    assert {r["name"]: r["count"] for r in got} == {"a": 5, "b": 1, "c": 23}


def test_profile_sample_is_repeatable_and_sized(spark):
    data = sf_dir("sf0.1")
    p = tables.profiles(spark, data)
    one = sorted(r["id"] for r in sampling.profile_sample(p).collect())
    two = sorted(r["id"] for r in sampling.profile_sample(p.repartition(7)).collect())
    assert one == two
    n = p.count()
    assert abs(len(one) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sampling.profile_sample(p, seed=43).collect() != sampling.profile_sample(p).collect()
