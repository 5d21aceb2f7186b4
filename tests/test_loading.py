"""Loading delivered activity files into the activity table."""

from __future__ import annotations

import pytest

from murmuration.operators.loading import load_activity
from murmuration.schemas import ACTIVITY
from murmuration.session import scratch_path

# Made up for the test: a header, a repeated action, a known one and a bad line.
LINES = [("b.csv", 1, "5,1,2,later,90"), ("a.csv", 1, "ActionId,ByWho,WhatPage,ActionType,ActionTime"),
         ("a.csv", 2, "5,1,2,first,80"), ("a.csv", 3, "1,9,9,changed,99"), ("a.csv", 4, "6,1,2"), ("b.csv", 2, "7,3,4,view,70\r")]


def test_adds_each_action_once_and_keeps_known_ones(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    table = spark.createDataFrame([(1, 2, 3, None, None), (1, 2, 3, None, None), (2, 2, 3, "view", 10)], ACTIVITY)
    first, second = scratch_path(spark, "load"), scratch_path(spark, "load")
    assert load_activity(table, lines, first) == {"added": 2, "known": 1, "skipped": 2}
    loaded = spark.read.parquet(first)
    want = [(1, 2, 3, None, None), (2, 2, 3, "view", 10), (5, 1, 2, "first", 80), (7, 3, 4, "view", 70)]
    assert sorted(map(tuple, loaded.collect())) == want
    assert load_activity(loaded, lines, second) == {"added": 0, "known": 3, "skipped": 2}
    assert sorted(map(tuple, spark.read.parquet(second).collect())) == want
    with pytest.raises(Exception):
        load_activity(table, lines, first)


def test_nothing_to_load(spark):
    empty = spark.createDataFrame([], ACTIVITY)
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    assert load_activity(empty, lines, scratch_path(spark, "load")) == {"added": 0, "known": 0, "skipped": 0}
