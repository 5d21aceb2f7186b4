"""Text sources and sinks: hand-made bad lines, failure policies, centre
files, and exact round trips through fresh folders."""

from __future__ import annotations

import os

import pytest
from murmuration.plans import text_io
from murmuration.schemas import FOLLOWS, PROFILES, TEXT_LINES
from murmuration.session import scratch_path
from murmuration.sources import sinks, text
from tests.conftest import sf_dir


def _lines(spark, lines, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i, s) for i, s in enumerate(lines, 1)], TEXT_LINES)


def test_bad_activity_lines(spark):
    lines = _lines(spark, ["ActionId,ByWho,WhatPage,ActionType,ActionTime\r", "1,2,3,view",
                           "1,2,3,view,5,extra", "4,5,6,view,7\r", "", " 8 ,9,10, liked ,11,,"])
    guarded = [(r["line_no"], r["action_id"], r["action_type"]) for r in
               text.parse_activity_guarded(lines).orderBy("line_no").collect()]
    assert guarded == [(4, 4, "view"), (6, 8, "liked")]
    lenient = text.parse_activity_lenient(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in lenient] == [1, 2, 3, 4, 6]
    assert lenient[1]["action_time"] is None and lenient[2]["action_time"] == 5
    assert lenient[0]["action_type"] == "ActionType" and lenient[0]["action_id"] is None
    with pytest.raises(Exception):
        text.parse_activity_strict(lines).collect()
    good = _lines(spark, ["1,2,3,view,5\r", "6,7,8,,9,extra"])
    strict = text.parse_activity_strict(good).orderBy("line_no").collect()
    assert [(r["action_id"], r["action_type"], r["action_time"]) for r in strict] == [(1, "view", 5), (6, "", 9)]
    checks = {r["line_no"]: r["reason"] for r in text.activity_line_checks(lines).collect()}
    assert checks[1] == "header line" and checks[4] is None and checks[2].startswith("expected 5")


def test_strict_load_returns_good_lines_and_fails_on_delivered_ones(spark):
    good = text_io.read_activity_strict(spark, sf_dir())
    assert good.count() == spark.read.parquet(f"{sf_dir()}/activity_clean_lines.parquet").count() > 0
    with pytest.raises(Exception, match="malformed line"):
        text.parse_activity_strict(spark.read.parquet(f"{sf_dir()}/activity_lines.parquet")).collect()


def test_profile_lines(spark):
    lines = _lines(spark, ["ID,NickName,JobTitle,RegionCode,FavoriteHobby", "7, nick ,, 12 ,Swimming\r",
                           "8,n,t,x,h", "9,n,t", "x1,n,t,1,h", "10,n,t,1,h,extra"])
    guarded = text.parse_profiles_guarded(lines).orderBy("line_no").collect()
    assert [(r["id"], r["nickname"], r["job_title"], r["region_code"]) for r in guarded] == [
        (7, "nick", None, 12), (8, "n", "t", None), (10, "n", "t", 1)]
    lenient = text.parse_profiles_lenient(lines).orderBy("line_no").collect()
    assert len(lenient) == 6
    assert lenient[1]["nickname"] == " nick " and lenient[1]["region_code"] is None
    assert lenient[1]["hobby"] == "Swimming"


def test_point_lines(spark):
    lines = _lines(spark, ["1,2,3", "a,2,3,4", "NaN,2,3,4", "1,2,3,4,5", " 1.5e3 , -2 ,+3.0,Infinity", ""])
    rows = text.parse_points(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [3, 4, 5]
    assert rows[2]["w"] == 1500.0 and rows[2]["z"] == float("inf")


def test_centre_files(spark):
    tab = _lines(spark, ["c1\t1,2,3,4", "", "c0\t5,6,7,8,9", "short\t1,2"], "t.txt")
    rows = text.parse_centers(tab).collect()
    assert [(r["cluster_id"], r["seed_order"], r["w"]) for r in rows] == [("c1", 0, 1.0), ("c0", 1, 5.0)]
    comma = _lines(spark, ["b,1,2,3,4", "  ", "a,5,6,7,8"], "c.txt")
    assert [r["cluster_id"] for r in text.parse_centers(comma).collect()] == ["b", "a"]
    with pytest.raises(text.CenterFileError):
        text.parse_centers(_lines(spark, ["a,1,2,x,4"]))
    with pytest.raises(text.CenterFileError):
        text.parse_centers(_lines(spark, ["a,1,2,3,4", "a,1,2,3,4"]))
    with pytest.raises(text.CenterFileError):
        text.parse_centers(_lines(spark, ["", "a,1"]))


def test_tsv_round_trip_replaces_target(spark):
    # Made-up rows for the test: a tab and a comma inside values, and nulls.
    rows = [(1, "tab\tinside", None, 3, " pad "), (2, "comma,inside", "t", None, None),
            (2, "comma,inside", "t", None, None)]
    df = spark.createDataFrame(rows, PROFILES)
    out = scratch_path(spark, "tsv-test")
    sinks.write_tsv(spark.createDataFrame([(9, "old", "x", 1, "y")], PROFILES), out)
    sinks.write_tsv(df, out)
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == sorted(["1\ttab\tinside\t\t3\t pad ", "2\tcomma,inside\tt\t\t", "2\tcomma,inside\tt\t\t"])


def test_csv_refuses_existing_target(spark):
    df = spark.createDataFrame([(1, 2, 3, None, "x,y")], FOLLOWS)
    out = scratch_path(spark, "csv-test")
    sinks.write_csv(df, out)
    assert [r["value"] for r in spark.read.text(out).collect()] == ["1,2,3,,x,y"]
    with pytest.raises(Exception):
        sinks.write_csv(df, out)


def test_read_lines_numbers_lines_per_file(spark):
    out = scratch_path(spark, "lines-test")
    local = out[len("file:"):] if out.startswith("file:") else out
    os.makedirs(local)
    with open(os.path.join(local, "a.csv"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    with open(os.path.join(local, "b.csv"), "w") as fh:
        fh.write("first\r\nsecond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text.read_lines(spark, out).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r["line_no"], r["line"]) for r in lines if r["file_name"] == "a.csv")
    assert a == [(i, f"line {i}") for i in range(1, 2001)]
    b = sorted((r["line_no"], r["line"]) for r in lines if r["file_name"] == "b.csv")
    assert b == [(1, "first\r"), (2, "second")]
    assert text.parse_activity_guarded(text.read_lines(spark, out)).count() == 0


def test_generic_policies_on_files(spark):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("score", DoubleType())])
    out = scratch_path(spark, "generic-test")
    local = out[len("file:"):] if out.startswith("file:") else out
    os.makedirs(local)
    with open(os.path.join(local, "part.tsv"), "w") as fh:
        fh.write("id\tname\tscore\n1\tann\t2.5\n2\t\t1e3\t\t\n x \tbob\tNaN\n\n")
    lenient = text.read_delimited(spark, out, schema, "\t", "lenient").orderBy("line_no").collect()
    assert [(r["id"], r["name"], r["score"]) for r in lenient][1:3] == [(1, "ann", 2.5), (2, None, 1000.0)]
    assert len(lenient) == 4 and lenient[0]["name"] == "name" and lenient[3]["id"] is None
    guarded = text.read_delimited(spark, out, schema, "\t", "guarded", header=(1, "id"), trim=True)
    assert sorted(r["id"] for r in guarded.collect()) == [1, 2]
    with pytest.raises(Exception):
        text.read_delimited(spark, out, schema, "\t", "strict").collect()
