"""Jobs that run on text files."""

from __future__ import annotations

import pytest

from murmuration import __main__ as command_line
from murmuration.plans import clustering, social, tasks
from murmuration.schemas import ACTIVITY, FOLLOWS, PROFILES
from murmuration.session import scratch_path
from murmuration.sources import sinks, tables
from murmuration.sources.text import CenterFileError
from tests.conftest import sf_dir


def lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


@pytest.fixture(scope="module")
def exported(spark):
    base = scratch_path(spark, "export")
    for name in ("profiles", "follows", "activity"):
        sinks.write_csv(tables.read_table(spark, sf_dir("sf0.001"), name), f"{base}/{name}")
    return base


@pytest.mark.parametrize("task, query", [("C", social.hobby_users), ("G", social.inactive_users_fixed),
                                         ("H", social.one_way_follows_same_region)])
def test_reports_on_files_equal_those_on_tables(spark, exported, task, query):
    out = scratch_path(spark, "reports")
    tasks.run_tasks(spark, *[f"{exported}/{n}" for n in ("profiles", "follows", "activity")], out, [task])
    expected = sinks.delimited_lines(query(spark, sf_dir("sf0.001")), "\t").collect()
    assert lines(spark, f"{out}/{task}") == sorted(r["line"] for r in expected)


@pytest.mark.parametrize("text", ["a,b", "a\nb", "a\rb"])
def test_separators_in_a_text_fail_the_job(spark, exported, text):
    base = scratch_path(spark, "broken")
    sinks.write_csv(spark.createDataFrame([(1, text, None, 2, "Chess")],
                                          tables.profiles(spark, sf_dir("sf0.001")).schema), f"{base}/profiles")
    with pytest.raises(Exception, match="malformed line"):
        tasks.run_tasks(spark, f"{base}/profiles", f"{exported}/follows", f"{exported}/activity", base, ["A"])


def test_kmeans_on_files(spark, tmp_path):
    (tmp_path / "points.txt").write_text("1,1,1,1\n3,1,1,1\n90,90,90,90\nbad\n")
    (tmp_path / "centers.txt").write_text("a,0,0,0,0\n\nb\t80,80,80,80\n")
    (tmp_path / "bad.txt").write_text("a,0,0,0,zero\n")
    out = scratch_path(spark, "kmeans-files")
    fit = clustering.run_kmeans_files(spark, str(tmp_path / "points.txt"), str(tmp_path / "centers.txt"), out,
                                      max_rounds=5, threshold=0.5, output_mode="Assignments")
    assert [(c.cluster_id, c.coords[0]) for c in fit.final] == [("a", 2.0), ("b", 90.0)]
    assert len(lines(spark, f"{out}/assignments/final")) == 3
    with pytest.raises(CenterFileError):
        clustering.run_kmeans_files(spark, str(tmp_path / "points.txt"), str(tmp_path / "bad.txt"), out)


def test_command_line_takes_files_and_tables():
    parse = command_line._parser().parse_args
    assert parse(["tasks", "p", "f", "a", "o", "--only", "H"]).only == ["H"]
    assert parse(["kmeans-files", "p", "c", "o", "--threshold", "2"]).threshold == 2
    assert parse(["top_pages", "d", "o", "--master", "local[2]"]).master == "local[2]"


def test_reports_share_the_parsed_files(spark, monkeypatch):
    base = scratch_path(spark, "parsed-once")
    for name, row, schema in (("profiles", (1, "n", None, 2, "h"), PROFILES), ("follows", (1, 1, 2, None, None), FOLLOWS),
                              ("activity", (1, 1, 1, "view", 5), ACTIVITY)):
        sinks.write_csv(spark.createDataFrame([row], schema), f"{base}/{name}")
    kept = []
    report = lambda profiles, follows, activity: kept.append(follows.storageLevel.useDisk) or follows
    monkeypatch.setattr(tasks, "TASKS", {"A": report, "B": report})
    tasks.run_tasks(spark, *[f"{base}/{n}" for n in ("profiles", "follows", "activity")], f"{base}/out", ["A", "B"])
    assert kept == [True, True]
