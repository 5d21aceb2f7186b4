"""Batch jobs write their results with the promised format and save mode."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from murmuration.plans import jobs
from murmuration.session import scratch_path
from tests.conftest import sf_dir


def test_ranked_job_writes_rank_order_and_refuses_existing(spark):
    out = scratch_path(spark, "job-top")
    jobs.run_job(spark, "top_pages_with_counts", sf_dir("sf0.01"), out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert [int(line.split("\t")[0]) for line in lines] == list(range(1, 11))
    with pytest.raises(Exception):
        jobs.run_job(spark, "top_pages_with_counts", sf_dir("sf0.01"), out)


def test_replacing_job_overwrites(spark):
    out = scratch_path(spark, "job-hobby")
    jobs.run_job(spark, "hobby_frequency", sf_dir("odd"), out)
    jobs.run_job(spark, "hobby_frequency", sf_dir("sf0.01"), out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    total = sum(int(line.rsplit("\t", 1)[1]) for line in lines)
    assert total == spark.read.parquet(sf_dir("sf0.01") + "/profiles.parquet").count()


def test_quarantine_splits_every_line(spark):
    base = scratch_path(spark, "job-quarantine")
    counts = jobs.run_quarantine(spark, sf_dir("sf0.01"), base + "/valid", base + "/quarantine")
    lines = spark.read.parquet(sf_dir("sf0.01") + "/activity_lines.parquet").count()
    assert counts["valid"] + counts["invalid"] == lines
    assert spark.read.parquet(base + "/valid").count() == counts["valid"]
    bad = spark.read.parquet(base + "/quarantine")
    assert bad.count() == counts["invalid"] and bad.filter("reason IS NULL").count() == 0


FIXED_SIZE = {"generate_follows", "generate_activity"}  # millions of rows whatever the input


@pytest.mark.parametrize("name", sorted(jobs.JOBS.keys() - FIXED_SIZE))
def test_job_writes_every_row_and_keeps_its_save_mode(spark, name):
    job, data, out = jobs.JOBS[name], sf_dir("sf0.001"), scratch_path(spark, f"job-{name}")
    sep = {"tsv": "\t", "csv": ",", "parquet": "|"}[job.fmt]
    lines = lambda rows: sorted(sep.join("" if v is None else str(v) for v in r) for r in rows)
    want = lines(job.query(spark, data).collect())
    jobs.run_job(spark, name, data, out)
    if job.mode == "errorifexists":
        with pytest.raises(AnalysisException):
            jobs.run_job(spark, name, data, out)
    else:
        jobs.run_job(spark, name, data, out)
    assert lines(spark.read.format("parquet" if job.fmt == "parquet" else "text").load(out).collect()) == want
