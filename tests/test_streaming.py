"""Streaming jobs fed in several micro-batches, stopped and restarted, must
reach the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from murmuration.operators import activity as act
from murmuration.operators.dedup import activity_dedup
from murmuration.operators.sessions import user_sessions
from murmuration.session import scratch_path
from murmuration.sources import tables
from murmuration.streaming import jobs, upsert_log
from tests.conftest import duck_rows, rows_of, sf_dir


def _split_table(spark, name, parts):
    """Copies a table into ``parts`` files: rows in a scrambled order, so
    late times and re-delivered rows arrive in different batches."""
    df = tables.read_table(spark, sf_dir("odd"), name)
    source = scratch_path(spark, f"stream-src-{name}")
    (df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
       .repartition(parts, "_part").drop("_part").write.parquet(source))
    return df, source


def test_keyed_counts_survive_restart(spark):
    df, source = _split_table(spark, "activity", 6)
    out, ckpt = scratch_path(spark, "pc-out"), scratch_path(spark, "pc-ckpt")
    for _ in range(2):
        stream = jobs.activity_stream(spark, source, max_files_per_trigger=2)
        q = jobs.start_keyed(jobs.page_counts(stream), ["page_id"], out, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
    got = upsert_log.read_current(spark, out, ["page_id"])
    want = act.page_accesses(df).withColumnRenamed("accesses", "actions")
    assert rows_of(got) == rows_of(want.select("page_id", "actions"))
    batches = [n for n in os.listdir(out[len("file:"):] if out.startswith("file:") else out)
               if n.startswith("batch=")]
    assert len(batches) >= 3


def test_last_action_and_windows(spark):
    df, source = _split_table(spark, "activity", 5)
    stream = jobs.activity_stream(spark, source, max_files_per_trigger=1)
    got = jobs.run_keyed(jobs.last_actions(stream), ["user_id"], scratch_path(spark, "la-out"),
                         scratch_path(spark, "la-ckpt"))
    want = df.groupBy(F.col("by_who").alias("user_id")).agg(
        F.max("action_time").alias("last_action_time"), F.count(F.lit(1)).alias("actions"))
    assert rows_of(got) == rows_of(want)
    stream = jobs.activity_stream(spark, source, max_files_per_trigger=1)
    windows = jobs.run_keyed(jobs.page_windows(stream), ["window_start", "page_id"],
                             scratch_path(spark, "w-out"), scratch_path(spark, "w-ckpt"))
    t = F.col("action_time")
    want = (df.filter(t.isNotNull()).groupBy((t - F.pmod(t, F.lit(3600))).alias("window_start"),
                                             F.col("what_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("actions")))
    assert rows_of(windows) == rows_of(want)


def test_dedup_and_top_pages(spark):
    df, source = _split_table(spark, "activity", 4)
    out, ckpt = scratch_path(spark, "dd-out"), scratch_path(spark, "dd-ckpt")
    jobs.start_activity_dedup(jobs.activity_stream(spark, source, 1), out, ckpt).awaitTermination()
    jobs.start_activity_dedup(jobs.activity_stream(spark, source, 1), out, ckpt).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(activity_dedup(df))
    top_out = scratch_path(spark, "tp-out")
    jobs.start_top_pages(jobs.activity_stream(spark, source, 1), top_out,
                         scratch_path(spark, "tp-ckpt")).awaitTermination()
    got = upsert_log.read_newest_batch(spark, top_out).select("rank", "page_id", "accesses")
    want = act.top_pages_with_counts(df, tables.profiles(spark, sf_dir("odd"))).select(
        "rank", "page_id", "accesses")
    assert rows_of(got) == rows_of(want)


def test_follower_counts_count_each_relation_once(spark):
    df, source = _split_table(spark, "follows", 4)
    stream = jobs.follows_stream(spark, source, max_files_per_trigger=1)
    got = jobs.run_keyed(jobs.follower_counts(stream), ["id"], scratch_path(spark, "fc-out"),
                         scratch_path(spark, "fc-ckpt"))
    want = df.groupBy(F.col("followee_id").alias("id")).agg(F.countDistinct("rel_id").alias("followers"))
    assert rows_of(got) == rows_of(want)


def test_session_counts_take_late_rows_over_a_restart(spark):
    df, source = _split_table(spark, "activity", 6)
    out, ckpt = scratch_path(spark, "sc-out"), scratch_path(spark, "sc-ckpt")
    for _ in range(2):
        jobs.start_session_counts(jobs.activity_stream(spark, source, 2), out, ckpt).awaitTermination()
    want = user_sessions(df).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    assert rows_of(upsert_log.read_current(spark, f"{out}/members", ["user_id"])) == rows_of(want)


def test_bursts_take_late_rows_over_a_restart(spark):
    _, source = _split_table(spark, "activity", 5)
    out, ckpt = scratch_path(spark, "pb-out"), scratch_path(spark, "pb-ckpt")
    for _ in range(2):
        jobs.start_page_bursts(jobs.activity_stream(spark, source, 2), out, ckpt).awaitTermination()
    want = duck_rows(sf_dir("odd"), jobs.PAGE_BURSTS_SQL)
    assert rows_of(jobs.read_page_bursts(spark, out)) == want and want


def test_late_batches_read_few_folders(spark, monkeypatch):
    monkeypatch.setattr(upsert_log, "BATCHES_A_SNAPSHOT", 3)
    df, source = _split_table(spark, "activity", 20)  # the hash leaves some parts empty
    out, ckpt = scratch_path(spark, "log-out"), scratch_path(spark, "log-ckpt")
    stream = jobs.activity_stream(spark, source, max_files_per_trigger=1)
    got = jobs.run_keyed(jobs.page_counts(stream), ["page_id"], out, ckpt)
    assert rows_of(got) == rows_of(df.groupBy(F.col("what_page").alias("page_id")).agg(F.count(F.lit(1)).alias("actions")))
    folders = {file.rsplit("/", 2)[1] for file in got.inputFiles()}
    newest = max(upsert_log._committed(spark, out, "batch"))
    assert newest >= 6
    snapshot = newest - (newest + 1) % 3
    assert folders == {f"snapshot={snapshot}", *(f"batch={i}" for i in range(snapshot + 1, newest + 1))}


def test_state_is_kept_on_disk_in_any_session(spark):
    _, source = _split_table(spark, "activity", 1)
    query = jobs.start_keyed(jobs.page_counts(jobs.activity_stream(spark, source)), ["page_id"],
                             scratch_path(spark, "disk-out"), scratch_path(spark, "disk-ckpt"))
    query.awaitTermination()
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any("rocksdb" in name for name in metrics)


def test_rollup_matches_exact_counts_after_a_restart(spark):
    df, source = _split_table(spark, "activity", 4)
    members = tables.profiles(spark, sf_dir("odd"))
    out, ckpt = scratch_path(spark, "ru-out"), scratch_path(spark, "ru-ckpt")
    for _ in range(2):
        groups = jobs.activity_by_group(jobs.activity_stream(spark, source, 2), members)
        stored = jobs.run_keyed(groups, jobs.ROLLUP_LEVELS, out, ckpt)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.rolled_up(stored).collect()}
    region = {r["id"]: (r["region_code"], r["hobby"] and r["hobby"].strip().lower()) for r in members.collect()}
    exact = {}
    for r in df.collect():
        day = None if r["action_time"] is None else r["action_time"] // 86400
        values = (*region.get(r["by_who"], (None, None)), day)
        for subset in range(8):
            by = tuple(bool(subset >> i & 1) for i in range(3))
            group = exact.setdefault((*by, *(v if b else None for b, v in zip(by, values))), [0, set()])
            group[0] += 1
            group[1].add(r["by_who"])
    assert set(got) == set(exact)
    for key, (actions, who) in exact.items():
        assert got[key][0] == actions
        assert abs(got[key][1] - len(who)) <= max(10, 0.1 * len(who))
