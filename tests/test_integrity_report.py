"""The report on the follows table, with rows dealt to many tasks."""

from __future__ import annotations

from murmuration.operators import quality
from murmuration.schemas import FOLLOWS, PROFILES


def test_report_deals_rows_by_their_number(spark, monkeypatch):
    rows = [(i, i % 30, i % 7, None, "d") for i in range(300)] + [(5, 5, 5, None, "d")] * 3
    follows = spark.createDataFrame(rows, FOLLOWS)
    profiles = spark.createDataFrame([(i, "n", None, 1, None) for i in range(20)], PROFILES)
    written = []
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(quality, "cut_lineage", lambda df, cut=quality.cut_lineage: written.append(cut(df)) or written[-1])
    report = quality.follows_integrity_report(follows, profiles).first().asDict()
    assert written[0].rdd.getNumPartitions() == 31
    assert report == {"rows": 303, "distinct_rel_ids": 300, "repeated_rows": 3,
                      "self_follows": sum(a == b for _, a, b, _, _ in rows), "unknown_follower": sum(r[1] >= 20 for r in rows),
                      "unknown_followee": 0, "distinct_pairs": 210, "null_since": 303, "null_description": 0}
