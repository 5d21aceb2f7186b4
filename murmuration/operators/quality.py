"""One-row data-quality reports on the input tables.

Each report is a handful of one-row aggregates joined side by side; counts
against profiles are taken on per-id aggregates (one row per id), never on
raw rows, so heavy ids cost nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import java_trim, tidy_text
from murmuration.operators.graph import cut_lineage
from murmuration.session import ensure_checkpoint_dir

POINT_BOUNDS = {"w": (0, 10_000), "x": (20_000, 1_000_000), "y": (-5_000, 5_000),
                "z": (250_000, 750_000)}
#: Rows of the follows table that one task counts.
ROWS_PER_TASK = 500_000


def _side_by_side(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.crossJoin(F.broadcast(b)), frames)


def _flag_sum(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def follows_integrity_report(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows, repeats, self-follows, dangling ids and missing values of follows.

    One pass over follows: rows collapse to one per relation id (copies of a
    relation are identical, so they share its pair), relations to one row
    per pair, and every figure comes from that pair table, which is written to
    the checkpoint folder once. Nearly every row is a relation of its own, so rows
    are dealt by pair before they are counted, to more tasks where there are more
    rows: no task holds many more than ``ROWS_PER_TASK`` relations.
    """
    spark = follows.sparkSession
    ensure_checkpoint_dir(spark)
    ids = profiles.select("id").distinct()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), follows.count() // ROWS_PER_TASK + 1)
    rows = follows.select("rel_id", "follower_id", "followee_id", F.col("since").isNull().alias("no_since"),
                          F.col("description").isNull().alias("no_description"))
    per_rel = (rows.repartition(parts, "follower_id", "followee_id").groupBy("rel_id", "follower_id", "followee_id")
               .agg(F.count(F.lit(1)).alias("copies"), _flag_sum(F.col("no_since")).alias("null_since"),
                    _flag_sum(F.col("no_description")).alias("null_description")))
    pairs = cut_lineage(
        per_rel.groupBy("follower_id", "followee_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("rels"),
             F.sum("null_since").alias("null_since"), F.sum("null_description").alias("null_description")))
    base = pairs.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("rels"), F.lit(0)).cast("bigint").alias("distinct_rel_ids"),
        F.coalesce(F.sum(F.when(F.col("follower_id") == F.col("followee_id"), F.col("rows"))),
                   F.lit(0)).cast("bigint").alias("self_follows"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.coalesce(F.sum("null_since"), F.lit(0)).cast("bigint").alias("null_since"),
        F.coalesce(F.sum("null_description"), F.lit(0)).cast("bigint").alias("null_description"))

    def unknown(side: str, name: str) -> DataFrame:
        per_id = pairs.groupBy(F.col(side).alias("id")).agg(F.sum("rows").alias("n"))
        return (per_id.join(ids, "id", "left_anti")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(name)))

    report = _side_by_side([base, unknown("follower_id", "unknown_follower"),
                            unknown("followee_id", "unknown_followee")])
    return report.select("rows", "distinct_rel_ids",
                         (F.col("rows") - F.col("distinct_rel_ids")).alias("repeated_rows"),
                         "self_follows", "unknown_follower", "unknown_followee", "distinct_pairs",
                         "null_since", "null_description")


def profiles_integrity_report(profiles: DataFrame) -> DataFrame:
    """Repeated ids, missing values, untidy hobbies and regions out of range."""
    base = profiles.agg(
        F.count(F.lit(1)).alias("rows"),
        _flag_sum(F.col("job_title").isNull()).alias("null_job_title"),
        _flag_sum(F.col("region_code").isNull()).alias("null_region"),
        _flag_sum(F.col("hobby").isNull()).alias("null_hobby"),
        _flag_sum(F.col("hobby").isNotNull() & (F.col("hobby") != java_trim("hobby"))).alias("untidy_hobby"),
        _flag_sum(F.col("region_code").isNotNull()
                  & ~F.col("region_code").between(1, 50)).alias("region_out_of_range"))
    ids = profiles.select("id").distinct().agg(F.count(F.lit(1)).alias("distinct_ids"))
    raw = (profiles.filter(F.col("hobby").isNotNull()).select("hobby").distinct()
           .agg(F.count(F.lit(1)).alias("distinct_hobbies_raw")))
    tidy = (profiles.filter(F.col("hobby").isNotNull()).select(tidy_text("hobby").alias("h")).distinct()
            .agg(F.count(F.lit(1)).alias("distinct_hobbies_tidy")))
    return _side_by_side([base, ids, raw, tidy]).select(
        "rows", "distinct_ids", "null_job_title", "null_region", "null_hobby", "untidy_hobby",
        "region_out_of_range", "distinct_hobbies_raw", "distinct_hobbies_tidy")


def points_quality_report(points: DataFrame, bounds: dict = POINT_BOUNDS) -> DataFrame:
    """Valid, NaN, infinite, null and out-of-range coordinates, and valid
    rows sharing their position with another valid row."""
    cols = list(bounds)
    any_nan = reduce(lambda a, b: a | b, [F.isnan(c) for c in cols])
    any_inf = reduce(lambda a, b: a | b, [F.abs(F.col(c)) == F.lit(float("inf")) for c in cols])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    flagged = points.select(*cols, F.coalesce(any_nan, F.lit(False)).alias("_nan"),
                            F.coalesce(any_inf, F.lit(False)).alias("_inf"), any_null.alias("_null"))
    valid = ~F.col("_nan") & ~F.col("_inf") & ~F.col("_null")
    outside = reduce(lambda a, b: a | b, [~F.col(c).between(lo, hi) for c, (lo, hi) in bounds.items()])
    base = flagged.agg(F.count(F.lit(1)).alias("rows"), _flag_sum(valid).alias("valid"),
                       _flag_sum(F.col("_nan")).alias("with_nan"),
                       _flag_sum(F.col("_inf")).alias("with_infinite"),
                       _flag_sum(F.col("_null")).alias("with_null"),
                       _flag_sum(valid & outside).alias("out_of_range"))
    repeated = (flagged.filter(valid).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("bigint").alias("repeated_positions")))
    return _side_by_side([base, repeated]).select(
        "rows", "valid", "with_nan", "with_infinite", "with_null", "out_of_range", "repeated_positions")


_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

FOLLOWS_INTEGRITY_REPORT_SQL = """
SELECT count(*) AS rows, count(DISTINCT rel_id) AS distinct_rel_ids,
       count(*) - count(DISTINCT rel_id) AS repeated_rows,
       CAST(sum(CASE WHEN follower_id = followee_id THEN 1 ELSE 0 END) AS BIGINT) AS self_follows,
       CAST(sum(CASE WHEN follower_id NOT IN (SELECT id FROM profiles) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_follower,
       CAST(sum(CASE WHEN followee_id NOT IN (SELECT id FROM profiles) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_followee,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followee_id FROM follows)) AS distinct_pairs,
       CAST(sum(CASE WHEN since IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_since,
       CAST(sum(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_description
FROM follows"""

PROFILES_INTEGRITY_REPORT_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       CAST(sum(CASE WHEN job_title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_job_title,
       CAST(sum(CASE WHEN region_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_region,
       CAST(sum(CASE WHEN hobby IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_hobby,
       CAST(sum(CASE WHEN hobby IS NOT NULL AND hobby <> {_TRIM.format('hobby')} THEN 1 ELSE 0 END) AS BIGINT) AS untidy_hobby,
       CAST(sum(CASE WHEN region_code IS NOT NULL AND (region_code < 1 OR region_code > 50) THEN 1 ELSE 0 END) AS BIGINT)
         AS region_out_of_range,
       count(DISTINCT hobby) AS distinct_hobbies_raw,
       count(DISTINCT lower({_TRIM.format('hobby')})) AS distinct_hobbies_tidy
FROM profiles"""

POINTS_QUALITY_REPORT_SQL = """
WITH f AS (SELECT w, x, y, z,
  coalesce((NOT isfinite(w) AND NOT isinf(w)) OR (NOT isfinite(x) AND NOT isinf(x))
           OR (NOT isfinite(y) AND NOT isinf(y)) OR (NOT isfinite(z) AND NOT isinf(z)), false) AS n_,
  coalesce(isinf(w) OR isinf(x) OR isinf(y) OR isinf(z), false) AS i_,
  (w IS NULL OR x IS NULL OR y IS NULL OR z IS NULL) AS u_ FROM points),
v AS (SELECT * FROM f WHERE NOT n_ AND NOT i_ AND NOT u_),
r AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS rp FROM
      (SELECT count(*) AS c FROM v GROUP BY w, x, y, z HAVING count(*) > 1))
SELECT count(*) AS rows,
  CAST(sum(CASE WHEN NOT n_ AND NOT i_ AND NOT u_ THEN 1 ELSE 0 END) AS BIGINT) AS valid,
  CAST(sum(CASE WHEN n_ THEN 1 ELSE 0 END) AS BIGINT) AS with_nan,
  CAST(sum(CASE WHEN i_ THEN 1 ELSE 0 END) AS BIGINT) AS with_infinite,
  CAST(sum(CASE WHEN u_ THEN 1 ELSE 0 END) AS BIGINT) AS with_null,
  CAST(sum(CASE WHEN NOT n_ AND NOT i_ AND NOT u_ AND (w NOT BETWEEN 0 AND 10000 OR x NOT BETWEEN 20000 AND 1000000
       OR y NOT BETWEEN -5000 AND 5000 OR z NOT BETWEEN 250000 AND 750000) THEN 1 ELSE 0 END) AS BIGINT) AS out_of_range,
  (SELECT rp FROM r) AS repeated_positions
FROM f"""
