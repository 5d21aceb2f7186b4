"""Fixed schemas of the social-network tables.

Schemas are applied on read and never inferred: a job that reads a table
always sees these column names and types, in this order.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

PROFILES = StructType([
    StructField("id", LongType()),
    StructField("nickname", StringType()),
    StructField("job_title", StringType()),
    StructField("region_code", IntegerType()),
    StructField("hobby", StringType()),
])

FOLLOWS = StructType([
    StructField("rel_id", LongType()),
    StructField("follower_id", LongType()),
    StructField("followee_id", LongType()),
    StructField("since", LongType()),
    StructField("description", StringType()),
])

ACTIVITY = StructType([
    StructField("action_id", LongType()),
    StructField("by_who", LongType()),
    StructField("what_page", LongType()),
    StructField("action_type", StringType()),
    StructField("action_time", LongType()),
])

POINTS = StructType([
    StructField("point_id", LongType()),
    StructField("w", DoubleType()),
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("z", DoubleType()),
])

CENTERS = StructType([
    StructField("cluster_id", StringType()),
    StructField("seed_order", IntegerType()),
    StructField("w", DoubleType()),
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("z", DoubleType()),
])

TEXT_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TABLE_SCHEMAS = {
    "profiles": PROFILES,
    "follows": FOLLOWS,
    "activity": ACTIVITY,
    "points": POINTS,
    "centers": CENTERS,
    "activity_lines": TEXT_LINES,
    "activity_clean_lines": TEXT_LINES,
    "profile_lines": TEXT_LINES,
    "point_lines": TEXT_LINES,
    "center_lines": TEXT_LINES,
}

# Coordinates clustered by k-means, in distance-summation order.
POINT_COLUMNS = ("w", "x", "y", "z")
