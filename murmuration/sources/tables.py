"""Parquet tables of the social network, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table from ``data_dir`` with its fixed schema (no inference)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centers")
