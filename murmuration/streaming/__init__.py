"""Structured Streaming jobs that keep running answers as rows arrive.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder (so a restart neither loses nor repeats input), and
publishes results through an idempotent sink: either Spark's exactly-once
file sink or ``upsert_log``, which writes each micro-batch's changed rows
under the batch id and reads the newest row per key.
"""
