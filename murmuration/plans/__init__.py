"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``; every entry point reads
the tables it needs with their fixed schemas and runs over all of their rows.
"""
