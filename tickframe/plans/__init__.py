"""Runnable jobs and reports composed of sources, operators and sinks.

Each takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write tables
also take ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``x_sql`` module holds the DuckDB reference queries that the tests use to verify module ``x``.
"""
