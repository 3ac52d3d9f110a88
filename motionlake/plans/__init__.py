"""Predefined pipelines over a recorded dataset. Each is a function of ``(spark, data_dir)``.

A plan passes the dataset's tables to a job or an analysis, runs streams until all input is
processed, and returns the result as a DataFrame. Stored output goes to a new directory under
``spark.checkpoint.dir``. Each group of plans has a ``*_sql`` module with equivalent DuckDB
queries, which the tests use as an independent reference.
"""

from datetime import UTC, datetime

# Cutoff for plans that replay a recording in two parts, before and after a job starts.
SWITCH_OVER = datetime(2024, 3, 15, tzinfo=UTC)
