"""Predefined reports and jobs over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB equivalents of the exact queries for cross-checking.
"""
