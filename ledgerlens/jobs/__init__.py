"""Runnable jobs: each reads the raw tables under a data directory and returns its result.

A job takes ``(spark, data_dir)``; ``data_dir`` holds one ``<table>.parquet`` per table. Where a
job's result can be stated in SQL, the SQL sits beside it as a module constant; it is written
for DuckDB over the same tables registered as views, and the tests compare the two.
"""
