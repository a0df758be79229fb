"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.storage import new_run_dir, write_snapshot


def stored(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once and read back: later steps start here, and a lost executor costs none of it."""
    path = new_run_dir(df.sparkSession, purpose)
    write_snapshot(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
