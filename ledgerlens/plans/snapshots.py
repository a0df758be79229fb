"""Table maintenance written as new snapshots; the source is never modified.

Each function computes the whole new table lazily and writes it in one job to a new folder.
The write is atomic at job commit and deterministic, so a rerun into the same folder produces
the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import clean_property_transfers
from ledgerlens.operators.inventory import discount_low_stock, null_key_purge
from ledgerlens.sources.storage import read_snapshot, write_snapshot


def snapshot_cleaned_transfers(spark: SparkSession, transfers: DataFrame, path: str) -> DataFrame:
    """Clean property transfers and write the result as a new snapshot at ``path``."""
    write_snapshot(clean_property_transfers(transfers), path)
    return read_snapshot(spark, path)


def maintain_catalog(spark: SparkSession, products: DataFrame, path: str, limit: int = 500, factor: str = "0.80") -> DataFrame:
    """Remove rows without a code, then discount low-stock prices once, as a new snapshot.

    The discount is computed from the source prices each run, so it never compounds.
    """
    write_snapshot(discount_low_stock(null_key_purge(products), limit=limit, factor=factor), path)
    return read_snapshot(spark, path)
