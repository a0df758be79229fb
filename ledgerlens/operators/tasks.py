"""How many tasks an amount of rows is dealt to, so that a task's memory doesn't grow with the table.

Parquet packs order lines so tightly that one file split holds many millions of them, and grouping
by nearly unique keys then keeps a split's rows in memory. Rows dealt by key first are grouped in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
SLICES = 16


def tasks_for(rows: DataFrame, count: int | None = None) -> int:
    """At least one task for each core, and more once they would get over ``ROWS_PER_TASK`` of the
    ``rows``, or of the ``count`` rows that are made from them."""
    count = rows.count() if count is None else count
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))


def join_sliced(rows: DataFrame, few: DataFrame, key: str, other: str, tasks: int) -> DataFrame:
    """Inner join on ``key`` where one key may hold a large part of ``rows``: its rows are cut into slices by ``other``."""
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(other), F.lit(SLICES)).cast("int")).repartition(tasks, key, "__slice")
    copies = few.withColumn("__slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return sliced.join(copies, [key, "__slice"]).drop("__slice")
