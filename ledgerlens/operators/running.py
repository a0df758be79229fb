"""Running sums over groups of any size.

A plain window function orders a whole group in one task. Here rows are range-partitioned by
group and order, so that a large group spreads over many slices: each slice adds up its own
rows, and the sums of the slices before it (one row per group and slice) are added to them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import ensure_checkpoint_dir

SLICE = "__slice"


def sums_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """``df`` with, per name in ``values``, the sum of that value over the rows before each row.

    "Before" is within the rows of the same ``keys`` (none for the whole table) in ``order``, which
    should leave no ties; the first row has 0. Keys and values must not be NULL. The slices are
    checkpointed to shared storage, so that a repeated task finds every row in the same slice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sliced = (
        df.select("*", *[value.alias(f"__{name}") for name, value in values.items()])
        .repartitionByRange(*[F.col(k) for k in keys], *order)
        .withColumn(SLICE, F.spark_partition_id())
        .checkpoint()
    )
    groups = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, SLICE).agg(*[F.sum(f"__{name}").alias(f"__{name}") for name in values])
    offsets = slices.select(*keys, SLICE, *[F.sum(f"__{name}").over(groups).alias(f"__{name}_offset") for name in values])
    inside = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.select("*", *[F.sum(f"__{name}").over(inside).alias(f"__{name}_within") for name in values])
    return within.join(offsets, [*keys, SLICE]).select(
        *df.columns,
        *[
            (F.coalesce(f"__{name}_within", F.lit(0)) + F.coalesce(f"__{name}_offset", F.lit(0))).alias(name)
            for name in values
        ],
    )
