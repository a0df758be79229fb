"""Exact order statistics by selection over value histograms.

The input is a histogram: one row per (group, integer value) with a count. Values are first
counted per block of ``2 ** block_bits`` values; a running count over the blocks (one row per
block, not per row or value) finds the block holding each wanted rank; only the values of those
blocks are then ranked. No task ever orders all of one group's values, however many rows the
group holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_ranks(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    ranks: Mapping[str, Column],
    block_bits: int = 10,
) -> DataFrame:
    """Per group, the value at each 1-based rank in ascending order.

    ``ranks`` maps an output column name to a rank expression that may use ``__tot``, the
    group's total count. Returns one row per group: the keys, ``__tot`` and one column per rank.
    """
    hist = hist.withColumn("__block", F.shiftright(F.col(value).cast("bigint"), block_bits))
    blocks = hist.groupBy(*keys, "__block").agg(F.sum(count).alias("__bc"))
    upto = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("__cum", F.sum("__bc").over(upto)).withColumn(
        "__tot", F.sum("__bc").over(Window.partitionBy(*keys))
    )
    wanted = F.array(*[F.struct(F.lit(name).alias("which"), expr.cast("bigint").alias("rank")) for name, expr in ranks.items()])
    located = blocks.select(*keys, "__block", "__bc", "__cum", "__tot", F.explode(wanted).alias("__r")).filter(
        (F.col("__cum") - F.col("__bc") < F.col("__r.rank")) & (F.col("__r.rank") <= F.col("__cum"))
    )
    targets = located.select(
        *keys,
        "__block",
        "__tot",
        F.col("__r.which").alias("__which"),
        (F.col("__r.rank") - (F.col("__cum") - F.col("__bc"))).alias("__rank_in_block"),
    )
    within = Window.partitionBy(*keys, "__block").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = hist.join(targets.select(*keys, "__block").distinct(), [*keys, "__block"])
    ranked = chosen.withColumn("__cum_in_block", F.sum(count).over(within))
    picked = ranked.join(targets, [*keys, "__block"]).filter(F.col("__cum_in_block") >= F.col("__rank_in_block"))
    return picked.groupBy(*keys, "__tot").agg(
        *[F.min(F.when(F.col("__which") == F.lit(name), F.col(value))).alias(name) for name in ranks]
    )
