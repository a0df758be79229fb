"""Connected components of a large graph, as a few rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def _closer(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, then all its neighbours, linked to the smallest one near it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    links = both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), "low").distinct()
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high")
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(moved.select("high", F.col("least").alias("low")))
        .filter("high > low")
        .distinct()
    )


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node with a link.

    Self-links and nulls are ignored; repeated links count once. Every round is written to the
    shared folder and compared with the last by its size and a checksum.
    """
    links = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).filter(
        F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second))
    )
    links, before = stored(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_closer(links), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
