"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

SLOTS = 1 << 12


def word_count(text: str) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """``sources`` with the ``weights`` in turn as ``weight``, in the order of the source's code points, null last.

    The order comes from a distributed sort: each part's rows are numbered from the sizes of the
    parts before it, of which the driver sees one number each.
    """
    parts = stored(
        sources.orderBy(F.col(source).asc_nulls_last()).withColumn("__at", F.monotonically_increasing_id()), "source-order"
    )
    part, start, rank = F.shiftright("__at", 33), 0, F.lit(0).cast("bigint")
    for number, size in sorted(parts.groupBy(part).count().collect()):
        rank = F.when(part == number, F.lit(start)).otherwise(rank) if start else rank
        start += size
    place = (rank + F.col("__at").bitwiseAND((1 << 33) - 1)) % len(weights)
    return parts.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))).drop("__at")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: shares of ``total`` by weight, none above its cap.

    A source is capped at ``max_epochs`` times its size; what it cannot take goes to the others by
    weight, until all fit. If every source is full, ``total`` is not reached.
    """
    cap = F.col("size") * max_epochs
    level = 0.0  # the target per unit of weight among sources below their caps
    while True:
        full = cap <= F.col("weight") * level
        taken, open_ = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        new = max(level, (total - (taken or 0.0)) / open_) if open_ else level
        if new == level:
            break
        level = new
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def mix_sources(
    docs: DataFrame,
    *,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: list[float] | None = None,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct ``into``: ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    All targets together are ``share`` times all words. ``weights`` go to the sources in turn (5,
    2, 1 by default). Every document is taken for each whole epoch of its source. The rest of
    the target is filled with the documents whose keyed hash is lowest: the sizes of 4096 ranges
    of the hash show where to stop. No document is taken more than ``max_epochs`` times. A null
    source is one of its own; rows that share an id are taken alike; the same seed takes the same.
    """
    slot = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(SLOTS)).cast("int")
    sized = docs.select(F.col(source).alias("source"), word_count(text).alias("size"), slot.alias("slot"))
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("size")), "source-sizes")
    sources = cycled_weights(slots.groupBy("source").agg(F.sum("size").alias("size")), "source", weights or [5.0, 2.0, 1.0])
    total = sources.agg(F.sum("size")).first()[0] or 0
    targets = fill_targets(sources, share * total, max_epochs)
    epochs = F.floor(F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0) + 1e-12)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("size"))
    # A source has at most SLOTS rows here. Of its sums up to each slot, the one nearest the rest is the end.
    sums = slots.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("slot", "size"))).alias("slots"))
    best = F.aggregate(
        "slots",
        F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).alias("stop"), F.col("rest").alias("gap")),
        lambda done, x: F.struct(
            (done["sum"] + x["size"]).alias("sum"),
            F.when(F.abs(F.col("rest") - done["sum"] - x["size"]) < done["gap"], x["slot"]).otherwise(done["stop"]).alias("stop"),
            F.least(done["gap"], F.abs(F.col("rest") - done["sum"] - x["size"])).alias("gap"),
        ),
    )
    plan = targets.join(sums.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))).select(
        F.col("source").alias("__source"), F.struct("size", "target", "epochs", best["stop"].alias("stop")).alias("__plan")
    )
    rows = docs.join(stored(plan, "source-targets"), F.col(source).eqNullSafe(F.col("__source")))
    mix = F.struct(
        word_count(text).alias("size"), F.col("__plan.size").alias("source_size"), F.col("__plan.target").alias("target"),
        (F.col("__plan.epochs") + (slot <= F.col("__plan.stop")).cast("bigint")).alias("copies"),
    )
    return rows.select(*[c for c in docs.columns if c != into], mix.alias(into))


def repeated(docs: DataFrame, copies: Column, into: str = "epoch") -> DataFrame:
    """Each row as often as ``copies`` says, numbered from 1 in ``into``; rows with 0 go."""
    return docs.filter(copies > 0).withColumn(into, F.explode(F.sequence(F.lit(1), copies.cast("int"))))
