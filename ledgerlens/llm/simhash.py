"""Near duplicates by 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints at most two bits apart agree in the second half, or differ by at most one bit
in the first. So a table holds both halves of every fingerprint, and each fingerprint looks up
its own second half and the 33 values around its first half; the whole distance is checked last.
Values that very many fingerprints share would pair them all: their fingerprints are linked
through the 65 values within one bit of each, of which two fingerprints share one exactly if
they are at most two bits apart.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import with_text_result
from ledgerlens.llm.components import components
from ledgerlens.llm.tables import stored


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash over XXH64 (seed 42) of the shingles of ``size`` lower-cased words; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - size + 1)
    shingles = [joined[a:b] for a, b in zip(starts[:count].tolist(), ends[-count:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, count, 1 << 15):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles[part : part + (1 << 15)], repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", size: int = 3, into: str = "fingerprint", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit number."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, size) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64))

    return with_text_result(docs, text, into, "bigint", lambda: compute, keep=keep)


def similar_fingerprints(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``fingerprint`` at most two bits apart.

    Every pair is linked directly, or both through a third fingerprint where more than
    ``crowd`` fingerprints share half their bits.
    """
    half = (F.lit(0), F.shiftrightunsigned("fingerprint", 32)), (F.lit(1), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    table = prints.select("fingerprint", F.explode(F.array(*[F.struct(s.alias("part"), v.alias("value")) for s, v in half])).alias("at"))
    table = table.select("at.part", "at.value", "fingerprint")
    crowded = table.groupBy("part", "value").count().filter(F.col("count") > crowd).select("part", "value")
    crowded = stored(crowded, "crowded-halves")
    near = [F.struct(half[1][0].alias("part"), half[1][1].alias("value"))] + [
        F.struct(half[0][0].alias("part"), half[0][1].bitwiseXOR(F.lit(flip).cast("bigint")).alias("value"))
        for flip in (0, *(1 << bit for bit in range(32)))
    ]
    probes = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*near)).alias("at")).select("a", "at.part", "at.value")
    entries = table.join(crowded, ["part", "value"], "left_anti")
    pairs = probes.join(entries.withColumnRenamed("fingerprint", "b"), ["part", "value"]).filter(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    )
    dense = table.join(crowded, ["part", "value"], "left_semi").select("fingerprint").distinct()
    around = F.array(F.lit(0).cast("bigint"), *[F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64)])
    shared = (
        dense.select("fingerprint", F.explode(around).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.collect_list("fingerprint").alias("all"))  # at most 65 lie within one bit of a value
        .filter(F.size("all") > 1)
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
        .filter("a != b")
    )
    return pairs.select("a", "b").union(shared)


def near_duplicate_groups(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Texts whose fingerprints are at most two bits apart are linked; ``component_id`` is the
    smallest id that a document reaches by links. Texts without words share fingerprint 0. Shorter
    texts than a shingle are one shingle. Ids that are null are never the smallest; a group with
    no other has a null ``component_id``. Repeated rows are returned as often as they occur.
    """
    rows = with_fingerprints(docs, text=text, size=size, keep=[doc_id])
    rows = stored(rows.select(F.col(doc_id).alias("doc_id"), "fingerprint"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(similar_fingerprints(prints.select("fingerprint")), "a", "b")
    joined = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(least, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id; rows with a null id stay."""
    groups = near_duplicate_groups(docs, text=text, doc_id=doc_id, size=size)
    dropped = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti")
