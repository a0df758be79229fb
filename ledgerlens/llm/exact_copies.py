"""Exact copies of texts, found so that only possible copies are shuffled.

The first pass hashes every text to bits of a filter and keeps the bits that were hit twice. In
the second pass a text whose bits are not all among them has no copy and passes straight
through; only the others are grouped by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

HASHES = 2
SPREAD = 32  # tasks over which the copies of a text with very many are spread
MANY = 1000  # a text has very many copies if they are over 1 / MANY of all rows, so at most MANY texts do
BITS_PER_ROW, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 27


def filter_size(rows: int) -> int:
    """Bits of the filter for so many rows: at 16 a row, at most 1.4% of unique texts pass for copies.

    The filter is sent to every executor, so it stops at 2^27 bits (2 million words of 64 bits). Beyond
    8 million rows more and more unique texts are grouped by their digest too; the result is the same.
    """
    return min(MOST_BITS, max(LEAST_BITS, 1 << (rows * BITS_PER_ROW - 1).bit_length()))


def _bits(text: str, filter_bits: int) -> list[Column]:
    body = F.coalesce(F.col(text), F.lit(""))
    return [F.pmod(F.xxhash64(body, F.lit(k)), F.lit(filter_bits)) for k in range(HASHES)]


def repeated_bits(docs: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """The bits that more than one text hits, packed into words of 64: ``word`` and ``mask``."""
    bits = docs.select(F.explode(F.array(*_bits(text, filter_bits))).alias("bit"))
    twice = bits.groupBy("bit").count().filter("count > 1")
    return twice.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("mask")
    )


def mark_possible_copies(
    docs: DataFrame, text: str = "text", into: str = "possible_copy", filter_bits: int | None = None
) -> DataFrame:
    """``docs`` with ``into``: false only where no other row has the same text.

    ``filter_bits`` follows from the number of rows unless given (see ``filter_size``).
    """
    filter_bits = filter_bits or filter_size(docs.count())
    words = repeated_bits(docs, text, filter_bits)
    marked, hit = docs, F.lit(True)
    for k, bit in enumerate(_bits(text, filter_bits)):
        marked = marked.withColumn(f"__bit{k}", bit)
    for k in range(HASHES):
        own = F.broadcast(words.select(F.col("word").alias(f"__word{k}"), F.col("mask").alias(f"__mask{k}")))
        marked = marked.join(own, F.shiftright(f"__bit{k}", 6) == F.col(f"__word{k}"), "left")
        set_ = F.expr(f"__mask{k} & shiftleft(1L, int(__bit{k} & 63))") != 0
        hit = hit & F.coalesce(set_, F.lit(False))
    names = [c for c in docs.columns if c != into]
    return marked.select(*names, hit.alias(into))


def copy_report(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", filter_bits: int | None = None
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays; null texts equal empty ones. Of rows that
    also share their id only one is ``kept``. A null id is smaller than any other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_rows = docs.count()
    rows = mark_possible_copies(rows, "text", "maybe", filter_bits or filter_size(n_rows)).select(
        "doc_id", "maybe", F.sha2("text", 256).alias("text_sha256")
    )
    single = rows.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # Stored, so that the joins below don't read and digest the texts again.
    ids = stored(rows.filter("maybe").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows")), "copies")
    groups = ids.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"), (F.count("*") > n_rows // MANY).alias("many")
    )
    many = F.broadcast(groups.filter("many").select("text_sha256", "many"))
    last_part = F.when(F.col("many"), SPREAD - 1).otherwise(0)
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
    part = F.when(F.col("many"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).cast("int")
    parts = ids.join(many, "text_sha256", "left").withColumn("part", part).drop("many")
    grouped = parts.join(groups, ["text_sha256", "part"]).select(
        "doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows"))).alias("row"), "text_sha256"
    )
    return single.union(
        grouped.select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"), "text_sha256",
        )
    )


def without_copies(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", filter_bits: int | None = None
) -> DataFrame:
    """``docs`` with one row of each text: the one with the largest id (see ``copy_report``)."""
    marked = mark_possible_copies(docs, text, "__maybe", filter_bits).withColumn(
        "__digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    )
    possible = marked.filter("__maybe")
    last = possible.groupBy("__digest").agg(F.max(doc_id).alias("__last"))
    # Digest and id together are as good as unique, so copies of one text spread over all tasks.
    kept = possible.join(
        last.withColumnRenamed("__digest", "__of"),
        (F.col("__digest") == F.col("__of")) & F.col(doc_id).eqNullSafe(F.col("__last")), "left_semi",
    ).dropDuplicates(["__digest", doc_id])
    return marked.filter("not __maybe").union(kept).select(*docs.columns)
