"""How text filters interact: what each removes, in any order, and its fair share of all removals.

Removal is a game: a coalition of filters is worth the documents that at least one of them
removes. So a document counts only by the set of filters that it fails, and all the rest follows
from the values of the 32 coalitions. A filter that comes after others removes the difference that
it makes to them; its Shapley value is the potential of all filters less that of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import with_text_result

#: Few words, repetitive words, capitals, symbols, copies.
FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: All denominators up to the number of filters divide this.
SCALE = 60

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from the lowest."""
    body = (text or "").encode()
    words = body.split()
    capitals = len(body) - len(body.translate(None, CAPITALS))
    chars = len(body) if body.isascii() else len(text)
    failed = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * chars, len(body.translate(None, SYMBOLS)) < len(body)
    return sum(fails << k for k, fails in enumerate(failed))


def failure_counts(
    docs: DataFrame, labels: DataFrame, *, part: str = "source", text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per part and set of failed filters (``failed``, as bits): all documents, good ones and toxic ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; unlabelled documents are neither good nor
    toxic. Of the rows with equal texts, all but the one with the smallest id fail E, also if they
    share an id. A null id counts as the largest, a null part as an empty name, a null text as empty.
    """

    def judge(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        digests = pa.array([blake2b((t or "").encode(), digest_size=16).digest() for t in texts], pa.binary())
        return pa.StructArray.from_arrays([pa.array([failed_filters(t) for t in texts], pa.int32()), digests], ["failed", "digest"])

    own = docs.select(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.col(text).alias("text"),
    )
    judged = with_text_result(own, "text", "judged", "struct<failed: int, digest: binary>", lambda: judge, keep=["doc_id", "part"])
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "judged.*", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )
    texts = rows.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    # Count all documents as copies, then take the first of each text out of them again.
    first = texts.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    copy = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    changes = F.explode(F.array(F.struct(copy, F.lit(-1).alias("n")), F.struct("failed", F.lit(1).alias("n")))).alias("change")
    counted = texts.select("part", copy, "good", "toxic", "n").union(
        first.select("part", changes, "good", "toxic").select("part", "change.failed", "good", "toxic", F.col("change.n").cast("bigint"))
    )
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def potentials(values: np.ndarray) -> np.ndarray:
    """``SCALE`` times the potential of every coalition (second axis): its value and the potentials
    of all coalitions with one filter less, shared among its filters."""
    out = np.zeros_like(values)
    for coalition in range(1, values.shape[1]):
        members = [k for k in range(coalition.bit_length()) if coalition >> k & 1]
        out[:, coalition] = (SCALE * values[:, coalition] + sum(out[:, coalition ^ 1 << k] for k in members)) // len(members)
    return out


def coalition_values(which: tuple, counts: pa.StructArray, parts: int) -> tuple[np.ndarray, ...]:
    """Per part all documents, and by coalition those, the good and the toxic ones that it removes.

    ``which`` gives the part and the failed filters of each of ``counts``.
    """
    hit = (np.arange(COALITIONS)[:, None] & np.arange(COALITIONS) != 0).astype(np.int64)
    own = np.zeros((3, parts, COALITIONS), dtype=np.int64)
    for k, name in enumerate(("docs", "good", "toxic")):
        own[k][which] = counts.field(name)
    return own[0].sum(axis=1, keepdims=True), *(own @ hit)


@cache
def _steps() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For every order and step: the order, the step's number, its filter, and the coalition before it."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    filters = np.array([[FILTERS.index(letter) for letter in order] for order in orders])
    before = np.cumsum(1 << filters, axis=1) - (1 << filters)
    number = np.tile(np.arange(1, len(FILTERS) + 1), len(orders))
    return [order for order in orders for _ in FILTERS], number, filters.ravel(), before.ravel()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders and steps of each part, from its coalitions' values."""
    orders, number, own, before = _steps()
    after, everyone = before | 1 << own, COALITIONS - 1
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            rows = batch.slice(at, 64)
            counts = rows.column("counts")
            which = np.repeat(np.arange(rows.num_rows), counts.value_lengths()), counts.flatten().field("failed")
            total, removed, good, toxic = coalition_values(which, counts.flatten(), rows.num_rows)
            potential = potentials(removed)
            here = removed[:, after] - removed[:, before]
            figures = (
                total - removed[:, after],
                here,
                removed[:, 1 << own] - here,
                removed[:, [everyone]] - removed[:, everyone ^ 1 << own],
                good[:, after] - good[:, before],
                toxic[:, after] - toxic[:, before],
                # Each filter takes its Shapley value on average over the 120 orders.
                (potential[:, [everyone]] - potential[:, everyone ^ 1 << own]) * (len(orders) // len(FILTERS) // SCALE),
            )
            names = np.repeat(np.array(rows.column("part").to_pylist(), dtype=object), len(orders))
            yield pa.record_batch(
                [pa.array(names, pa.string()), pa.array(orders * rows.num_rows), pa.array(np.tile(number, rows.num_rows), pa.int32())]
                + [pa.array(f.ravel(), pa.int64()) for f in figures],
                names=[column.split()[0] for column in AUDIT.split(", ")],
            )


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter removes there.

    ``kept`` documents pass this and all earlier steps, ``removed`` ones fail first here,
    ``redundant`` ones fail here but went before; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are among those removed. ``shapley`` is what the filter
    removes in all orders together. See ``failure_counts`` for the arguments and odd rows. Parts
    without documents don't occur; an empty table gives no rows.
    """
    counts = failure_counts(docs, labels, **columns)
    # At most one entry for each set of failed filters.
    values = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("counts"))
    return values.mapInArrow(_audited, AUDIT)
