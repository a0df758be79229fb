"""Drop lines that an earlier document already has.

Documents come in batches of rising ids. The keys of all lines seen so far lie in sorted runs; a
batch is joined against them, keeps the lines that are new and adds them as a run of its own.
Runs have levels: when a level is full, its runs are merged into one of the next level, so that
few runs stay however many batches come.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import with_text_result
from ledgerlens.llm.tables import stored

SPACE = b" \t\n\x0b\x0c\r"
RESULT = "struct<n_lines: bigint, n_dropped: bigint, kept: string>"


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Each line's 16-byte key: of the line stripped and lower-cased; none for a shorter one."""
    out: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(SPACE).lower()
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        out.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return out


class LineRuns:
    """Sorted runs of line keys in levels: files in the shared folder, as many as their size asks for."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def _write(self, keys: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(keys.repartition("key").sortWithinPartitions("key"), "line-runs"))

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Rows of ``keys`` whose ``key`` is in no run."""
        runs = [run for level in self.levels for run in level]
        return keys.join(functools.reduce(DataFrame.union, runs).hint("merge"), "key", "left_anti") if runs else keys

    def add(self, keys: DataFrame) -> None:
        """Add distinct unseen keys as a run, and merge every level that is now full into the next."""
        self._write(keys.select("key"), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(functools.reduce(DataFrame.union, full), level + 1)
            level += 1


def repeated_keys(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Rows of one batch (``doc_id``, ``key``) whose line an earlier document has; adds the batch to ``runs``."""
    first = lines.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    new = stored(runs.unseen(first), "new-lines")
    runs.add(new)
    return lines.join(new, (lines["key"] == new["key"]) & (lines["doc_id"] == new["first_id"]), "left_anti")


def drop_repeated_lines(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", min_chars: int = 10, batches: int = 4,
    into: str = "lines",
) -> DataFrame:
    """``doc_id`` with a struct ``into``: the number of lines, how many went, and the text that is left.

    Lines match when equal after stripping ASCII white space and lower-casing A-Z. Those of at
    least ``min_chars`` characters stay only in the document with the smallest id that has them,
    there as often as they occur; rows that share an id are one document. A null id counts as
    the largest. A null or empty text is one empty line.
    """
    spark = docs.sparkSession
    last = F.lit((1 << 63) - 1)
    own = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), last).alias("doc_id"), F.col(text).alias("text"))

    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({k for k in _keys(t, min_chars) if k}) for t in texts.to_pylist()], pa.list_(pa.binary()))

    bounds = own.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum((F.col("doc_id") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    lines = with_text_result(own, "text", "keys", "array<binary>", lambda: keys, keep=["doc_id"])
    lines = stored(lines.select("doc_id", F.explode("keys").alias("key"), batch.alias("batch")), "lines", ["batch"])
    runs = LineRuns(spark)
    repeated = [
        stored(repeated_keys(lines.filter(F.col("batch") == i).select("doc_id", "key"), runs), "repeated-lines")
        for i in range(len(bounds) + 1)
    ]
    gone = functools.reduce(DataFrame.union, repeated).groupBy("doc_id").agg(F.collect_set("key").alias("gone"))

    def rewrite(batches):
        for part in batches:
            rows = []
            for body, drop in zip(part.column("text").to_pylist(), part.column("gone").to_pylist()):
                parts, drop = (body or "").split("\n"), set(drop or ())
                left = [p for p, k in zip(parts, _keys(body, min_chars)) if k not in drop] if drop else parts
                rows.append({"n_lines": len(parts), "n_dropped": len(parts) - len(left), "kept": "\n".join(left)})
            kind = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())])
            yield pa.record_batch([part.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "lines"])

    out = own.join(gone, "doc_id", "left").mapInArrow(rewrite, f"doc_id bigint, lines {RESULT}")
    return out.select(F.nullif(F.col("doc_id"), last).alias(doc_id), F.col("lines").alias(into))
