"""Hard negatives: rows of another label that score nearly as high as an anchor's own neighbours.

Every row carries summaries of its vector: for segments of it, the mean and how far the components
deviate from that. The product of two segments lies within the product of their deviations of that
of their means, so a few numbers bound a whole score. Rows that cannot reach an anchor's best so
far are left out; the bounds of the others are refined over shorter segments, and only what is
still open is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.sources.storage import new_run_dir

#: Vectors of the anchors that all tasks get at once.
ANCHOR_BYTES = 32 << 20
#: Rows, and anchors, compared at once.
TILE = 1024
#: Components in a segment, first for the coarse bounds.
SEGMENTS = 16, 4
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


class Vectors(NamedTuple):
    """Whole-number vectors of one length, with a summary for each length of segment."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    def part(self, rows: slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], [(m[rows], d[rows]) for m, d in self.summaries])


def summarised(ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
    """Per segment its mean and its deviation, both times the square root of its length."""
    summaries = []
    for length in SEGMENTS:
        starts = np.arange(0, values.shape[1], length)
        sizes = np.diff(np.append(starts, values.shape[1]))
        mean = np.add.reduceat(values, starts, axis=1) / np.sqrt(sizes)
        summaries.append((mean, np.sqrt(np.maximum(np.add.reduceat(values**2, starts, axis=1) - mean**2, 0))))
    return Vectors(ids, labels, values, summaries)


class Windows(NamedTuple):
    """What each anchor looks for: ``low`` to ``high`` (both included) for every positive row, or one window without."""

    positive: np.ndarray
    positive_score: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Best:
    """The ``count`` best rows of every window of some anchors, among those seen so far."""

    def __init__(self, anchors: Vectors, windows: Windows, count: int, same_label: bool):
        self.anchors, self.windows, self.count, self.same_label = anchors, windows, count, same_label
        self.need = windows.low.copy()  # the score of the last one that counts, when there are enough
        self.window = self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def see(self, rows: Vectors) -> None:
        anchors = self.anchors
        fits = (rows.labels[:, None] == anchors.labels) == self.same_label
        if self.same_label:
            fits &= rows.ids[:, None] != anchors.ids
        low, high = self.need.min(axis=1), self.windows.high.max(axis=1)
        for (mean, spread), (own_mean, own_spread) in zip(rows.summaries, anchors.summaries):
            middle, margin = mean @ own_mean.T, spread @ own_spread.T
            margin += 1e-9 * (np.abs(middle) + margin) + 1e-6  # covers the rounding
            fits &= (middle + margin >= low) & (middle - margin <= high)
        open_rows, open_anchors = np.flatnonzero(fits.any(axis=1)), np.flatnonzero(fits.any(axis=0))
        if not len(open_rows):
            return
        scores = rows.values[open_rows] @ anchors.values[open_anchors].T
        scores[~fits[np.ix_(open_rows, open_anchors)]] = np.nan
        windows, ids, found = [self.window], [self.ids], [self.scores]
        for k in range(self.need.shape[1]):
            row, anchor = np.nonzero((scores >= self.need[open_anchors, k]) & (scores <= self.windows.high[open_anchors, k]))
            windows.append(open_anchors[anchor] * self.need.shape[1] + k)
            ids.append(rows.ids[open_rows[row]])
            found.append(scores[row, anchor])
        if sum(map(len, windows)) > len(self.window):
            self._keep(*map(np.concatenate, (windows, ids, found)))

    def _keep(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort([ids, -scores, window])
        window = window[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        order, window, last = order[rank < self.count], window[rank < self.count], rank[rank < self.count] == self.count - 1
        self.window, self.ids, self.scores = window, ids[order], scores[order]
        self.need.ravel()[window[last]] = self.scores[last]

    def found(self) -> pa.RecordBatch:
        anchor = self.anchors.ids[self.window // self.need.shape[1]]
        positive = self.windows.positive.ravel()[self.window], self.windows.positive_score.ravel()[self.window]
        # A score beyond the largest long ends there.
        scores = np.clip(self.scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        return pa.record_batch([pa.array(x) for x in (anchor, *positive, self.ids, scores)], names=[c.split()[0] for c in FOUND.split(", ")])


def _vectors(batch: pa.RecordBatch | pa.Table, size: int, scale: float) -> Vectors:
    own = batch.filter(pa.array(np.asarray(pc.list_value_length(batch.column("embedding"))) == size))
    embedding = own.column("embedding")
    flat = (embedding.combine_chunks() if isinstance(embedding, pa.ChunkedArray) else embedding).flatten()
    values = np.floor(scale * flat.to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)
    return summarised(own.column("id").to_numpy(), own.column("label").to_numpy(), values)


def _best_rows(rows: DataFrame, anchors: list[tuple[Vectors, Windows]], count: int, same_label: bool, scale: float) -> DataFrame:
    """The best ``count`` rows for every window of all anchors, with their ``rank``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [
            _Best(own.part(part), Windows(*(w[part] for w in windows)), count, same_label)
            for own, windows in anchors
            for part in (slice(at, at + TILE) for at in range(0, len(own.ids), TILE))
        ]
        for batch in batches:
            for size in {b.anchors.values.shape[1] for b in best}:
                found = _vectors(batch, size, scale)
                for at in range(0, len(found.ids), TILE):
                    tile = found.part(slice(at, at + TILE))
                    for b in best:
                        if b.anchors.values.shape[1] == size:
                            b.see(tile)
        yield from (b.found() for b in best)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _windows(anchors: Vectors, positives: pa.Table, count: int, low: int, high: int) -> Windows:
    """Per anchor and positive row, the scores from ``low`` to ``high`` percent of the positive's; none for a missing one."""
    shape = len(anchors.ids), count
    windows = Windows(np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf))
    order = np.argsort(anchors.ids)
    columns = [positives.column(c).to_numpy() for c in ("anchor_id", "rank", "id", "score")]
    at = np.minimum(np.searchsorted(anchors.ids[order], columns[0]), max(len(order) - 1, 0))
    own = anchors.ids[order][at] == columns[0] if len(order) else np.zeros(0, bool)
    anchor, rank, ids, scores = order[at[own]], *(c[own] for c in columns[1:])
    place = anchor, rank - 1
    windows.positive[place], windows.positive_score[place] = ids, scores
    whole, rest = scores // 100, scores % 100  # whole numbers, without an overflow
    windows.low[place], windows.high[place] = low * whole - (-low * rest // 100), high * whole + high * rest // 100
    return windows


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    scale: float = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """For the rows where ``anchor`` holds: hard negatives for each of their best rows of the same label.

    A score is the inner product of two vectors whose components x became floor(``scale`` * x), so
    equal scores are equal on every machine; the smaller id comes first then. An anchor's positives
    are its first other rows of the same label, as many as ``positives``. For each of them the first
    ``negatives`` rows of other labels follow whose score is ``low`` to ``high`` percent of the
    positive's: ``rank``, ``negative_id`` and ``negative_score``, beside ``anchor_id``,
    ``positive_id`` and ``positive_score``.

    Rows without an id or label take no part, nor do vectors that are null or hold a null or
    non-finite number; vectors of different lengths aren't compared. Of anchors that share an id one
    counts; other rows that repeat count as often as they occur. Scores are exact up to 2^53.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite & (F.size(embedding) > 0))
    columns = [F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(embedding).alias("embedding")]
    rows = own.select(*columns)
    anchors = own.filter(anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = stored(anchors.select("id", "row.*"), "anchors")
    numbers = anchors.agg(F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()[0]
    parts = -(-8 * numbers // ANCHOR_BYTES)
    path = new_run_dir(vectors.sparkSession, "hard-negatives")
    result = vectors.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    result.write.parquet(path)
    for part in range(parts):
        table = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        sizes = set(pc.list_value_length(table.column("embedding")).to_pylist())
        block = [_vectors(table, size, scale) for size in sizes]
        anything = [Windows(*(np.full((len(a.ids), 1), x) for x in (0, 0, -np.inf, np.inf))) for a in block]
        best = _best_rows(rows, list(zip(block, anything)), positives, True, scale).toArrow()
        windows = [_windows(a, best, positives, low, high) for a in block]
        _best_rows(rows, list(zip(block, windows)), negatives, False, scale).write.mode("append").parquet(path)
    found = vectors.sparkSession.read.schema(result.schema).parquet(path)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
