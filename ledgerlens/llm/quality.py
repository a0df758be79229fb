"""Quality scores from random-indexing word vectors and a small neural network.

Every token adds the sparse random index vectors of its neighbours to the vector of its own
bucket; the sums over the whole corpus are the word vectors. A document is the mean of its
tokens' vectors, beside the shares of tokens that repeat one of the three before. A network with one hidden layer learns the labels from a
bounded sample of labelled documents, and a temperature fitted on rows that it has not seen
turns its outputs into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, with_text_result
from ledgerlens.llm.words import Words, text_bytes, word_hashes

BUCKETS, SIZE, GAPS = 1 << 14, 32, 3

#: Kinds of bytes: white space 0, small letters and all beyond ASCII 1, capitals 2, digits 3, others 4.
KIND = np.full(256, 4, dtype=np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = 0
KIND[0x61:0x7B] = KIND[0x80:] = 1
KIND[0x41:0x5B], KIND[0x30:0x3A] = 2, 3


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each token (a run of bytes of one kind) and each text's first token."""
    buffer, bounds = text_bytes(texts)
    kind = KIND[buffer]
    cut = np.ones(len(buffer) + 1, dtype=bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    solid = kind[start] > 0
    start, end = start[solid], end[solid]
    words = Words(buffer, bounds, start, end, np.searchsorted(start, bounds))
    return (word_hashes(words) >> np.uint64(40)).astype(np.int64) % BUCKETS, words.first


def _index_vectors() -> np.ndarray:
    """Four places in each bucket's index vector: +1 at the first two, -1 at the others."""
    order = np.random.default_rng(20).random((BUCKETS, SIZE)).argsort(axis=1)
    return order[:, :4]


def word_vectors(docs: DataFrame, text: str = "text", window: int = 2) -> np.ndarray:
    """One vector of unit length for each bucket of tokens, from all texts.

    Tasks add up their own sums, which Spark then adds in a tree; they and the result have a
    fixed size (``BUCKETS`` x ``SIZE`` numbers). Null and empty texts add nothing.
    """

    def add(batches):
        places, sums = _index_vectors(), np.zeros(BUCKETS * SIZE, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch, text) if batch.num_rows else ():
                bucket, first = _tokens(block.column(text))
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for gap in range(1, window + 1):
                    same = doc[gap:] == doc[:-gap]
                    left, right = bucket[:-gap][same], bucket[gap:][same]
                    for own, other in ((left, right), (right, left)):
                        for k in range(4):
                            sums += (1 if k < 2 else -1) * np.bincount(own * SIZE + places[other, k], minlength=len(sums))
        yield pa.record_batch([pa.array([sums.astype(np.int32).tobytes()])], names=["sums"])

    parts = docs.select(text).mapInArrow(add, "sums binary")
    total = parts.rdd.map(lambda row: np.frombuffer(row[0], dtype=np.int32).astype(np.int64)).treeAggregate(
        np.zeros(BUCKETS * SIZE, dtype=np.int64), np.add, np.add, depth=3
    )
    vectors = total.reshape(BUCKETS, SIZE).astype(np.float64)
    vectors -= np.outer(np.abs(vectors).sum(axis=1), vectors.sum(axis=0) / max(np.abs(vectors).sum(), 1))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean token vector of each text, then how many tokens repeat the one 1 to ``GAPS`` places before."""
    bucket, first = _tokens(texts)
    size, sizes, some = vectors.shape[1], np.diff(first), np.flatnonzero(np.diff(first))
    out = np.zeros((len(sizes), size + GAPS), dtype=np.float32)
    if len(some):
        out[some, :size] = np.add.reduceat(vectors[bucket], first[some])
        for gap in range(1, GAPS + 1):
            again = np.flatnonzero(bucket[gap:] == bucket[:-gap])
            doc, before = np.searchsorted(first, again + gap, side="right"), np.searchsorted(first, again, side="right")
            out[:, size + gap - 1] = np.bincount(doc[doc == before] - 1, minlength=len(sizes))
        out[some] /= sizes[some, None]
    return out


class Network(NamedTuple):
    """Two layers over standardised inputs; ``temperature`` divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        inner = np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.hidden)
        return np.column_stack([inner, np.ones(len(x))]) @ self.output

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, rate: float = 0.02) -> Network:
    """Fit to four rows in five by full-batch gradient steps, and the temperature to the fifth.

    Without rows every probability is 0.5; with one label alone the network learns that label.
    """
    rng = np.random.default_rng(7)
    inputs = x.shape[1]
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-4) if len(x) else (np.zeros(inputs), np.ones(inputs))
    net = Network(mean, scale, rng.normal(0, inputs**-0.5, (inputs + 1, hidden)), np.zeros(hidden + 1), 1.0)
    if not len(x):
        return net
    kept_out = rng.permutation(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), dtype=bool)
    z = np.clip((x[~kept_out] - mean) / scale, -8, 8)
    z, target = np.column_stack([z, np.ones(len(z))]), y[~kept_out]
    weights = [net.hidden.copy(), net.output.copy()]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(z @ weights[0])
        wide = np.column_stack([inner, np.ones(len(z))])
        error = (1 / (1 + np.exp(-np.clip(wide @ weights[1], -50, 50))) - target) / len(z)
        back = np.outer(error, weights[1][:-1]) * (1 - inner * inner)
        for i, slope in enumerate((z.T @ back + 1e-5 * weights[0], wide.T @ error + 1e-5 * weights[1])):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.001 * (slope * slope - second[i])
            size = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
            weights[i] -= rate * first[i] / (1 - 0.9**step) / size
    net = net._replace(hidden=weights[0], output=weights[1])
    if kept_out.any():
        logits, sign = net.logits(x[kept_out]), 2 * y[kept_out] - 1
        choices = np.geomspace(0.25, 16, 61)
        net = net._replace(temperature=float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).sum())))
    return net


def fit_quality(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, *, text: str = "text", doc_id: str = "doc_id",
    label: str = "quality", max_rows: int = 16_384,
) -> Network:
    """A network for ``label`` (0 or 1) from at most ``max_rows`` labelled documents, drawn by a hash of their id.

    Rows with a null id or label are left out; of repeated ids the largest label counts.
    """
    rows = labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("__label")).dropna()
    rows = rows.groupBy("__id").agg(F.max("__label").alias("__label"))
    sample = rows.orderBy(F.xxhash64("__id"), "__id").limit(max_rows)  # at most max_rows pairs of numbers
    texts = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text")).join(F.broadcast(sample), "__id")
    pooled = with_text_result(
        texts, "__text", "__x", "binary",
        lambda: lambda block: pa.array([row.tobytes() for row in _pooled(block, vectors)], pa.binary()),
        keep=["__id", "__label"],
    )
    found = sorted((r[0], r[1], bytes(r[2])) for r in pooled.collect())
    x = np.array([np.frombuffer(r[2], dtype=np.float32) for r in found], dtype=np.float64)
    return fit_network(x.reshape(len(found), vectors.shape[1] + GAPS), np.array([r[1] for r in found]))


def score_quality(
    docs: DataFrame, vectors: np.ndarray, network: Network, *, text: str = "text", into: str = "quality_score",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the probability of label 1 in ``into``; null and empty texts get one score of their own."""

    def score(block: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(_pooled(block, vectors)), pa.float64())

    return with_text_result(docs, text, into, "double", lambda: score, keep=keep)
