"""The language of a text from word frequencies, with letter sequences for words never seen.

A known word adds its log frequency in each language. An unseen word is judged by its longest
known n-grams: of five letters and, where none is known, of four, three, two and one.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, with_text_result
from ledgerlens.llm.words import SliceHashes, ranges

LONGEST = 5
UNKNOWN = "und"
PREDICTION = "struct<lang: string, score: double>"


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


class _Text(NamedTuple):
    hashes: SliceHashes  # over the characters, with every other than a letter alike
    start: np.ndarray  # of each word
    end: np.ndarray
    doc: np.ndarray
    count: int  # of documents


def _read(texts: pa.Array, letters: np.ndarray) -> _Text:
    """The words of a block: runs of letters, in lower case."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), dtype=np.uint32)
    inner = letters[codes]
    start, end = np.flatnonzero(inner[1:] & ~inner[:-1]) + 1, np.flatnonzero(inner[:-1] & ~inner[1:]) + 1
    bounds = np.cumsum([len(t) + 1 for t in lowered])
    values = np.where(inner, codes + 2, 1).astype(np.uint64)
    return _Text(SliceHashes(values), start, end, np.searchsorted(bounds, start), len(lowered))


def _grams(text: _Text, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of words with their edges, and the index of each one's word."""
    first = start - (n > 1)
    sizes = np.maximum(end + (n > 1) - first - n + 1, 0)
    at = ranges(first, sizes)
    return text.hashes(at, at + n), np.repeat(np.arange(len(start)), sizes)


class LanguageModel(NamedTuple):
    """Sorted hashes and their log frequencies per language: of words, then of n-grams by length."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def known(self, kind: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes the model has, and their rows."""
        keys = self.keys[kind]
        if not len(keys):
            return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, at


def _predict(texts: pa.Array, model: LanguageModel, letters: np.ndarray) -> pa.Array:
    text = _read(texts, letters)
    hashes, place, word = np.unique(text.hashes(text.start, text.end), return_index=True, return_inverse=True)
    start, end = text.start[place], text.end[place]
    scores = np.zeros((len(hashes), len(model.languages)))
    seen, at = model.known(0, hashes)
    scores[seen] = model.logs[0][at[seen]]
    open_ = np.flatnonzero(~seen)
    for n in range(LONGEST, 0, -1):
        grams, owner = _grams(text, start[open_], end[open_], n)
        seen, at = model.known(n, grams)
        owner, rows = owner[seen], model.logs[n][at[seen]]
        counts = np.bincount(owner, minlength=len(open_))
        some = counts > 0
        for k in range(len(model.languages)):
            scores[open_[some], k] = np.bincount(owner, rows[:, k], minlength=len(open_))[some] / counts[some]
        open_ = open_[~some]
    totals = np.stack([np.bincount(text.doc, scores[word, k], minlength=text.count) for k in range(len(model.languages))], axis=1) \
        if model.languages else np.zeros((text.count, 0))
    has_words = np.bincount(text.doc, minlength=text.count) > 0
    if not model.languages:
        return pa.array([{"lang": UNKNOWN, "score": 0.0}] * text.count, pa.struct([("lang", pa.string()), ("score", pa.float64())]))
    best = totals.argmax(axis=1)
    chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.where(has_words, np.array(model.languages, dtype=object)[best], UNKNOWN)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(np.where(has_words, chance, 0.0))], names=["lang", "score"]
    )


def fit_languages(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", rows_each: int = 1000
) -> LanguageModel:
    """Frequencies from about ``rows_each`` documents of each language, drawn by a hash of their id.

    Rows without a language or text are left out. Words and n-grams seen once are not kept.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        empty = np.zeros(0, dtype=np.uint64), np.zeros((0, 0))
        return LanguageModel([], [empty[0]] * (LONGEST + 1), [empty[1]] * (LONGEST + 1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_each / sizes[k]))])
    drawn = F.pmod(F.xxhash64("id", F.lit("languages")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def count(batches):
        letters = _letters()
        for batch in batches:
            for block in text_blocks(batch, "text") if batch.num_rows else ():
                words = _read(block.column("text"), letters)
                own = np.array([languages.index(k) for k in block.column("lang").to_pylist()])[words.doc]
                for kind in range(LONGEST + 1):
                    if kind:
                        hashes, owner = _grams(words, words.start, words.end, kind)
                    else:
                        hashes, owner = words.hashes(words.start, words.end), np.arange(len(own))
                    order = np.lexsort([hashes, own[owner]])
                    pairs = np.stack([own[owner][order].astype(np.uint64), hashes[order]])
                    new = np.flatnonzero(np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])[: pairs.shape[1]])
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(new), kind, dtype=np.int32)),
                            pa.array(pairs[0, new].astype(np.int32)),
                            pa.array(pairs[1, new].view(np.int64)),
                            pa.array(np.diff(np.append(new, pairs.shape[1]))),
                        ],
                        names=["kind", "own", "hash", "n"],
                    )

    counts = rows.filter(drawn).mapInArrow(count, "kind int, own int, hash bigint, n bigint")
    counts = counts.groupBy("kind", "own", "hash").agg(F.sum("n").alias("n")).toArrow()
    kind, own, n = (counts.column(c).to_numpy() for c in ("kind", "own", "n"))
    hashes = counts.column("hash").to_numpy().view(np.uint64)
    keys, logs = [], []
    for k in range(LONGEST + 1):
        at = kind == k
        key, row = np.unique(hashes[at], return_inverse=True)
        table = np.zeros((len(key), len(languages)))
        table[row, own[at]] = n[at]
        total, kept = table.sum(axis=0), table.sum(axis=1) > 1
        keys.append(key[kept])
        logs.append(np.log((table[kept] + 0.1) / (total + 0.1 * len(key) + 1)).astype(np.float32))
    return LanguageModel(languages, keys, logs)


def predict_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", into: str = "language", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a struct ``into``: the likeliest language and its probability.

    A null text and one without letters get ``und`` and 0. Equal languages go by their name.
    """
    parts = tuple(model)

    def start():
        letters, own = _letters(), LanguageModel(*parts)
        return lambda texts: _predict(texts, own, letters)

    return with_text_result(docs, text, into, PREDICTION, start, keep=keep)
