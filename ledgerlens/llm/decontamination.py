"""Find passages of test sets in documents with a full-text index of each shard.

The phrases of the test items (every run of ``window`` words; a shorter item is one phrase) are
read in blocks of bounded size. Each task indexes its texts shard by shard, searches all
phrases of the block in the index and merges the places found into spans. No row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import with_text_result
from ledgerlens.llm.phrase_index import PhraseIndex
from ledgerlens.llm.words import WORD_BYTES, find_words, ranges, text_bytes, word_hashes

FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, items: array<string>>"


class Phrases:
    """Distinct phrases of a block of items as rows of word symbols, and the items of each."""

    def __init__(self, names: list[str], texts: list[str], window: int):
        words = find_words(*text_bytes(pa.array(texts, pa.large_string())), WORD_BYTES)
        self.known, symbols = np.unique(word_hashes(words), return_inverse=True)
        rows, owners = [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            item = symbols[a:b] + 1
            if len(item) >= window:
                own = np.lib.stride_tricks.sliding_window_view(item, window)
            elif len(item):
                own = np.concatenate([np.full(window - len(item), -1), item])[None]
            else:
                continue
            rows.append(own)
            owners.append(np.full(len(own), i))
        self.names = np.array(names, dtype=object)
        if rows:
            self.rows, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([phrase.ravel(), np.concatenate(owners)]), axis=1)
            self.items, self.item_of = np.searchsorted(pairs[0], np.arange(len(self.rows) + 1)), pairs[1]
        else:
            self.rows, self.items, self.item_of = np.zeros((0, window), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.lengths = (self.rows >= 0).sum(axis=1)


def _search(texts: pa.Array, phrases: Phrases) -> pa.Array:
    words = find_words(*text_bytes(texts), WORD_BYTES)
    counts = np.diff(words.first)
    hashes = word_hashes(words)
    spans: dict[int, list[dict]] = {}
    items: dict[int, set[str]] = {}
    if len(hashes) and len(phrases.rows):
        at = np.minimum(np.searchsorted(phrases.known, hashes), len(phrases.known) - 1)
        symbols = np.where(phrases.known[at] == hashes, at + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(symbols)) + doc  # one gap after each document
        shard = np.zeros(len(symbols) + len(counts), dtype=np.int64)
        shard[place] = symbols
        index = PhraseIndex(shard, len(phrases.known) + 1)
        found, low, high = index.search(phrases.rows)
        phrase = np.repeat(found, high - low)
        position = index.locate(ranges(low, high - low))
        change = np.bincount(position, minlength=len(shard) + 1) - np.bincount(
            position + phrases.lengths[phrase], minlength=len(shard) + 1
        )
        hit = np.concatenate([[False], (np.cumsum(change)[:-1] > 0)[place], [False]])
        edge = np.concatenate([[False], doc[1:] != doc[:-1], [False]])
        first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[:-1]))
        last = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:]))
        for a, b in zip(first.tolist(), last.tolist()):
            d = int(doc[a])
            origin = words.bounds[d]
            continued = (words.buffer[origin : words.end[b]] & 0xC0) == 0x80  # bytes that start no character
            before = int(words.start[a] - origin)
            spans.setdefault(d, []).append(
                {
                    "first": a - int(words.first[d]),
                    "last": b - int(words.first[d]),
                    "start": before - int(continued[:before].sum()),
                    "end": len(continued) - int(continued.sum()),
                }
            )
        starts_in = np.searchsorted(words.first + np.arange(len(words.first)), position, side="right") - 1
        for d, q in np.unique(np.stack([starts_in, phrase]), axis=1).T.tolist():
            items.setdefault(d, set()).update(phrases.names[phrases.item_of[phrases.items[q] : phrases.items[q + 1]]])
    rows = [
        {"n_words": n, "spans": spans.get(d, []), "items": sorted(items.get(d, ()))} for d, n in enumerate(counts.tolist())
    ]
    span = pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))


def _item_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    names, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if row[1]:
            names.append(row[0] or "")
            texts.append(row[1])
            size += len(row[1])
        if size >= limit:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_chars: int = 8 << 20,
    keep: list[str] | None = None,
    into: str = "passages",
) -> DataFrame:
    """``docs`` with a struct ``into``: the word count, the merged spans of test passages in the
    text (first and last word, and the characters from ``start`` up to ``end``), and the ids of
    the items found, sorted.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z match a-z. At most
    ``block_chars`` characters of items (and one item more) are held at a time; further items
    take another pass over the texts within the same tasks. A null or empty text has no words
    and no spans; an item without words is found nowhere; repeated items and rows each count;
    without items nothing is found. ``keep`` names the columns to pass on (default: all), and a
    column already named ``into`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    blocks = []
    for number, (names, texts) in enumerate(_item_blocks(items, item_id, item_text, block_chars)):
        if not texts and number:
            break
        phrases = Phrases(names, texts, window)
        column = f"__passages_{number}"
        docs = with_text_result(
            docs, text, column, FOUND, lambda phrases=phrases: lambda texts: _search(texts, phrases),
            keep=list(dict.fromkeys([*kept, text, *blocks])),
        )
        blocks.append(column)
    return docs.select(*kept, (F.col(blocks[0]) if len(blocks) == 1 else _merged(blocks)).alias(into))


def _merged(blocks: list[str]) -> Column:
    """One result out of those of several blocks of items: overlapping or touching spans join."""
    spans = F.array_sort(F.concat(*[F.col(f"{b}.spans") for b in blocks]))
    empty = F.expr("array_repeat(named_struct('first', 0L, 'last', 0L, 'start', 0L, 'end', 0L), 0)")

    def add(done: Column, span: Column) -> Column:
        top = F.element_at(done, -1)
        joined = F.struct(
            top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"),
            top["start"].alias("start"), F.greatest(top["end"], span["end"]).alias("end"),
        )
        touches = (F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.struct(
        F.col(f"{blocks[0]}.n_words").alias("n_words"),
        F.aggregate(spans, empty, add).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(f"{b}.items") for b in blocks]))).alias("items"),
    )


def words_in_passages(passages: str = "passages") -> Column:
    """How many words of a text lie in its spans."""
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(passages: str = "passages", share: int = 20) -> Column:
    """Whether test passages make up at least one word in ``share`` of a text."""
    hit = words_in_passages(passages)
    return (hit > 0) & (hit * share >= F.col(f"{passages}.n_words"))


def without_passages(text: str = "text", passages: str = "passages") -> Column:
    """The text with the characters of its spans taken out."""
    spans = F.col(f"{passages}.spans")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    cut = F.aggregate(
        spans, start,
        lambda s, x: F.struct(
            F.concat(s["done"], F.substring(F.col(text), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))).alias("done"),
            x["end"].alias("at"),
        ),
    )
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(
        F.concat(cut["done"], F.substring(F.col(text), (cut["at"] + 1).cast("int"), F.length(text)))
    )
