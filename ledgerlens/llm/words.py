"""Words of many texts at once, as positions in one byte buffer and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes to themselves with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes to values that count from 1, so that no word hashes like a longer one.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_LOWER_VALUES = _VALUES[LOWER]

#: Bytes of words made of ASCII letters, digits and every character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_low : _high + 1] = True

#: Bytes of words divided by ASCII white space.
SOLID_BYTES = np.ones(256, dtype=bool)
SOLID_BYTES[[0x20, *range(0x09, 0x0E)]] = False


class Words(NamedTuple):
    buffer: np.ndarray  # the bytes of all texts, one after the other
    bounds: np.ndarray  # where each text starts in it, and where the last ends
    start: np.ndarray  # of each word, in bytes
    end: np.ndarray
    first: np.ndarray  # the index of each text's first word, and the number of all words


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one buffer and the bounds of each; a null is an empty text."""
    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    buffer = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return buffer, bounds - bounds[0]


def find_words(buffer: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of bytes for which ``inside`` is true; no word crosses the end of a text."""
    inner = np.zeros(len(buffer) + 2, dtype=bool)
    inner[1:-1] = inside[buffer]
    opens, closes = inner[1:-1] & ~inner[:-2], inner[1:-1] & ~inner[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(buffer))]
    opens[cuts] = inner[1:-1][cuts]
    closes[cuts - 1] = inner[1:-1][cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(buffer, bounds, start, end, np.searchsorted(start, bounds))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers, step = np.ones(1, dtype=np.uint64), base
        while len(powers) < size:
            powers = np.concatenate([powers, powers * np.uint64(step)])
            step = step * step & _MASK
        out.append(powers[:size])
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that low bits can serve as buckets."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class SliceHashes:
    """64-bit hashes of slices of ``values`` (numbers from 1 up), equal for equal slices."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, power[:-1], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``sizes[i]`` of each, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_hashes(words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased unless told otherwise."""
    return SliceHashes((_LOWER_VALUES if lower else _VALUES)[words.buffer])(words.start, words.end)
