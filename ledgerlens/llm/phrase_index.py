"""A full-text index of one shard: suffix order, wavelet-tree ranks and sampled positions.

The text is an array of symbols. Symbol 0 stands for every word that no phrase holds and for
the gaps between documents; each 0 is a terminator of its own, ordered by position, so that the
order of two suffixes is settled at the first of them and sorting takes few rounds.
"""

from __future__ import annotations

import numpy as np


class WaveletRanks:
    """How often a symbol occurs before a row: one bit array per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.bits = max(1, int(size - 1).bit_length())
        symbols = symbols.astype(np.min_scalar_type(size))  # narrow, to move fewer bytes
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for bit in reversed(range(self.bits)):
            high = (symbols & (1 << bit)) != 0
            ones = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(high, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[~high], symbols[high]])
        self.first = self._descend(np.arange(size), np.zeros(size, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            before = ones[rows]
            rows = np.where((symbols >> (self.bits - 1 - level)) & 1 == 1, zeros + before, rows - before)
        return rows

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._descend(symbols, rows) - self.first[symbols]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length.

    ``text`` must end with 0. Suffixes that are already alone in their group drop out of
    the later rounds.
    """
    n = len(text)
    sizes = np.bincount(text)
    before = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    rank = before[text]
    ends = np.flatnonzero(text == 0)
    rank[ends] = np.arange(len(ends))
    open_ = np.flatnonzero((text != 0) & (sizes[text] > 1))
    step = 1
    while len(open_):
        key = (rank[open_] << 32) | rank[open_ + step]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        index = np.arange(len(key))
        group, part = key >> 32, np.empty(len(key), dtype=bool)
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        part[0], part[1:] = True, key[1:] != key[:-1]
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        part_start = np.maximum.accumulate(np.where(part, index, 0))
        rank[open_] = group + part_start - group_start
        alone = part & np.concatenate([part[1:], [True]])
        open_ = open_[~alone]
        step *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    return order


class PhraseIndex:
    """Finds phrases in ``text`` (symbols under ``size``) by backward search."""

    def __init__(self, text: np.ndarray, size: int, sample: int = 16):
        self.text_size = len(text)
        order = suffix_order(text)
        self.before = text[order - 1]  # the symbol before each suffix; the last, 0, before the first
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.ranks = WaveletRanks(self.before, size)
        # Steps back through the text end at a terminator, so those rows are sampled too.
        self.sampled = np.flatnonzero((order % sample == 0) | (self.before == 0))
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, with the range of rows that start with each.

        Each row of ``phrases`` is aligned to the right and filled with -1 on its left.
        """
        alive = np.arange(len(phrases))
        low, high = self.smaller[phrases[:, -1]], self.smaller[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
            symbol = phrases[alive, column]
            more = symbol >= 0
            at = symbol[more]
            low[more] = self.smaller[at] + self.ranks.rank(at, low[more])
            high[more] = self.smaller[at] + self.ranks.rank(at, high[more])
        found = low < high
        return alive[found], low[found], high[found]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: step back to a sampled row and add the steps."""
        position = np.empty(len(rows), dtype=np.int64)
        open_, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled, rows), len(self.sampled) - 1)
            known = self.sampled[at] == rows
            position[open_[known]] = self.positions[at[known]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return position
