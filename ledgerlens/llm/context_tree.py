"""Context-tree weighting over bytes: a prediction from every context depth, weighed by the evidence.

A gram is a number of seven bytes: the last byte of a context first, then the ones before it, then
the byte that follows. Each byte is eight binary choices, so each context has a node for every
way to begin the next byte. A node's own Krichevsky-Trofimov estimate competes with the product
of the same nodes one byte deeper; the weights follow from how well either codes all the training
data. The tree is worked out in parts: contexts with the same last ``TOP + 1`` bytes belong to one
part, and the depths up to ``TOP`` are common to all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 6
TOP = 2


class Nodes(NamedTuple):
    """Nodes of one depth and choice, how often 0 and 1 followed, and how well deeper contexts code that (in nats)."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None


class Mixture(NamedTuple):
    """Per node: the estimates mixed so far, the share still open, and the chance of a 1 if no deeper context is known."""

    mixed: np.ndarray
    left: np.ndarray
    chance: np.ndarray


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, product = x + 6, np.ones_like(x)
    for k in range(6):
        product *= x + k
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - np.log(product)


_SMALL = {more: _log_gamma(np.arange(4096) + more) for more in (0.5, 1.0)}


def _log_gamma_above(n: np.ndarray, more: float) -> np.ndarray:
    out = _SMALL[more][np.minimum(n, 4095)]
    large = n > 4095
    out[large] = _log_gamma(n[large] + more)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    return _log_gamma_above(zeros, 0.5) + _log_gamma_above(ones, 0.5) - _log_gamma_above(zeros + ones, 1.0) - np.log(np.pi)


def _upwards(nodes: Nodes, step: int, depths: int) -> tuple[list[tuple[np.ndarray, ...]], Nodes]:
    """Per depth, deepest first: each node's place in the depth before, its counts and its own share. Then the nodes above."""
    levels = []
    node, zeros, ones, below = nodes
    for _ in range(depths):
        alone = log_estimate(zeros, ones)
        if below is None:
            share, weighed = np.ones(len(node)), alone
        else:
            share, weighed = 1 / (1 + np.exp(np.minimum(below - alone, 700))), np.logaddexp(alone, below) - np.log(2)
        node, up = np.unique(node >> (8 + step) << step | node & ((1 << step) - 1), return_inverse=True)
        levels.append((up, zeros, ones, share))
        zeros, ones = (np.bincount(up, n).astype(np.int64) for n in (zeros, ones))
        below = np.bincount(up, weighed)
    return levels, Nodes(node, zeros, ones, below)


def _downwards(levels: list[tuple[np.ndarray, ...]], above: Mixture) -> Mixture:
    """Mix in each depth's estimate; a node without data leaves its share to the depth before."""
    for up, zeros, ones, share in reversed(levels):
        mixed, left, chance = (x[up] for x in above)
        seen, estimate = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
        above = Mixture(
            np.where(seen, mixed + left * share * estimate, mixed),
            np.where(seen, left * (1 - share), left),
            np.where(seen, mixed + left * estimate, chance),
        )
    return above


def _deepest(grams: np.ndarray, n: np.ndarray, step: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes of choice ``step`` at full depth, each gram's place in them, and its choice."""
    node, choice = grams >> (8 - step), grams >> (7 - step) & 1
    new = np.append(True, node[1:] != node[:-1])
    first = np.flatnonzero(new)
    ones = np.add.reduceat(n * choice, first)
    return Nodes(node[first], np.add.reduceat(n, first) - ones, ones, None), np.cumsum(new) - 1, choice


def part_totals(grams: np.ndarray, n: np.ndarray) -> list[Nodes]:
    """What one part adds to the nodes of depth ``TOP``, for each of the eight choices.

    ``grams`` are sorted and distinct, ``n`` tells how often each occurs in training (or 0).
    """
    return [_upwards(_deepest(grams, n, step)[0], step, DEPTH - TOP)[1] for step in range(8)]


def top_mixtures(totals: list[Nodes]) -> list[tuple[np.ndarray, Mixture]]:
    """For each choice the sorted nodes of depth ``TOP`` and their mixtures, from the sums over all parts."""
    out = []
    for step, nodes in enumerate(totals):
        levels, root = _upwards(nodes, step, TOP + 1)
        size = len(root.node)
        out.append((nodes.node, _downwards(levels, Mixture(np.zeros(size), np.ones(size), np.full(size, 0.5)))))
    return out


def log_probabilities(grams: np.ndarray, n: np.ndarray, top: list[tuple[np.ndarray, Mixture]]) -> np.ndarray:
    """log10 of the probability that each gram's last byte follows its context, for all grams of one part."""
    logs = np.zeros(len(grams))
    for step, (known, mixtures) in enumerate(top):
        nodes, where, choice = _deepest(grams, n, step)
        levels, above = _upwards(nodes, step, DEPTH - TOP)
        at = np.searchsorted(known, above.node)
        chance = _downwards(levels, Mixture(*(x[at] for x in mixtures))).chance[where]
        logs += np.log10(np.where(choice == 1, chance, 1 - chance))
    return logs
