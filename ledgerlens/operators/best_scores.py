"""The products with the highest scores for a group of customers, without scoring all of them."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors get these functions with the task, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP, SCORES_AT_ONCE = 512, 1 << 20
ROUNDING = 1.0001  # Keeps products whose single-precision score may exceed the product of the lengths.


def best_in_strips(tastes: np.ndarray, least: np.ndarray, wanted: int, products: np.ndarray, lengths: np.ndarray):
    """Scores and positions of the ``wanted`` best ``products`` over ``least`` for each row of ``tastes``.

    A score is at most the product of both lengths. ``products`` come longest first, so a customer is
    done as soon as the next strip is too short to change the best ones.
    """
    scores = np.full((len(tastes), wanted), -np.inf, dtype=np.float32)
    places = np.full((len(tastes), wanted), -1)
    reach = np.linalg.norm(tastes, axis=1) * ROUNDING
    left = np.arange(len(tastes))
    for start in range(0, len(products), STRIP):
        left = left[reach[left] * lengths[start] > np.maximum(least[left], scores[left].min(axis=1))]
        if not len(left):
            break
        strip = tastes[left] @ products[start : start + STRIP].T
        at = np.broadcast_to(np.arange(start, start + strip.shape[1]), strip.shape)
        strip, at = np.hstack([scores[left], strip]), np.hstack([places[left], at])
        best = np.argpartition(-strip, wanted - 1, axis=1)[:, :wanted]
        scores[left], places[left] = np.take_along_axis(strip, best, 1), np.take_along_axis(at, best, 1)
    places[scores <= least[:, None]] = -1
    return scores, places


def best_of_block(customers: pa.Table, products: pa.Table) -> pa.Table:
    """The best of a block's products for some customers, and the lowest score among as many as are wanted."""
    schema = pa.schema([
        ("customer", pa.int32()), ("places", pa.list_(pa.int32())), ("ratings", pa.list_(pa.float32())), ("least", pa.float32())
    ])
    if not customers.num_rows or not products.num_rows:
        return schema.empty_table()
    products = products.sort_by([("length", "descending")])
    ids, lengths = products["place"].to_numpy(), products["length"].to_numpy()
    factors = products["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    numbers, wanted, least = (customers[c].to_numpy() for c in ("customer", "wanted", "least"))
    tastes = customers["features"].combine_chunks().flatten().to_numpy().reshape(len(numbers), -1)
    found = []
    for most in np.unique(wanted):
        same = np.flatnonzero(wanted == most)
        for some in np.array_split(same, -(-len(same) * (int(most) + STRIP) // SCORES_AT_ONCE)):
            scores, places = best_in_strips(tastes[some], least[some], int(most), factors, lengths)
            for number, own, at in zip(numbers[some], scores, places):
                found.append((number, ids[at[at >= 0]], own[at >= 0], own.min()))
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*found), schema)], schema=schema)
