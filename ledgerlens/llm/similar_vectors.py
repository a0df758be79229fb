"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors of cosine c lie at the squared distance 2 - 2c. Vectors are rotated, which spreads
that distance evenly, and split into blocks of a few dimensions: two vectors as close as asked lie
in at least one block within the block's share of the squared distance. So every block is a range
join of its own, over cells along its first coordinate, and what any of them finds is checked as a
whole. Coordinates are rounded to whole numbers, so that all tasks agree on a pair to the last bit;
pairs too close to the threshold to tell from them are checked with the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import stored

#: The length of a rotated vector in whole numbers: products of two stay exact in single precision.
LENGTH = 4000
#: Vectors of a cell that one task compares with all others of it.
CELL_ROWS = 1 << 16
#: Vectors on each side of a comparison in memory.
TILE = 2048
PLACE = ["label", "size", "block", "cell"]


def is_direction(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all its components finite, and one not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors with a direction, in double precision."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    def scaled(x: Column) -> Column:
        most = F.array_max(F.transform(x, F.abs)).cast("double")
        return F.transform(x, lambda c: c.cast("double") / most)

    a, b = scaled(a), scaled(b)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


class Blocks:
    """How vectors of one size are split, and how far two of cosine ``threshold`` can lie apart in each block."""

    def __init__(self, size: int, blocks: int, threshold: float):
        error = size**0.5 / 2 / LENGTH
        parts = np.array_split(np.arange(size), min(size, blocks))
        self.starts = np.array([part[0] for part in parts])
        apart = ((2 - 2 * threshold) ** 0.5 + 2 * error) * LENGTH
        self.budgets = np.ceil(apart**2 * np.array([len(part) for part in parts]) / size)
        self.reach = np.ceil(self.budgets**0.5).astype(np.int64)
        self.unsure = 2 * error + error**2 + 1e-9

    def cells(self, codes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and whether it reaches into the next one."""
        reach, first = self.reach[block], codes[:, self.starts[block]].astype(np.int64)
        cell, inside = np.divmod(first + 2 * reach, 4 * reach)
        return cell, inside >= 3 * reach


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors @ _rotation(vectors.shape[1]) * LENGTH).astype(np.int16)


def _dealt(blocks: int, threshold: float, only_counts: bool):
    """Packs of vectors for every block and cell: those that lie there, and those that reach there (``visiting``)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = [], batch.column("embedding")
            sizes = np.asarray(vectors.value_lengths())
            label, ids, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "id", "copies"))
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                codes = _whole_numbers(vectors.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(-1, size))
                split = Blocks(size, blocks, threshold)
                for block in range(len(split.starts)):
                    cell, reaches = split.cells(codes, block)
                    for visiting, which, at in ((False, np.arange(len(own)), cell), (True, np.flatnonzero(reaches), cell[reaches] + 1)):
                        if visiting and only_counts:
                            continue
                        order = np.lexsort([at, label[own[which]]])
                        places = np.stack([label[own[which]], at])[:, order]
                        cuts = np.flatnonzero(np.any(places[:, 1:] != places[:, :-1], axis=0)) + 1
                        for pack in np.split(order, cuts) if len(order) else ():
                            rows_of = which[pack]
                            place = (int(label[own[rows_of[0]]]), size, block, int(at[pack[0]]))
                            data = () if only_counts else (visiting, ids[own[rows_of]].tobytes(), copies[own[rows_of]].tobytes(), codes[rows_of].tobytes())
                            rows.append((*place, *data) if data else (*place, len(pack)))
            names = [*PLACE, "n"] if only_counts else [*PLACE, "visiting", "ids", "copies", "codes"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()] + ([pa.int64()] if only_counts else [pa.bool_()] + [pa.binary()] * 3)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)

    return deal


class Pack:
    """Vectors in memory: ids, how many rows each stands for, whole-number coordinates and their squared length by block."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, codes: np.ndarray, starts: np.ndarray):
        self.ids, self.copies, self.codes = ids, copies, codes
        self.squares = np.add.reduceat(codes.astype(np.float64) ** 2, starts, axis=1)

    def __getitem__(self, rows: slice) -> Pack:
        part = object.__new__(Pack)
        part.ids, part.copies, part.codes, part.squares = self.ids[rows], self.copies[rows], self.codes[rows], self.squares[rows]
        return part


def _pairs_first_met(a: Pack, b: Pack, split: Blocks, block: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (one row of each) that are near in ``block`` and in no earlier one, and their products."""
    dims = slice(split.starts[block], split.starts[block + 1] if block + 1 < len(split.starts) else None)
    half_a, half_b = (x.squares[:, block].astype(np.float32) / 2 for x in (a, b))
    near = a.codes[:, dims] @ b.codes[:, dims].T
    near -= half_a[:, None]
    near -= half_b
    first, second = np.nonzero(near >= -split.budgets[block] / 2 - 8)  # 8 covers the rounding
    if same:
        first, second = first[first < second], second[first < second]
    for at in range(0, len(first), 1 << 16):
        i, j = first[at : at + (1 << 16)], second[at : at + (1 << 16)]
        dots = np.add.reduceat(a.codes[i] * b.codes[j], split.starts, axis=1).astype(np.float64)
        within = a.squares[i] + b.squares[j] - 2 * dots <= split.budgets
        met = within[:, block] & ~within[:, :block].any(axis=1)
        yield i[met], j[met], dots[met].sum(axis=1)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` holds the smallest member of each row's group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while np.any(root[root] != root):
            root[:] = root[root]


class _Cell:
    """One cell of one block: vectors that lie there, compared with each other and with those that visit."""

    def __init__(self, place: tuple, blocks: int, threshold: float):
        self.block, self.threshold = place[2], threshold
        self.split = Blocks(place[1], blocks, threshold)
        self.size, self.waiting, self.home = place[1], [], None
        self.unsure: list[np.ndarray] = []

    def add(self, row: dict) -> None:
        self.waiting.append([np.frombuffer(row[c], kind) for c, kind in (("ids", np.int64), ("copies", np.int64), ("codes", np.int16))])

    def taken(self) -> Pack:
        ids, copies, codes = map(np.concatenate, zip(*self.waiting)) if self.waiting else (np.zeros(0, np.int64),) * 3
        self.waiting = []
        return Pack(ids, copies, codes.reshape(-1, self.size).astype(np.float32), self.split.starts)

    def settle(self) -> None:
        """All vectors that lie in the cell have come."""
        self.home = self.taken()
        self.links, self.root = np.zeros(len(self.home.ids), np.int64), np.arange(len(self.home.ids))
        for at in range(0, len(self.home.ids), TILE):
            own = self.home[at : at + TILE]
            for other in range(at, len(self.home.ids), TILE):
                self._compare(own, at, self.home[other : other + TILE], other, self.links, self.root, same=at == other)

    def visited(self) -> pa.RecordBatch:
        """Compare with the visitors that have come: their links and one way from each to a group."""
        guests, count = self.taken(), len(self.home.ids)
        links, root = np.zeros(count + len(guests.ids), np.int64), np.concatenate([self.root, np.arange(count, count + len(guests.ids))])
        for at in range(0, count, TILE):
            for other in range(0, len(guests.ids), TILE):
                self._compare(self.home[at : at + TILE], at, guests[other : other + TILE], count + other, links, root)
        self.links += links[:count]
        self.root = np.where(root[:count] < count, root[:count], self.root)
        ids = np.concatenate([self.home.ids, guests.ids])
        return self._result(ids[count:], links[count:], ids[root[count:]])

    def left(self) -> pa.RecordBatch:
        return self._result(self.home.ids, self.links, self.home.ids[self.root])

    def _compare(self, a: Pack, at: int, b: Pack, other: int, links: np.ndarray, root: np.ndarray, same: bool = False) -> None:
        for i, j, dots in _pairs_first_met(a, b, self.split, self.block, same):
            cosines = dots / LENGTH**2
            sure = cosines >= self.threshold + self.split.unsure
            open_ = ~sure & (cosines > self.threshold - self.split.unsure)
            self.unsure.append(np.stack([a.ids[i[open_]], b.ids[j[open_]]]))
            i, j = i[sure], j[sure]
            np.add.at(links, at + i, b.copies[j])
            np.add.at(links, other + j, a.copies[i])
            _join(root, at + i, other + j)

    def _result(self, ids: np.ndarray, links: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
        found, (a, b) = links > 0, np.concatenate([np.zeros((2, 0), np.int64), *self.unsure], axis=1)
        self.unsure = []
        columns = np.concatenate([ids[found], a]), np.concatenate([joined[found], b]), np.concatenate([links[found], np.zeros(len(a), np.int64)])
        sure = np.arange(len(columns[0])) < found.sum()
        return pa.record_batch([*map(pa.array, columns), pa.array(sure)], names=["a", "b", "links", "sure"])


def _compared(blocks: int, threshold: float):
    """Links found in packs that come sorted by cell, visitors last."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = current = None
        for batch in batches:
            for row in batch.to_pylist():
                place = tuple(row[c] for c in [*PLACE, "chunk"])
                if place != current:
                    if cell:
                        yield from _finished(cell)
                    cell, current = _Cell(place, blocks, threshold), place
                if row["visiting"] and cell.home is None:
                    cell.settle()
                cell.add(row)
                if cell.home is not None and len(cell.waiting) >= 64:
                    yield cell.visited()
        if cell:
            yield from _finished(cell)

    return compare


def _finished(cell: _Cell) -> Iterator[pa.RecordBatch]:
    if cell.home is None:
        cell.settle()
    if cell.waiting:
        yield cell.visited()
    yield cell.left()


def similar_vectors(vectors: DataFrame, threshold: float, blocks: int = 4) -> tuple[DataFrame, DataFrame]:
    """Links between distinct vectors (``id``, ``label``, ``embedding``, ``copies``) of one label and size.

    The first result has the number of linked rows for every vector (``id``, ``links``, possibly in
    parts), the second enough links (``a``, ``b``) to join what belongs together. Every pair of
    cosine ``threshold`` or more counts. ``vectors`` must give the same rows in the same order
    whenever it is read, as files do.
    """
    sizes = vectors.mapInArrow(_dealt(blocks, threshold, True), "label bigint, size int, block int, cell int, n bigint")
    crowded = sizes.groupBy(PLACE).agg(F.ceil(F.sum("n") / CELL_ROWS).cast("int").alias("chunks")).filter("chunks > 1")
    packs = vectors.mapInArrow(
        _dealt(blocks, threshold, False),
        "label bigint, size int, block int, cell int, visiting boolean, ids binary, copies binary, codes binary",
    )
    # A crowded cell is cut in chunks: a pack lies in one of them and visits those before; a visiting pack visits all.
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.when(F.col("visiting"), chunks - 1).otherwise(F.pmod(F.xxhash64("ids"), chunks)).cast("int")
    placed = packs.join(crowded, PLACE, "left").withColumn("own", own).withColumn("chunk", F.explode(F.sequence(F.lit(0), "own")))
    placed = placed.withColumn("visiting", F.col("visiting") | (F.col("chunk") < F.col("own"))).drop("own", "chunks")
    key = [*PLACE, "chunk"]
    found = placed.repartition(*key).sortWithinPartitions(*key, "visiting").mapInArrow(
        _compared(blocks, threshold), "a bigint, b bigint, links bigint, sure boolean"
    )
    found = stored(found, "vector-links")
    one, two = (vectors.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "embedding", "copies"))) for side in "ab")
    unsure = found.filter("NOT sure").select("a", "b").join(one, F.col("a") == F.col("id_a")).join(two, F.col("b") == F.col("id_b"))
    unsure = unsure.filter(cosine(F.col("embedding_a"), F.col("embedding_b")) >= threshold)
    both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("copies_b").alias("links")), F.struct(F.col("b").alias("id"), F.col("copies_a").alias("links"))))
    links = found.filter("sure").select(F.col("a").alias("id"), "links").union(unsure.select(both.alias("x")).select("x.*"))
    return links, found.filter("sure AND a != b").select("a", "b").union(unsure.select("a", "b"))


def similar_vector_groups(
    vectors: DataFrame, *, threshold: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per row ``vec_id``, ``n_links`` (other rows of the same label and at least this cosine) and ``component_id``.

    ``component_id`` is the smallest id that a row reaches by links. Vectors that are null, all
    zero, or hold a null or non-finite number link with nothing, nor do rows without a label or of
    different lengths. Equal vectors are compared once for all; rows that repeat under one id link
    with each other. An id that is null is never the smallest.
    """
    last = F.lit((1 << 63) - 1)
    rows = vectors.select(
        F.coalesce(F.col(vec_id).cast("bigint"), last).alias("id"), F.col(label).cast("bigint").alias("label"), F.col(embedding).alias("embedding")
    )
    linkable = F.col("label").isNotNull() & is_direction(F.col("embedding"))
    content = [F.when(linkable, F.xxhash64(F.lit(part), "label", "embedding")).alias(f"content{part}") for part in (0, 1)]
    rows = rows.select("*", *content)
    distinct = rows.filter(linkable).groupBy("content0", "content1", "label", "embedding")
    distinct = stored(distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    links, joined = similar_vectors(distinct.select("id", "label", "embedding", "copies"), threshold)
    roots = components(joined, "a", "b").withColumnRenamed("node", "id")
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.select("content0", "content1", "id", "copies").join(links, "id", "left").join(roots, "id", "left").select(
        "content0", "content1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    found = rows.select("id", "content0", "content1").join(groups, ["content0", "content1"], "left")
    return found.select(
        F.nullif("id", last).alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.nullif(F.coalesce("component_id", "id"), last).alias("component_id"),
    )
