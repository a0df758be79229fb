"""How likely a text is, by a byte model with context-tree weighting and by single words.

Both learn from all training texts. Texts are read as lower-cased words (A-Z only) between white
space, with one end: the byte model sees them joined by single spaces and closed by a newline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.blocks import text_blocks
from ledgerlens.llm.context_tree import DEPTH, TOP, Nodes, log_probabilities, part_totals, top_mixtures
from ledgerlens.llm.tables import stored
from ledgerlens.llm.words import SOLID_BYTES, find_words, text_bytes, word_hashes

#: Text whose distinct grams are looked up together.
GROUP_BYTES = 12 << 20
#: Text whose grams are in memory one by one.
STREAM_BYTES = 2 << 20
#: Grams that wait to be added up, at least.
MERGED_GRAMS = 1 << 20


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram (see ``context_tree``) of every byte, and the first place of every text."""
    gap = b"\n" * DEPTH
    bodies = [b" ".join((t or "").encode().lower().split()) for t in texts.to_pylist()]
    buffer = np.frombuffer(gap + gap.join(bodies) + gap, dtype=np.uint8)
    sizes = np.fromiter(map(len, bodies), dtype=np.int64, count=len(bodies)) + 1
    grams = buffer[DEPTH:].astype(np.int64)
    for i in range(DEPTH):
        grams |= buffer[i : len(buffer) - DEPTH + i].astype(np.int64) << 8 * (i + 1)
    # Between two texts lie DEPTH newlines, of which the first is the end and the others are no part of a text.
    inside = np.ones(len(grams), dtype=bool)
    ends = np.cumsum(sizes + DEPTH - 1)
    for i in range(1, DEPTH):
        inside[(ends - i)[ends - i < len(inside)]] = False
    return grams[inside], np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    key, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, np.concatenate(counts), minlength=len(key)).astype(np.int64)
    return pa.record_batch([pa.array(key), pa.array(total)], names=["key", "n"])


def _counted(docs: DataFrame, text: str, find) -> DataFrame:
    """``key`` and ``n``: how often each number that ``find`` returns for a block of texts occurs."""

    def count(batches):
        keys, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for block in text_blocks(batch, text) if batch.num_rows else ():
                key, n = np.unique(find(block.column(text)), return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > 8 << 20:
                    yield _added(keys, counts)
                    keys, counts, held = keys[:1], counts[:1], 0
        yield _added(keys, counts)

    return docs.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _word_keys(texts: pa.Array) -> np.ndarray:
    return word_hashes(find_words(*text_bytes(texts), SOLID_BYTES)).view(np.int64)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` in order (the array itself is sorted), and the first place of each distinct one."""
    keys.sort()
    return keys, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _distinct_grams(texts: pa.Array, training: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of all texts, and how often each occurs in those for training."""
    keys, counts = [], []
    for block in text_blocks(pa.record_batch([texts, training], names=["text", "training"]), "text", STREAM_BYTES):
        learnt = block.column("training")
        for own, weight in ((learnt, 1), (pc.invert(learnt), 0)):
            if own.true_count:
                grams, first = _sorted(_stream(block.column("text").filter(own))[0])
                keys.append(grams[first])
                counts.append(np.diff(np.append(first, len(grams))) * weight)
    grams = np.concatenate(keys)
    order = np.argsort(grams, kind="stable")  # merges the sorted blocks
    grams, n = grams[order], np.concatenate(counts)[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.add.reduceat(n, first)


def _by_part(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the grams by part of the context tree, the parts that occur, and the first place of each."""
    ends = (grams >> 8 * (DEPTH - TOP)).astype(np.uint64)
    part = (ends * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    return order, found, first


def _frozen(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed: one byte of every number after the other, so that small numbers leave runs of zeros."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, kind: type = np.int64) -> np.ndarray:
    bytes_each = np.dtype(kind).itemsize
    size = bytes_each * int.from_bytes(packed[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(bytes_each, -1).T).view(kind).ravel()


def _asked(part: pa.Table) -> Iterator[tuple[np.ndarray, pa.Buffer]]:
    """The grams that each row of a part asks for, one row at a time, and their packed counts."""
    for data, n in zip(part.column("__data"), part.column("__n")):
        yield np.cumsum(_unpacked(data.as_buffer())), n.as_buffer()


def _part_grams(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of one part and their counts. What came so far is added up before it outgrows them."""
    keys, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for grams, n in _asked(part):
        keys.append(grams)
        counts.append(_unpacked(n))
        waiting += len(grams)
        if waiting > max(MERGED_GRAMS, len(keys[0])):
            grams, n = _summed(np.concatenate(keys), np.concatenate(counts))
            keys, counts, waiting = [grams], [n], 0
    return _summed(np.concatenate(keys), np.concatenate(counts))


def with_log_probability(
    docs: DataFrame, training: Column, *, text: str = "text", into: str = "log10_probability", keep: list[str] | None = None,
    then: tuple[Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]], str] | None = None,
) -> DataFrame:
    """``docs`` with log10 of each text's probability. A null text is an empty one: only its end counts.

    The model holds every context of up to ``DEPTH`` bytes in the rows where ``training`` holds, so
    it grows with them and no machine has all of it. Texts are taken in groups of ``GROUP_BYTES``.
    Each group sends its distinct grams to the parts of the context tree, with their counts; each
    part adds up the counts, weighs its contexts and sends back a probability for every gram.

    ``then`` is a function from each group's result and the number of its first row to other rows,
    and their Spark types. It runs in the same Python process, which spares the memory of another.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    carried = list(dict.fromkeys([*kept, text]))
    own = docs.select(*carried, F.coalesce(training, F.lit(False)).alias("__training"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(256, size >> 24)

    def ask(batches):
        """For each group a row with its texts (``__part`` is null), and one for each part that it asks."""
        group = TaskContext.get().partitionId() << 40  # the number of its first row
        for batch in batches:
            for block in text_blocks(batch, text, GROUP_BYTES) if batch.num_rows else ():
                grams, n = _distinct_grams(block.column(text), block.column("__training"))
                order, found, first = _by_part(grams, parts)
                cuts = np.split(order, first[1:])
                data = [_frozen(block.select(carried)), *(_packed(np.diff(grams[c], prepend=0)) for c in cuts)]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(data), group)),
                        pa.array([None, *found.tolist()], pa.int64()),
                        pa.array(data, pa.binary()),
                        pa.array([None, *(_packed(n[c]) for c in cuts)], pa.binary()),
                    ],
                    names=["__group", "__part", "__data", "__n"],
                )
                group += block.num_rows

    both = stored(own.mapInArrow(ask, "__group bigint, __part bigint, __data binary, __n binary"), "text-grams")
    asked = both.filter("__part IS NOT NULL").groupBy("__part")

    def add_up(part: pa.Table) -> pa.Table:
        totals = part_totals(*_part_grams(part))
        steps = np.repeat(np.arange(8), [len(t.node) for t in totals])
        return pa.table([steps, *map(np.concatenate, zip(*totals))], names=["step", *Nodes._fields])

    sums = asked.applyInArrow(add_up, "step bigint, node bigint, zeros bigint, ones bigint, below double")
    # At most the nodes of all contexts of TOP bytes, however large the corpus.
    sums = sums.groupBy("step", "node").agg(*(F.sum(c).alias(c) for c in Nodes._fields[1:])).toArrow().sort_by([("step", "ascending"), ("node", "ascending")])
    cuts = np.searchsorted(sums.column("step").to_numpy(), np.arange(1, 8))
    top = top_mixtures([Nodes(*x) for x in zip(*(np.split(sums.column(c).to_numpy(), cuts) for c in Nodes._fields))])

    def answer(part: pa.Table) -> pa.Table:
        grams, n = _part_grams(part)
        known = log_probabilities(grams, n, top).astype(np.float32)
        logs = pa.array([_packed(known[np.searchsorted(grams, own)]) for own, _ in _asked(part)], pa.binary())
        return pa.table([part.column("__group"), part.column("__part"), logs], names=["__group", "__part", "__logs"])

    answers = asked.applyInArrow(answer, "__group bigint, __part bigint, __logs binary").groupBy("__group")
    result = then[1] if then else StructType([*(docs.schema[c] for c in kept), StructField(into, DoubleType())])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        batch = pa.ipc.open_stream(texts.column("__data")[0].as_buffer()).read_next_batch()
        found = []
        for block in text_blocks(batch, text, STREAM_BYTES):
            grams, first = _sorted(_stream(block.column(text))[0])
            found.append(grams[first])
        grams, first = _sorted(np.concatenate(found))
        grams = grams[first]
        logs = np.empty(len(grams), np.float32)
        logs[_by_part(grams, parts)[0]] = np.concatenate([_unpacked(x.as_buffer(), np.float32) for x in answers.sort_by("__part").column("__logs")])
        known, scores = pa.array(grams), []
        for block in text_blocks(batch, text, STREAM_BYTES):
            own, first = _stream(block.column(text))
            scores.append(np.add.reduceat(logs[pc.index_in(pa.array(own), known).to_numpy()], first, dtype=np.float64))
        scored = pa.record_batch([*(batch.column(c) for c in kept), pa.array(np.concatenate(scores))], names=[*kept, into])
        return pa.Table.from_batches(then[0](scored, texts.column("__group")[0].as_py()) if then else [scored])

    texts = both.filter("__part IS NULL").select("__group", "__data").groupBy("__group")
    return texts.cogroup(answers).applyInArrow(score, result)


def score_texts(
    docs: DataFrame, training: Column, *, text: str = "text", doc_id: str = "doc_id", common_words: int = 1 << 18
) -> DataFrame:
    """One row per document with its likelihood by words (``base_score``) and by bytes (``score``), both as log10.

    The models learn from the rows where ``training`` holds. ``n_tokens`` counts words and the end,
    ``n_known`` those seen in training, which had ``train_tokens`` in all. A word seen c times has
    the probability (c + 0.5) / (N + 0.5 (V + 1)). Counts of the ``common_words`` most frequent words
    are sent to all tasks; the other words of each document are joined with theirs.
    """
    learnt = docs.filter(training)
    words = stored(_counted(learnt, text, _word_keys), "word-counts")
    ends = learnt.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    whole = np.log10(tokens + 0.5 * (distinct + 1))
    common = words.orderBy(F.desc("n"), "key").limit(common_words).toArrow()
    order = np.argsort(common.column("key").to_numpy())
    known, logs = common.column("key").to_numpy()[order], np.log10(common.column("n").to_numpy()[order] + 0.5) - whole
    end_log = float(np.log10(ends + 0.5) - whole)

    def split(scored, row):
        """Per document a row (``n`` 0) with the sums of its common words, and a row for each other word."""
        for block in text_blocks(scored, text, STREAM_BYTES):
            found = find_words(*text_bytes(block.column(text)), SOLID_BYTES)
            key, count = word_hashes(found).view(np.int64), block.num_rows
            doc = np.repeat(np.arange(count), np.diff(found.first))
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            is_common = known[at] == key if len(known) else np.zeros(len(key), dtype=bool)
            base = np.bincount(doc[is_common], logs[at[is_common]], minlength=count) + end_log
            n_known = np.bincount(doc[is_common], minlength=count) + (ends > 0)
            rare = np.lexsort([key[~is_common], doc[~is_common]])
            rare_key, rare_doc = key[~is_common][rare], doc[~is_common][rare]
            new = np.flatnonzero(np.append(True, (rare_key[1:] != rare_key[:-1]) | (rare_doc[1:] != rare_doc[:-1]))[: len(rare)])
            zeros, own = np.zeros(len(new)), np.arange(row, row + count)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([own, own[rare_doc[new]]])),
                    # Spread the rows without a word over all tasks of the join.
                    pa.array(np.concatenate([own * -7046029254386353131, rare_key[new]])),
                    pa.array(np.concatenate([np.zeros(count, np.int64), np.diff(np.append(new, len(rare)))])),
                    pa.array(np.concatenate([np.diff(found.first) + 1, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([n_known, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([base, zeros])),
                    pa.concat_arrays([block.column("__id"), pa.nulls(len(new), pa.int64())]),
                    pa.concat_arrays([block.column("__score"), pa.nulls(len(new), pa.float64())]),
                ],
                names=["row", "key", "n", "n_tokens", "n_known", "base", "id", "score"],
            )
            row += count

    kinds = "row bigint, key bigint, n bigint, n_tokens bigint, n_known bigint, base double, id bigint, score double"
    own = docs.withColumn("__id", F.col(doc_id).cast("bigint"))
    parts = with_log_probability(own, training, text=text, into="__score", keep=["__id", text], then=(split, kinds))
    counts = words.select("key", F.col("n").alias("c"))
    seen = F.coalesce("c", F.lit(0))
    return (
        parts.join(counts, "key", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(doc_id),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("n") * (F.log10(seen + 0.5) - F.lit(float(whole)))).alias("base_score"),
            F.max("score").alias("score"),
        )
        .select(
            doc_id, "n_tokens", "n_known", F.lit(int(tokens)).cast("bigint").alias("train_tokens"), "base_score", "score"
        )
    )
