"""Run an array function over the texts of a DataFrame, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes; a longer text is a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_result(
    docs: DataFrame,
    text: str,
    into: str,
    kind: str,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with a column ``into`` (of the Spark type ``kind``) computed from its texts.

    ``start`` runs once in every task and returns the function from a block of texts to as many
    results. ``keep`` names the columns to pass on (default: all); one named ``into`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    schema = StructType([*(docs.schema[c] for c in kept), *StructType.fromDDL(f"`{into}` {kind}")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for block in text_blocks(batch, text) if batch.num_rows else ():
                result = compute(block.column(text))
                yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + [result], names=[*kept, into])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
