"""Keyed result tables maintained from micro-batches.

A streaming job writes, per micro-batch, the rows of its result whose value changed. Each
micro-batch's rows go to their own partition (``stream_batch=<id>``) with a dynamic partition
overwrite, so when a micro-batch is replayed after a failure it rewrites exactly its own
partition and nothing is counted twice. Reading the table keeps, per key, the row from the
newest micro-batch.

A long-running stream folds its log now and then (``fold``): the current state is written into
a slot of its own right after the latest micro-batch and that slot is appended to a marker,
after which reads skip every older partition by partition pruning. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import ensure_checkpoint_dir

STREAM_BATCH = "stream_batch"
# Hidden from partition discovery by its leading underscore.
FOLDED_AT = "_folded_at"


class ResultLog:
    """Per-key results; the row written by the newest micro-batch wins, or the one that ``choose`` keeps."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], choose: Callable[[DataFrame], DataFrame] | None = None,
        schema: str | None = None,
    ):
        self.choose = choose
        self.schema = schema  # of the result while no row has been written
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows (slot 2 x id; 2 x id + 1 is kept for folds)."""
        self._write(df, 2 * int(batch_id))

    def _write(self, df: DataFrame, slot: int) -> None:
        if self.choose is not None:
            df = self.choose(df)
        (
            df.withColumn(STREAM_BATCH, F.lit(int(slot)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STREAM_BATCH)
            .parquet(self.path)
        )

    def _base(self, before: int | None = None) -> int | None:
        """The newest slot (below ``before``) that the log was folded into, if any."""
        try:
            folds = self.spark.read.parquet(f"{self.path}/{FOLDED_AT}")
        except AnalysisException:
            return None
        return (folds if before is None else folds.filter(F.col("batch") < before)).agg(F.max("batch")).first()[0]

    def log(self, before_batch: int | None = None) -> DataFrame | None:
        """The partitions that still matter: from the newest fold on (all of them before any).

        With ``before_batch``, as they were before that micro-batch: a replay sees what the first
        attempt saw.
        """
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        before = None if before_batch is None else 2 * int(before_batch)
        base = self._base(before)
        if before is not None:
            df = df.filter(F.col(STREAM_BATCH) < F.lit(before))
        return df if base is None else df.filter(F.col(STREAM_BATCH) >= F.lit(base))

    def fold(self, batch_id: int) -> None:
        """Write the current state into the slot just after ``batch_id`` and read from there on.

        Call after the batch's own write. The state is checkpointed first, so the write does not
        read the partition it replaces. The fold has its own slot, so a replay of the batch never
        overwrites it; a stop before the marker is written leaves the log correct, only not yet
        folded, and a replay folds again to the same state.
        """
        ensure_checkpoint_dir(self.spark)
        slot = 2 * int(batch_id) + 1
        self._write(self.current().checkpoint(), slot)
        self.spark.createDataFrame([(slot,)], "batch bigint").write.mode("append").parquet(f"{self.path}/{FOLDED_AT}")

    def current(self) -> DataFrame:
        """The row that counts per key over all committed micro-batches."""
        log = self.log()
        if log is None and self.schema:
            return self.spark.createDataFrame([], self.schema)
        if log is None:
            raise FileNotFoundError(f"no results written yet at {self.path}")
        if self.choose is not None:
            return self.choose(log.drop(STREAM_BATCH))
        rest = [c for c in log.columns if c not in self.keys and c != STREAM_BATCH]
        newest = log.groupBy(*self.keys).agg(
            F.max(F.struct(F.col(STREAM_BATCH), *[F.col(c) for c in rest])).alias("__newest")
        )
        return newest.select(*self.keys, *[F.col(f"__newest.{c}").alias(c) for c in rest])
