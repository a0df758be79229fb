"""A current table that keeps the latest row per key, merged batch by batch.

Parquet files cannot be updated in place, so the table is kept as a merge log: each merged
batch is reduced to its latest row per key and written as its own partition
(``merge_batch=<id>``) with a dynamic partition overwrite. Reading the table reduces the log to
the latest row per key again. This gives the upsert properties without rewriting the table per
batch:

* newer rows win whatever order batches arrive in, because "latest" is decided by the rows'
  own ordering columns at read time, never by arrival;
* merging a batch again rewrites only its own partition with the same rows, so it is a no-op;
* a batch is visible only once its write job commits, so after a stop the loop resumes by
  skipping batch ids already present.

``fold`` writes the current rows into the latest batch's partitions and marks that batch, so
reads skip the older partitions by partition pruning; nothing is deleted. ``compact`` writes the
current rows to a new table instead.

With ``bucket_by`` (an expression over the key columns) the log is also partitioned by a hash
bucket of that expression. Every version of a key lands in the same bucket, so a job that only
needs the keys one batch touched reads just those buckets: partition pruning at file listing,
instead of a scan of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import ensure_checkpoint_dir

BATCH = "merge_batch"
BUCKET = "merge_bucket"
UNNAMED = "none"
# Hidden from partition discovery by its leading underscore.
FOLDED_AT = "_folded_at"
BUCKET_COUNT = "_bucket_count"


def latest_by(df: DataFrame, keys: Sequence[str], newest: str, ascending_ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest ``newest`` timestamp, then smallest ``ascending_ties`` values.

    Implemented as a ``min`` over a struct led by the negated timestamp (NULL counts as the
    oldest), so it is a partial aggregate that never gathers a key's rows in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in ascending_ties]
    age = F.coalesce(-F.unix_micros(F.col(newest)), F.lit(2**63 - 1))
    packed = F.struct(age.alias("__age"), *[F.col(c) for c in ascending_ties], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in [*ascending_ties, *rest]]).select(*df.columns)


class LatestTable:
    """Latest row per ``keys`` by ``newest`` (ties by smallest ``ascending_ties``), stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest: str = "reported_at",
        ascending_ties: Sequence[str] = (),
        bucket_by: Callable[[], Column] | None = None,
        buckets: int = 64,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.newest = newest
        self.ascending_ties = list(ascending_ties)
        self.bucket_by = bucket_by
        self.buckets = buckets
        self._buckets_agree = False

    def _check_buckets(self) -> None:
        """Store the bucket count with a new table; refuse another count for an existing one."""
        if self._buckets_agree:
            return
        try:
            stored = self.spark.read.parquet(f"{self.path}/{BUCKET_COUNT}").first()[0]
        except AnalysisException:
            stored = self.buckets
            self.spark.createDataFrame([(stored,)], "buckets int").write.mode("overwrite").parquet(f"{self.path}/{BUCKET_COUNT}")
        if stored != self.buckets:
            raise ValueError(f"{self.path} has {stored} buckets, not {self.buckets}; compact it into a new table to change them")
        self._buckets_agree = True

    def bucket(self) -> Column:
        """The hash bucket of a row (only with ``bucket_by``)."""
        self._check_buckets()
        return F.pmod(F.xxhash64(self.bucket_by()), F.lit(self.buckets)).cast("int")

    def touched_buckets(self, batch: DataFrame) -> list[int]:
        """The buckets a batch's rows fall in: at most ``buckets`` small values."""
        return sorted(r[0] for r in batch.select(self.bucket().alias(BUCKET)).distinct().collect())

    def reduce(self, df: DataFrame) -> DataFrame:
        """Latest row per key of ``df`` under this table's ordering."""
        return latest_by(df, self.keys, self.newest, self.ascending_ties)

    def merged_batches(self) -> set[str]:
        """Ids of batches whose merge has committed."""
        try:
            log = self.spark.read.parquet(self.path)
        except AnalysisException:
            return set()
        return {str(r[0]).rsplit("~", 1)[-1] for r in log.select(BATCH).distinct().collect()} - {"fold"}

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge one batch; merging the same id again replaces it with the same rows.

        A batch that comes after a fold but sorts before it is stored under the fold's name and
        its own, so that it still counts. Ids must not contain ``~``.
        """
        if "~" in str(batch_id):
            raise ValueError(f"a batch id must not contain '~': {batch_id}")
        self._write(batch, self._stored_name(F.lit(str(batch_id))))

    def merge_split(self, rows: DataFrame, batch_id: Column) -> None:
        """Merge the whole source ``rows`` as the batches that ``batch_id`` names, in one read and write.

        Batches already merged are skipped, but for the last, which may have grown since; rows
        without a batch id are always merged.
        """
        done = sorted(self.merged_batches() - {UNNAMED})[:-1]
        named = rows.withColumn(BATCH, batch_id)
        if done:
            named = named.filter(F.col(BATCH).isNull() | ~F.col(BATCH).isin(done))
        self._write(named, self._stored_name(F.coalesce(BATCH, F.lit(UNNAMED))))

    def _stored_name(self, name: Column) -> Column:
        base = self._base()
        return name if base is None else F.when(name > base, name).otherwise(F.concat(F.lit(f"{base}~"), name))

    def _write(self, batch: DataFrame, name: Column) -> None:
        reduced = latest_by(batch.withColumn(BATCH, name), [*self.keys, BATCH], self.newest, self.ascending_ties)
        partitions = [BATCH]
        if self.bucket_by is not None:
            # one writer per bucket: each bucket of a batch becomes one file, not one per task
            reduced = reduced.withColumn(BUCKET, self.bucket()).repartition(BUCKET)
            partitions = [BUCKET, BATCH]
        (
            reduced.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions)
            .parquet(self.path)
        )

    def merge_all(self, batches: Iterable[tuple[str, DataFrame]]) -> None:
        """Merge batches in order, skipping those already merged (resume after a stop)."""
        done = self.merged_batches()
        for batch_id, batch in batches:
            if str(batch_id) not in done:
                self.merge(batch, batch_id)

    def _base(self) -> str | None:
        """The newest batch the log was folded into, if any."""
        try:
            return self.spark.read.parquet(f"{self.path}/{FOLDED_AT}").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None

    def log(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Every merged row that still matters (from the newest fold on; of the given buckets only,
        when given), without the log columns."""
        df = self.spark.read.parquet(self.path)
        base = self._base()
        if base is not None:
            df = df.filter(F.col(BATCH) >= F.lit(base))
        if buckets is not None and self.bucket_by is not None:
            df = df.filter(F.col(BUCKET).isin([int(b) for b in buckets]))
        return df.drop(BATCH, BUCKET)

    def fold(self, batch_id: str) -> None:
        """Write the current rows as the batch ``<batch_id>~fold`` and read from there on.

        Batch ids must sort in merge order (for example zero-padded and prefixed by a letter),
        so the fold sorts right after its batch. Call after the batch's own merge. A replay of the
        batch rewrites only its own partitions, never the fold; older partitions stay on storage
        but are no longer read.
        """
        ensure_checkpoint_dir(self.spark)
        folded = f"{max(str(batch_id), self._base() or '')}~fold"
        self._write(self.current().checkpoint(), F.lit(folded))
        self.spark.createDataFrame([(folded,)], "batch string").write.mode("append").parquet(
            f"{self.path}/{FOLDED_AT}"
        )

    def current(self) -> DataFrame:
        """The table as it stands: the latest row per key over every merged batch."""
        return self.reduce(self.log())

    def compact(self, path: str, base_id: str = "base") -> "LatestTable":
        """Write the current rows as the single base batch of a new table at ``path``.

        The old log is left in place; callers switch to the returned table.
        """
        compacted = LatestTable(
            self.spark, path, self.keys, self.newest, self.ascending_ties, self.bucket_by, self.buckets
        )
        compacted.merge(self.current(), base_id)
        return compacted


def arrival_batches(df: DataFrame, arrival: Column, label: str = "batch") -> list[tuple[str, DataFrame]]:
    """Split ``df`` into batches by the value of ``arrival`` (for example the arrival year).

    Only the distinct batch values reach the driver; every batch stays a lazy DataFrame.
    """
    found = [r[0] for r in df.select(arrival.alias("__b")).distinct().collect()]
    out = [(f"{label}-{v}", df.filter(arrival == F.lit(v))) for v in sorted(v for v in found if v is not None)]
    if any(v is None for v in found):
        out.append((f"{label}-none", df.filter(arrival.isNull())))
    return out


def year_of_arrival(ts_col: str, label: str = "arrived") -> Column:
    """A batch id for ``LatestTable.merge_split``: the calendar year (UTC) of a timestamp."""
    return F.concat(F.lit(f"{label}-"), F.year(F.convert_timezone(None, F.lit("UTC"), F.col(ts_col))))
