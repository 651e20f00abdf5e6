"""Tables kept by ``foreachBatch`` sinks, one partition per micro-batch.

A micro-batch writes its rows into partition ``micro_batch=<id>`` with dynamic
partition overwrite, replacing only that partition.  Partitions lie in folders
``span=<n>`` of 100 micro-batches each, so a step that needs the newest ones
lists only those folders, however long the job has run.  A retried or replayed
micro-batch therefore rewrites the same rows instead of adding them twice, and
a step that reads state written by earlier micro-batches reads only ids below
its own, so its inputs do not change when it is retried.

Counters hold absolute running totals, so the current value of a key is its
largest stored total (``fold_max``); delta tables hold per-micro-batch
increments and are summed (``fold_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "micro_batch"
SPAN_COL = "span"
SPAN_BATCHES = 100


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    (
        df.withColumn(SPAN_COL, F.lit(batch_id // SPAN_BATCHES).cast("bigint"))
        .withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SPAN_COL, *partition_by, BATCH_COL)
        .parquet(root)
    )


def read_folders(spark: SparkSession, base: str, pattern: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet folders under ``base`` that fit ``pattern``, or None where there are none."""
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(f"{base}/{pattern}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    before: int | None = None,
    partition_by: Sequence[str] = (),
    after: int = -1,
) -> DataFrame:
    """Rows of the micro-batches above ``after`` and below ``before``; empty when none exist.

    With ``before`` given, only the spans between the two are listed.  The
    partition folders are named by a pattern under an explicit base path, so the
    partition columns are the same whether or not earlier micro-batches wrote
    any rows.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    spans = "*"
    if before is not None:
        numbers = range((after + 1) // SPAN_BATCHES, max(before - 1, after + 1) // SPAN_BATCHES + 1)
        spans = "{" + ",".join(map(str, numbers)) + "}"
    pattern = "/".join([f"{SPAN_COL}={spans}", *[f"{c}=*" for c in partition_by], f"{BATCH_COL}=*"])
    df = read_folders(spark, root, pattern, full)
    df = spark.createDataFrame([], full) if df is None else df.select(full.names)
    df = df.filter(F.col(BATCH_COL) > F.lit(after))
    return df if before is None else df.filter(F.col(BATCH_COL) < F.lit(before))


def latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows written by the last micro-batch that wrote each key."""
    last = df.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max(BATCH_COL).alias("_last"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]  # null is a key like any other
    return df.join(last, [*same, F.col(BATCH_COL) == F.col("_last")]).select(df.columns)


SNAPSHOTS = "_snapshots"
SNAPSHOT_COL = "upto"


class StateTable:
    """A per-micro-batch table with periodic snapshots of its folded state.

    ``fold`` turns rows (with their ``micro_batch`` column) into the current
    state, in the same layout, so a snapshot can be folded again with the
    rows written after it.  Every ``snapshot_every`` micro-batches the state
    up to that batch is written under ``_snapshots/upto=<id>``; reads then
    scan the newest snapshot below the reading batch plus the newer
    micro-batches only, instead of every micro-batch ever written.  Snapshots
    are written with dynamic partition overwrite, so a replayed batch rewrites
    the same snapshot.  A running job knows which snapshot is its newest and
    opens it by name.
    """

    def __init__(self, root, schema, fold, partition_by=(), snapshot_every=100):
        self.root = root
        self.schema = schema
        self.fold = fold
        self.partition_by = tuple(partition_by)
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.root, batch_id, self.partition_by)

    def rows(self, spark: SparkSession, before: int | None = None, after: int = -1) -> DataFrame:
        """Every row written by micro-batches above ``after`` and below ``before``."""
        return read_batches(spark, self.root, self.schema, before, self.partition_by, after)

    def _snapshot_root(self) -> str:
        return f"{self.root}/{SNAPSHOTS}"

    def _snapshots(self, spark: SparkSession, upto: int | str = "*") -> DataFrame | None:
        full = T.StructType(
            [*self.schema.fields, T.StructField(BATCH_COL, T.LongType()), T.StructField(SNAPSHOT_COL, T.LongType())]
        )
        pattern = "/".join([f"{SNAPSHOT_COL}={upto}", *[f"{c}=*" for c in self.partition_by]])
        return read_folders(spark, self._snapshot_root(), pattern, full)

    def _newest_snapshot(self, spark: SparkSession, before: int | None) -> tuple[DataFrame | None, int]:
        """The newest snapshot below ``before`` and its micro-batch; (None, -1) without one."""
        if before is not None and self.snapshot_every:
            due = (before - 1) // self.snapshot_every * self.snapshot_every
            snap = self._snapshots(spark, due) if due > 0 else None
            if snap is not None:
                return snap.drop(SNAPSHOT_COL), due
        # A reader from outside, or a job whose interval has changed.
        snaps = self._snapshots(spark)
        if snaps is None:
            return None, -1
        if before is not None:
            snaps = snaps.filter(F.col(SNAPSHOT_COL) < F.lit(before))
        newest = snaps.agg(F.max(SNAPSHOT_COL)).first()[0]
        if newest is None:
            return None, -1
        return snaps.filter(F.col(SNAPSHOT_COL) == F.lit(newest)).drop(SNAPSHOT_COL), newest

    def state(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The folded state of every micro-batch below ``before`` (all when None)."""
        snap, newest = self._newest_snapshot(spark, before)
        rows = self.rows(spark, before, after=newest)
        return self.fold(rows if snap is None else snap.unionByName(rows))

    def maybe_snapshot(self, spark: SparkSession, batch_id: int, keep: Column | None = None) -> None:
        """Write a snapshot where one is due; rows that fail ``keep`` leave the state with it."""
        if not self.snapshot_every or batch_id == 0 or batch_id % self.snapshot_every:
            return
        current = self.state(spark, before=batch_id + 1).withColumn(SNAPSHOT_COL, F.lit(batch_id).cast("bigint"))
        current = current if keep is None else current.filter(keep)
        (
            current.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT_COL, *self.partition_by)
            .parquet(self._snapshot_root())
        )


def fold_sum(keys: Sequence[str], values: Sequence[str]):
    """State of delta rows: the sum per key."""

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(v).cast("bigint").alias(v) for v in values], F.max(BATCH_COL).alias(BATCH_COL)
        )

    return fold


def fold_max(keys: Sequence[str], values: Sequence[str]):
    """State of absolute, never-decreasing totals: the largest per key."""

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values], F.max(BATCH_COL).alias(BATCH_COL))

    return fold


def fold_min(keys: Sequence[str], values: Sequence[str]):
    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.min(v).alias(v) for v in values], F.max(BATCH_COL).alias(BATCH_COL))

    return fold


def fold_newest(keys: Sequence[str]):
    """State of replaced rows: those of the last micro-batch that wrote each key."""

    def fold(df: DataFrame) -> DataFrame:
        return latest_rows(df, keys)

    return fold
