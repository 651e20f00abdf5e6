"""A buffer that puts clicks from several log shards into arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.blacklist import count_groups
from clickpulse.sources.ads import with_arrival_batch
from clickpulse.streaming import state

_PROGRESS = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("batch", T.LongType())])
_KEYS = ["userid", "date", "adid", "area", "city", "batch"]
_GROUPS = T.StructType([
    T.StructField(name, {"date": T.DateType(), "batch": T.LongType()}.get(name, T.StringType())) for name in _KEYS
] + [T.StructField("clicks", T.LongType())])
_NOWHERE = -(1 << 62)


class ArrivalBuffer:
    """Holds arrival batches back until every shard has passed them.

    Within a shard records come in order of arrival, but one shard can be read
    far ahead of another.  An arrival batch is whole once each shard has shown a
    later one.  Until then its clicks wait in a table, counted by group, so a burst
    on one ad costs one row.  What waits is bounded by how far the shards drift
    apart.  The last arrival batch of the slowest shard waits for its next record.
    """

    def __init__(self, root: str, shards: Sequence[int], batch_seconds: int = 5, snapshot_every: int = 100):
        self.shards, self.batch_seconds = set(shards), batch_seconds
        self.progress = state.StateTable(f"{root}/progress", _PROGRESS, state.fold_max(["shard"], ["batch"]), snapshot_every=snapshot_every)
        self.waiting = state.StateTable(f"{root}/waiting", _GROUPS, state.fold_sum(_KEYS, ["clicks"]), snapshot_every=snapshot_every)

    def _passed(self, spark: SparkSession, before: int) -> int:
        """The arrival batch that the slowest shard has reached; those below it are whole."""
        reached = {row["shard"]: row["batch"] for row in self.progress.state(spark, before=before).collect()}
        return min((reached.get(shard, _NOWHERE) for shard in self.shards), default=_NOWHERE)

    def take(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch (clicks with their ``shard``) and return the groups that it makes ready, as ``count_groups`` does."""
        spark, numbered = clicks.sparkSession, with_arrival_batch(clicks, self.batch_seconds)
        self.progress.write(numbered.groupBy("shard").agg(F.max("batch").alias("batch")), batch_id)
        was, now = self._passed(spark, batch_id), self._passed(spark, batch_id + 1)
        self.waiting.write(count_groups(numbered).select(_GROUPS.names), batch_id)
        earlier = self.waiting.state(spark, before=batch_id).filter(F.col("batch") >= F.lit(was))
        new = self.waiting.rows(spark, before=batch_id + 1, after=batch_id - 1)
        ready = earlier.select(_GROUPS.names).unionByName(new.select(_GROUPS.names)).filter(F.col("batch") < F.lit(now))
        self.waiting.maybe_snapshot(spark, batch_id, keep=F.col("batch") >= F.lit(now))
        self.progress.maybe_snapshot(spark, batch_id)
        return ready.groupBy(*_KEYS).agg(F.sum("clicks").cast("bigint").alias("clicks"))
