"""Daily ad totals that close, so that running state does not grow with the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.streaming import state
from clickpulse.streaming.jobs import start_sink, table_folder

KEYS = ["date", "adid"]
COUNTS = ["on_time_count", "late_count"]
_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("adid", T.StringType()), *(T.StructField(name, T.LongType()) for name in COUNTS)])
_CLOCK_SCHEMA = T.StructType([T.StructField("job", T.StringType()), T.StructField("latest", T.LongType())])


def closes_at(keep_days: int) -> Column:
    """When a ``date`` closes, in microseconds since the epoch: ``keep_days`` after its end in UTC."""
    return (F.unix_date("date").cast("bigint") + F.lit(1 + keep_days)) * F.lit(86_400_000_000)


def _tables(root: str, every: int = 100) -> tuple[state.StateTable, state.StateTable, state.StateTable]:
    """Totals of open days, totals and corrections of closed days, and the latest arrival."""
    return (
        state.StateTable(table_folder(root, "open_days"), _SCHEMA, state.fold_sum(KEYS, COUNTS), snapshot_every=every),
        state.StateTable(table_folder(root, "closed_days"), _SCHEMA, state.fold_sum(KEYS, COUNTS), snapshot_every=0),
        state.StateTable(table_folder(root, "clock"), _CLOCK_SCHEMA, state.fold_max(["job"], ["latest"]), snapshot_every=every),
    )


def _latest(clock: state.StateTable, spark: SparkSession, before: int | None = None) -> int:
    row = clock.state(spark, before=before).first()
    return -(1 << 62) if row is None else row["latest"]


def start_daily_closing(
    clicks: DataFrame, root: str, keep_days: int = 1, trigger: dict | None = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Keep totals of each day and ad, and close a day ``keep_days`` after its end.

    A click is late when it arrives at or after its day's closing; that depends on
    the click alone, not on what came before it.  The latest arrival so far is
    the clock.  When it passes a closing, the day's totals go to the table of
    closed days and leave the running state, which so holds a few days however
    long the job runs.  Clicks of closed days are added there as corrections,
    late ones and also those that arrived in time but are read out of order.
    Clicks without a day are on time, and their day never closes.
    """
    open_days, closed_days, clock = _tables(root, snapshot_every)
    closing = closes_at(keep_days)
    late = F.coalesce(F.unix_micros("arrival_ts") >= closing, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy(*KEYS).agg(
            F.count_if(~late).alias("on_time_count"), F.count_if(late).alias("late_count"), F.max(F.unix_micros("arrival_ts")).alias("latest")
        ).persist()
        was = _latest(clock, spark, before=batch_id)
        now = max(was, counts.agg(F.max("latest")).first()[0] or was)
        closed = F.coalesce(closing <= F.lit(now), F.lit(False))
        still_open = F.coalesce(closing > F.lit(was), F.lit(True))
        new = counts.select(*KEYS, *COUNTS)
        ending = open_days.state(spark, before=batch_id).filter(still_open & closed).select(*KEYS, *COUNTS)
        closed_days.write(ending.unionByName(new.filter(closed)), batch_id)
        open_days.write(new.filter(~closed), batch_id)
        clock.write(spark.createDataFrame([("closing", now)], _CLOCK_SCHEMA), batch_id)
        counts.unpersist()
        open_days.maybe_snapshot(spark, batch_id, keep=~closed)
        clock.maybe_snapshot(spark, batch_id)

    return start_sink(clicks, sink, "daily_closing", root, trigger)


def read_open_days(spark: SparkSession, root: str, keep_days: int = 1) -> DataFrame:
    """The running totals: days that have not closed yet."""
    open_days, _, clock = _tables(root)
    still_open = F.coalesce(closes_at(keep_days) > F.lit(_latest(clock, spark)), F.lit(True))
    return open_days.state(spark).filter(still_open).select(*KEYS, *COUNTS)


def read_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The history: totals of closed days with their corrections."""
    return _tables(root)[1].state(spark).select(*KEYS, *COUNTS)


def read_daily_totals(spark: SparkSession, root: str, keep_days: int = 1) -> DataFrame:
    """All days, closed and open: ``date, adid, on_time_count, late_count``."""
    return read_closed_days(spark, root).unionByName(read_open_days(spark, root, keep_days))
