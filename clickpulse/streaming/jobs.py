"""Streaming jobs.

Every job takes a streaming DataFrame of source records (a Kafka topic, a
socket, or a replay of a stored table, see ``clickpulse.sources.streams``), a
root folder for its checkpoints and tables, and a trigger.  Offsets and
aggregation state live in the query's checkpoint, so a restarted job resumes
where it stopped.  Sinks are idempotent per micro-batch (see
``clickpulse.streaming.state``), so a re-delivered batch changes nothing.

``start_*`` functions start a query and return it; ``read_*`` functions read
a job's stored results, also while it runs.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.json import ranked_json_object
from clickpulse.functions.time import floor_to_seconds
from clickpulse.operators import actions as action_ops
from clickpulse.operators import ads as ops
from clickpulse.operators.blacklist import count_groups, enforce_blacklist, initial_bans
from clickpulse.operators.joins import join_nulls
from clickpulse.operators.top_ads_updates import latest_of, rankings_after_each_batch, running_totals
from clickpulse.sources.ads import (
    CLICK_COLUMNS,
    REJECT_COLUMNS,
    ads_log_rejects,
    decode_ads_log,
    with_arrival_batch,
)
from clickpulse.sinks.console import print_rows
from clickpulse.streaming import state
from clickpulse.streaming.arrival_buffer import ArrivalBuffer
from clickpulse.streaming.blacklist_table import BlacklistTable

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def _checkpoint(root: str, name: str) -> str:
    return f"{root}/checkpoints/{name}"


def table_folder(root: str, name: str) -> str:
    return f"{root}/tables/{name}"


class StopRequested(Exception):
    """Refuses a micro-batch that comes after a stop was asked for; a restarted query takes it up again."""


class _Gate:
    """Lets one side finish the micro-batch it writes and the other close the way for the next one."""

    def __init__(self, sink: Callable[[DataFrame, int], None]):
        self.sink, self.writing, self.closed = sink, threading.Lock(), False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.writing:
            if self.closed:
                raise StopRequested(f"micro-batch {batch_id} is left for the next start")
            self.sink(batch, batch_id)


# Gates of the queries that this process started, by run.
_GATES: dict[str, _Gate] = {}


def start_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], name: str, root: str, trigger, mode: str = "append"):
    gate = _Gate(fn)
    writer = df.writeStream.outputMode(mode).foreachBatch(gate)
    query = (
        writer.option("checkpointLocation", _checkpoint(root, name))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    _GATES[query.runId] = gate
    return query


def wait_for(*queries: StreamingQuery) -> None:
    """Block until every query stops; re-raise the first failure.  A refused micro-batch after a stop is none."""
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException as error:
            if StopRequested.__name__ not in str(error):
                raise
        _GATES.pop(q.runId, None)


def stop_after_current_batch(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop a query gracefully, however long its micro-batch takes.

    From this call on, no further micro-batch begins to write.  The one in
    progress finishes and commits, so nothing is half written and a later
    restart resumes after it.
    """
    gate = _GATES.get(query.runId)
    if gate is not None:
        gate.closed = True
        with gate.writing:  # free when no micro-batch is being written
            pass
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_seconds)
    query.stop()


# --- ingestion --------------------------------------------------------------

ARRIVAL_FIELDS = [T.StructField("log_offset", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]
CLICK_SCHEMA = T.StructType([
    *ARRIVAL_FIELDS,
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("date", T.DateType()),
    *(T.StructField(name, T.StringType()) for name in ("area", "city", "userid", "adid")),
])
REJECT_SCHEMA = T.StructType([*ARRIVAL_FIELDS, *(T.StructField(name, T.StringType()) for name in ("value", "reason"))])


def start_ingest(records: DataFrame, root: str, zone: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Decode records and append clicks and rejects to two tables, exactly once.

    One subscription feeds both tables, so every record is in one of them; a
    retried micro-batch replaces what it wrote before.
    """
    session_zone = records.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.write_batch(decode_ads_log(batch, zone, session_zone).select(*CLICK_COLUMNS), table_folder(root, "clicks"), batch_id)
        state.write_batch(ads_log_rejects(batch), table_folder(root, "rejects"), batch_id)
        batch.unpersist()

    return start_sink(records, sink, "ingest", root, trigger)


def read_ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    clicks = state.read_batches(spark, table_folder(root, "clicks"), CLICK_SCHEMA).select(*CLICK_COLUMNS)
    rejects = state.read_batches(spark, table_folder(root, "rejects"), REJECT_SCHEMA).select(*REJECT_COLUMNS)
    return clicks, rejects


# --- daily counters ---------------------------------------------------------

USER_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("adid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)
USERID_SCHEMA = T.StructType([T.StructField("userid", T.StringType())])


def _user_counts_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "user_counts"), USER_COUNT_SCHEMA, state.fold_max(["date", "adid", "userid"], ["click_count"]),
        snapshot_every=every,
    )


def _detected_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(table_folder(root, "detected"), USERID_SCHEMA, state.fold_max(["userid"], []), snapshot_every=every)


def start_daily_user_counts(
    clicks: DataFrame, root: str, threshold: int = 10, trigger: dict | None = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Running clicks per (day, ad, user), kept in the state store.

    Each micro-batch stores the new absolute totals of the keys it changed in
    a counter table and adds users at or over ``threshold`` to a blacklist set.
    No ban filters the counting.
    """
    counts = clicks.groupBy("date", "adid", "userid").agg(F.count(F.lit(1)).alias("click_count"))
    counts_table, detected = _user_counts_table(root, snapshot_every), _detected_table(root, snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts_table.write(batch, batch_id)
        detected.write(batch.filter(F.col("click_count") >= F.lit(threshold)).select("userid").distinct(), batch_id)
        batch.unpersist()
        counts_table.maybe_snapshot(batch.sparkSession, batch_id)
        detected.maybe_snapshot(batch.sparkSession, batch_id)

    return start_sink(counts, sink, "user_counts", root, trigger, mode="update")


def read_daily_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return _user_counts_table(root).state(spark).select("date", "adid", "userid", "click_count")


def read_detected_blacklist(spark: SparkSession, root: str) -> DataFrame:
    return _detected_table(root).state(spark).select("userid")


GEO_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)


GEO_KEYS = ["date", "area", "city", "adid"]


def _geo_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "geo_counts"), GEO_COUNT_SCHEMA, state.fold_max(GEO_KEYS, ["click_count"]), snapshot_every=every
    )


def start_geo_daily_counts(
    clicks: DataFrame, root: str, trigger: dict | None = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Running daily clicks by area, city and ad, stored as absolute totals."""
    counts = ops.geo_daily_counts(clicks)
    table = _geo_table(root, snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        table.maybe_snapshot(batch.sparkSession, batch_id)

    return start_sink(counts, sink, "geo_counts", root, trigger, mode="update")


def read_geo_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return _geo_table(root).state(spark).select(*GEO_KEYS, "click_count")


# --- top ads per day and area -------------------------------------------------

RANKED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("adid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)
AREA_AD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)
DOC_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("top_ads_json", T.StringType()),
    ]
)


def _ranked_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(table_folder(root, "ranked"), RANKED_SCHEMA, state.fold_newest(["date", "area"]), snapshot_every=every)


def _docs_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(table_folder(root, "documents"), DOC_SCHEMA, state.fold_newest(["date", "area"]), snapshot_every=every)


def reranked(changed: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The new top k of every day and area in ``changed`` (new totals), from their stored top k and the changed ads."""
    previous = join_nulls(stored, changed.select("date", "area").distinct(), ["date", "area"])
    candidates = previous.select("date", "area", "adid", "click_count").unionByName(changed)
    best = candidates.groupBy("date", "area", "adid").agg(F.max("click_count").alias("click_count"))
    return ops.rank_area_top_ads(best, k)


def start_area_top_ads(
    clicks: DataFrame, root: str, k: int = 3, trigger: dict | None = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Running totals per (day, area, ad) in the state store; top-k documents re-ranked per batch.

    The aggregation emits the changed ads' new totals.  Totals only grow, so a
    touched group's new top k is the best k of its stored previous top k and
    its changed ads; untouched ads need not be re-read.  The document of every
    touched (day, area) is replaced.
    """
    totals = ops.area_ad_daily_counts(clicks)
    ranked_table, docs_table = _ranked_table(root, snapshot_every), _docs_table(root, snapshot_every)

    def sink(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        ranked = reranked(changed, ranked_table.state(spark, before=batch_id), k).persist()
        ranked_table.write(ranked, batch_id)
        docs_table.write(ops.area_top_ads_json(ranked), batch_id)
        ranked.unpersist()
        changed.unpersist()
        ranked_table.maybe_snapshot(spark, batch_id)
        docs_table.maybe_snapshot(spark, batch_id)

    return start_sink(totals, sink, "area_top_ads", root, trigger, mode="update")


def read_area_top_ads(spark: SparkSession, root: str) -> DataFrame:
    return _docs_table(root).state(spark).select("date", "area", "top_ads_json")


UPDATE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("adid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)


def _last_ranking(df: DataFrame) -> DataFrame:
    """Each group's newest ranking: the last arrival batch of the last micro-batch that ranked it.

    An arrival batch split over two micro-batches is ranked again by the later one.
    """
    newest = state.latest_rows(df, ["date", "area"])
    last = newest.groupBy("date", "area").agg(F.max("batch").alias("_last"))
    return join_nulls(newest, last, ["date", "area"], "inner").filter(F.col("batch") == F.col("_last")).drop("_last")


def _update_tables(root: str, every: int = 100) -> tuple[state.StateTable, state.StateTable]:
    totals = state.StateTable(
        table_folder(root, "totals"), AREA_AD_SCHEMA, state.fold_max(["date", "area", "adid"], ["click_count"]),
        snapshot_every=every,
    )
    rankings = state.StateTable(table_folder(root, "rankings"), UPDATE_ROW_SCHEMA, _last_ranking, snapshot_every=every)
    return totals, rankings


def start_area_top_ads_updates(
    clicks: DataFrame,
    root: str,
    k: int = 3,
    batch_seconds: int = 5,
    trigger: dict | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """The top k of every (day, area) after each arrival batch that touched it.

    Arrival batches are ``batch_seconds`` intervals of ``arrival_ts``; one
    micro-batch may hold several (a replay, or a backlog after a restart), and
    each gets its own rankings.  Running totals and the last ranking of every
    group are stored per micro-batch and seed the next one.
    """
    totals_table, rankings_table = _update_tables(root, snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks_b = with_arrival_batch(batch, batch_seconds).persist()
        touched = clicks_b.select("date", "area", "adid").distinct()
        prior_totals = join_nulls(totals_table.state(spark, before=batch_id), touched, ["date", "area", "adid"])
        prior_rank = rankings_table.state(spark, before=batch_id)
        updates = running_totals(clicks_b, prior_totals).persist()
        totals_table.write(latest_of(updates), batch_id)
        rankings_table.write(rankings_after_each_batch(updates, prior_rank, k), batch_id)
        updates.unpersist()
        clicks_b.unpersist()
        totals_table.maybe_snapshot(spark, batch_id)
        rankings_table.maybe_snapshot(spark, batch_id)

    return start_sink(clicks, sink, "area_top_ads_updates", root, trigger)


def read_area_top_ads_updates(spark: SparkSession, root: str, batch_seconds: int = 5) -> DataFrame:
    """One document per (arrival batch, day, area), from the last micro-batch that ranked it.

    One aggregation: a group's entries of every micro-batch (at most k per
    micro-batch that saw the arrival batch) are collected and those of the
    newest micro-batch kept.
    """
    rows = _update_tables(root)[1].rows(spark)
    entries = F.collect_list(
        F.struct(
            F.col(state.BATCH_COL).alias("mb"),
            F.col("rank").alias("rank"),
            F.col("adid").alias("key"),
            F.col("click_count").alias("value"),
        )
    )
    grouped = rows.groupBy("batch", "date", "area").agg(entries.alias("_e"))
    newest = F.filter(F.col("_e"), lambda e: e["mb"] == F.array_max(F.transform(F.col("_e"), lambda x: x["mb"])))
    ranked = F.transform(newest, lambda e: F.struct(e["rank"].alias("rank"), e["key"].alias("key"), e["value"].alias("value")))
    return grouped.select(
        F.timestamp_micros(F.col("batch") * F.lit(batch_seconds * 1_000_000)).alias("batch_start"),
        "date",
        "area",
        ranked_json_object(ranked).alias("top_ads_json"),
    )


# --- click trend ------------------------------------------------------------

BUCKET_SCHEMA = T.StructType(
    [T.StructField("bucket", T.TimestampType()), T.StructField("click_count", T.LongType())]
)


def _buckets_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(table_folder(root, "buckets"), BUCKET_SCHEMA, state.fold_max(["bucket"], ["click_count"]), snapshot_every=every)


def start_click_trend(
    clicks: DataFrame,
    root: str,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
    console: bool = False,
    trigger: dict | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Event-time bucket counts in the state store; windows derived from them.

    A bucket lies in ``window / slide`` windows, so keeping one running count
    per bucket (instead of one per window and bucket) keeps state six times
    smaller.  Each micro-batch stores the changed buckets' totals and prints
    the windows it changed, ordered by window end and bucket.
    """
    per_bucket = clicks.select(floor_to_seconds(F.col("event_ts"), bucket_seconds).alias("bucket")).groupBy(
        "bucket"
    ).agg(F.count(F.lit(1)).alias("click_count"))
    table = _buckets_table(root, snapshot_every)

    def sink(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_id)
        table.maybe_snapshot(changed.sparkSession, batch_id)
        if console:
            stored = table.rows(changed.sparkSession, before=batch_id + 1, after=batch_id - 1).select("bucket", "click_count")
            print_rows(_windows_of(stored, window_seconds, slide_seconds).orderBy("window_end", "bucket"))

    return start_sink(per_bucket, sink, "click_trend", root, trigger, mode="update")


def _windows_of(buckets: DataFrame, window_seconds: int, slide_seconds: int) -> DataFrame:
    from clickpulse.functions.time import window_ends

    return buckets.select(
        F.explode(window_ends(F.col("bucket"), window_seconds, slide_seconds)).alias("window_end"),
        "bucket",
        "click_count",
    )


def read_click_trend(spark: SparkSession, root: str, window_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    current = _buckets_table(root).state(spark).select("bucket", "click_count")
    return _windows_of(current, window_seconds, slide_seconds)


# --- line counts ------------------------------------------------------------

LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("line_count", T.LongType()),
    ]
)


def _lines_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "line_counts"), LINE_SCHEMA, state.fold_sum(["batch_start", "line"], ["line_count"]), snapshot_every=every
    )


def start_line_counts(
    lines: DataFrame,
    root: str,
    batch_seconds: int = 3,
    console: bool = True,
    trigger: dict | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Counts of identical whole lines within each arrival batch.

    ``lines`` has ``arrival_ts`` and ``value``.  Counts do not carry across
    batches; a batch interval that two micro-batches share is summed on read.
    """
    table = _lines_table(root, snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            floor_to_seconds(F.col("arrival_ts"), batch_seconds).alias("batch_start"),
            F.col("value").alias("line"),
        ).agg(F.count(F.lit(1)).alias("line_count"))
        table.write(counts, batch_id)
        table.maybe_snapshot(batch.sparkSession, batch_id)
        if console:
            stored = table.rows(batch.sparkSession, before=batch_id + 1, after=batch_id - 1)
            print_rows(stored.drop(state.BATCH_COL).orderBy("batch_start", F.desc("line_count"), "line"))

    return start_sink(lines.select("arrival_ts", "value"), sink, "line_counts", root, trigger)


def read_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return _lines_table(root).state(spark).select("batch_start", "line", "line_count")


# --- top categories -----------------------------------------------------------

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("pay_count", T.LongType()),
    ]
)


CATEGORY_VALUES = ["click_count", "order_count", "pay_count"]


def _category_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "category_counts"), CATEGORY_SCHEMA, state.fold_max(["category_id"], CATEGORY_VALUES),
        snapshot_every=every,
    )


def start_category_counts(
    actions: DataFrame, root: str, trigger: dict | None = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Running clicks, orders and payments of every category in the state store."""
    counts = action_ops.category_metrics(actions)
    table = _category_table(root, snapshot_every)

    def sink(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_id)
        table.maybe_snapshot(changed.sparkSession, batch_id)

    return start_sink(counts, sink, "category_counts", root, trigger, mode="update")


def read_top_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    current = _category_table(root).state(spark).select("category_id", *CATEGORY_VALUES)
    return action_ops.top_n(current, action_ops.category_order(), n)


# --- enforced blacklist ---------------------------------------------------------

MARKED_KEYS = ["date", "adid", "userid", "area", "city", "admitted"]
MARKED_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), *(T.StructField(name, T.StringType()) for name in MARKED_KEYS[1:5]),
    T.StructField("admitted", T.BooleanType()), T.StructField("click_count", T.LongType()),
])
ENFORCER = "enforced_blacklist"


def _marked_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "marked"), MARKED_SCHEMA, state.fold_sum(MARKED_KEYS, ["click_count"]), partition_by=["date"], snapshot_every=every
    )


def own_blacklist(root: str) -> BlacklistTable:
    """The blacklist table of a job that shares none."""
    return BlacklistTable(table_folder(root, "blacklist"))


def start_enforced_blacklist(
    clicks: DataFrame,
    root: str,
    blacklist: Callable[[], DataFrame] | None = None,
    threshold: int = 10,
    batch_seconds: int = 5,
    trigger: dict | None = None,
    snapshot_every: int = 100,
    table: BlacklistTable | None = None,
    writer: str = ENFORCER,
    shards: Sequence[int] | None = None,
) -> StreamingQuery:
    """Count admitted clicks while banning users from the next arrival batch on.

    New bans go to ``table``, which several jobs can share: each re-reads it at
    every micro-batch, together with the entries of ``blacklist()``, and adds to
    it under a ``writer`` name of its own.  Arrival batches inside one
    micro-batch are resolved exactly by
    ``clickpulse.operators.blacklist.enforce_blacklist``.  Each micro-batch
    writes one table of counts, marked as admitted or refused; every report is
    a sum over it.  The admitted counts of the touched days are read back (from
    the newest snapshot and the micro-batches after it) as the continuing totals.

    Bans depend on the order of arrival.  Where the log has several ``shards`` that
    are read at different speeds, name them and give the clicks a column ``shard``:
    an arrival batch then waits until all shards have passed it.
    """
    marked_table, table = _marked_table(root, snapshot_every), table or own_blacklist(root)
    buffer = ArrivalBuffer(table_folder(root, "arrivals"), shards, batch_seconds, snapshot_every) if shards else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        groups = buffer.take(batch, batch_id) if buffer else count_groups(with_arrival_batch(batch, batch_seconds))
        groups = groups.persist()
        bans = table.bans(spark, writer, before=batch_id)
        if blacklist is not None:
            bans = bans.unionByName(initial_bans(blacklist()))
        # A micro-batch touches few days; as literals they prune the stored partitions.
        days = [row[0] for row in groups.select("date").distinct().collect()]
        touched = F.col("date").isin([day for day in days if day is not None])
        if None in days:
            touched = touched | F.col("date").isNull()
        prior = marked_table.state(spark, before=batch_id).filter(touched & F.col("admitted"))
        result = enforce_blacklist(groups, bans, threshold, prior)
        new_bans = result.new_bans.persist()
        marked = result.marked.groupBy(*MARKED_KEYS).agg(F.sum("clicks").cast("bigint").alias("click_count"))
        marked_table.write(marked, batch_id)
        table.add(new_bans, writer, batch_id)
        new_bans.unpersist()
        groups.unpersist()
        marked_table.maybe_snapshot(spark, batch_id)

    return start_sink(clicks, sink, "enforced_blacklist", root, trigger)


def _sum_marked(spark: SparkSession, root: str, admitted: bool, keys: list[str], name: str = "click_count") -> DataFrame:
    rows = _marked_table(root).state(spark).filter(F.col("admitted") == F.lit(admitted))
    return rows.groupBy(*keys).agg(F.sum("click_count").cast("bigint").alias(name))


def read_enforced_counts(spark: SparkSession, root: str) -> DataFrame:
    return _sum_marked(spark, root, True, ["date", "adid", "userid"])


def read_enforced_geo_counts(spark: SparkSession, root: str) -> DataFrame:
    return _sum_marked(spark, root, True, GEO_KEYS)


def read_enforced_bans(
    spark: SparkSession, root: str, batch_seconds: int = 5, table: BlacklistTable | None = None, writer: str = ENFORCER
) -> DataFrame:
    """The users whom the job banned, with the arrival batch that did it."""
    own = (table or own_blacklist(root)).rows(spark).filter(F.col("writer") == F.lit(writer))
    return own.groupBy("userid").agg(F.min("ban_batch").alias("ban_batch")).select(
        "userid", F.timestamp_micros(F.col("ban_batch") * F.lit(batch_seconds * 1_000_000)).alias("ban_batch_start")
    )


def read_enforced_dropped(spark: SparkSession, root: str) -> DataFrame:
    return _sum_marked(spark, root, False, ["userid"], "dropped_count")
