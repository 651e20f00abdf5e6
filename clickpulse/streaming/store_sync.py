"""A keyed store kept current while ad clicks arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import ads as ops
from clickpulse.sinks.keyed_store import write_entries
from clickpulse.streaming import state
from clickpulse.streaming.jobs import RANKED_SCHEMA, reranked, start_sink, table_folder

ENTRY_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("store_key", "field", "value")])


def _entries_table(root: str, every: int = 100) -> state.StateTable:
    return state.StateTable(
        table_folder(root, "store_entries"), ENTRY_SCHEMA, state.fold_newest(["store_key", "field"]), snapshot_every=every)


def _counted_as(clicks: DataFrame) -> DataFrame:
    """Three rows for each click: its two counter fields, and the ad's total in its day and area (no field)."""
    none = F.lit(None)
    places = [
        F.struct(F.lit(key).alias("store_key"), field.alias("field"), none.cast("date").alias("date"),
                 none.cast("string").alias("area"), none.cast("string").alias("adid"))
        for key, field in ((ops.GEO_COUNTERS, ops.geo_counter_field()), (ops.USER_COUNTERS, ops.user_counter_field()))
    ]
    total = F.struct(none.cast("string").alias("store_key"), none.cast("string").alias("field"), "date", "area", "adid")
    return clicks.select(F.explode(F.array(*places, total)).alias("place")).select("place.*")


def start_store_sync(
    clicks: DataFrame,
    root: str,
    client_factory: Callable[[], object] | None = None,
    k: int = 3,
    trigger: dict | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Send the counters and top-``k`` documents that each micro-batch changed to a keyed store.

    One aggregation in the state store keeps the total of every counter field,
    so names that join to the same field add up, and the ads' totals per day and
    area, from which touched documents are ranked again.  Entries hold absolute
    totals or whole documents: setting them twice changes nothing, so neither a
    repeated micro-batch nor a restart counts twice.

    The entries are stored first and then sent from there, one client for each
    partition (see ``clickpulse.sinks.keyed_store``).  Without a
    ``client_factory`` they are only stored, for others to fetch.  Clicks
    without a day have counter fields without one, and no document.
    """
    counts = _counted_as(clicks).groupBy("store_key", "field", "date", "area", "adid").agg(F.count(F.lit(1)).alias("click_count"))
    entries = _entries_table(root, snapshot_every)
    ranked_table = state.StateTable(
        table_folder(root, "store_ranked"), RANKED_SCHEMA, state.fold_newest(["date", "area"]), snapshot_every=snapshot_every)

    def sink(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        counters = changed.filter("store_key is not null").select("store_key", "field", F.col("click_count").cast("string").alias("value"))
        totals = changed.filter("store_key is null and date is not null").select("date", "area", "adid", "click_count")
        ranked = reranked(totals, ranked_table.state(spark, before=batch_id), k).persist()
        ranked_table.write(ranked, batch_id)
        entries.write(counters.unionByName(ops.top_ads_documents(ops.area_top_ads_json(ranked))), batch_id)
        ranked.unpersist()
        changed.unpersist()
        if client_factory is not None:
            write_entries(entries.rows(spark, before=batch_id + 1, after=batch_id - 1), client_factory)
        ranked_table.maybe_snapshot(spark, batch_id)
        entries.maybe_snapshot(spark, batch_id)

    return start_sink(counts, sink, "store_sync", root, trigger, mode="update")


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Everything that the job has sent, as the store holds it."""
    return _entries_table(root).state(spark).select("store_key", "field", "value")
