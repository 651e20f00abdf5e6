"""Streaming jobs run over a replay of stored tables.

Each function replays a table of ``data_dir`` as a file stream, runs the
streaming job to the end of the available data (``availableNow``), and
returns the job's stored result.  State, checkpoints and result tables go to
``root``, a new folder under the checkpoint root when not given; running the
same function again with the same ``root`` resumes from the checkpoint and
processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import ads as ops
from clickpulse.session import run_folder, session_time_zone
from clickpulse.sources.ads import decode_ads_log
from clickpulse.sources.streams import replay_parquet
from clickpulse.sources.tables import read_table, table_path
from clickpulse.streaming import daily_closing, jobs, store_sync
from clickpulse.streaming.blacklist_table import BlacklistTable

AVAILABLE_NOW = {"availableNow": True}


def ads_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_parquet(spark, table_path(data_dir, "ads_log"), schemas.ADS_LOG)


def ads_clicks_stream(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return decode_ads_log(ads_records_stream(spark, data_dir), zone, session_time_zone(spark))


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_folder(spark, job)


def ingest_ads_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decoded clicks appended exactly once; rejects go to their own table."""
    root = _root(spark, "ingest_ads_log", root)
    jobs.wait_for(jobs.start_ingest(ads_records_stream(spark, data_dir), root, trigger=AVAILABLE_NOW))
    return jobs.read_ingested(spark, root)[0]


def _user_counts(spark: SparkSession, data_dir: str, root: str | None, threshold: int) -> str:
    root = _root(spark, "ad_user_daily_counts", root)
    jobs.wait_for(jobs.start_daily_user_counts(ads_clicks_stream(spark, data_dir), root, threshold, AVAILABLE_NOW))
    return root


def ad_user_daily_counts_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10) -> DataFrame:
    return jobs.read_daily_user_counts(spark, _user_counts(spark, data_dir, root, threshold))


def ad_blacklist_detect_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10) -> DataFrame:
    return jobs.read_detected_blacklist(spark, _user_counts(spark, data_dir, root, threshold))


def ad_geo_daily_counts_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _root(spark, "ad_geo_daily_counts", root)
    jobs.wait_for(jobs.start_geo_daily_counts(ads_clicks_stream(spark, data_dir), root, AVAILABLE_NOW))
    return jobs.read_geo_daily_counts(spark, root)


def area_top_ads_job(spark: SparkSession, data_dir: str, root: str | None = None, k: int = 3) -> DataFrame:
    root = _root(spark, "area_top_ads", root)
    jobs.wait_for(jobs.start_area_top_ads(ads_clicks_stream(spark, data_dir), root, k, AVAILABLE_NOW))
    return jobs.read_area_top_ads(spark, root)


def area_top_ads_updates_job(spark: SparkSession, data_dir: str, root: str | None = None, k: int = 3) -> DataFrame:
    root = _root(spark, "area_top_ads_updates", root)
    jobs.wait_for(jobs.start_area_top_ads_updates(ads_clicks_stream(spark, data_dir), root, k, 5, AVAILABLE_NOW))
    return jobs.read_area_top_ads_updates(spark, root)


def ad_click_trend_job(spark: SparkSession, data_dir: str, root: str | None = None, console: bool = True) -> DataFrame:
    root = _root(spark, "ad_click_trend", root)
    clicks = ads_clicks_stream(spark, data_dir)
    jobs.wait_for(jobs.start_click_trend(clicks, root, console=console, trigger=AVAILABLE_NOW))
    return jobs.read_click_trend(spark, root)


def line_counts_job(spark: SparkSession, data_dir: str, root: str | None = None, console: bool = True) -> DataFrame:
    root = _root(spark, "line_counts", root)
    lines = replay_parquet(spark, table_path(data_dir, "socket_lines"), schemas.SOCKET_LINES)
    jobs.wait_for(jobs.start_line_counts(lines, root, 3, console, AVAILABLE_NOW))
    return jobs.read_line_counts(spark, root)


def top_categories_stream_job(spark: SparkSession, data_dir: str, root: str | None = None, n: int = 10) -> DataFrame:
    root = _root(spark, "top_categories_stream", root)
    actions = replay_parquet(spark, table_path(data_dir, "user_visit_action"), schemas.USER_VISIT_ACTION)
    jobs.wait_for(jobs.start_category_counts(actions, root, AVAILABLE_NOW))
    return jobs.read_top_categories(spark, root, n)


def ad_store_sync_job(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 3, client_factory: Callable[[], object] | None = None
) -> DataFrame:
    """Daily counters and top-ads documents sent to a keyed store; returns what it holds."""
    root = _root(spark, "ad_store_sync", root)
    jobs.wait_for(store_sync.start_store_sync(ads_clicks_stream(spark, data_dir), root, client_factory, k, AVAILABLE_NOW))
    return store_sync.read_store(spark, root)


def ad_daily_closing_job(spark: SparkSession, data_dir: str, root: str | None = None, keep_days: int = 1) -> DataFrame:
    """Daily totals of ads, closed ``keep_days`` after the day's end, with later clicks as corrections."""
    root = _root(spark, "ad_daily_closing", root)
    jobs.wait_for(daily_closing.start_daily_closing(ads_clicks_stream(spark, data_dir), root, keep_days, AVAILABLE_NOW))
    return daily_closing.read_daily_totals(spark, root, keep_days)


def _enforced(spark: SparkSession, data_dir: str, root: str | None, threshold: int, blacklist: str | None = None) -> str:
    root = _root(spark, "ad_blacklist_enforced", root)
    table = BlacklistTable(blacklist) if blacklist else jobs.own_blacklist(root)
    table.add_entries(read_table(spark, data_dir, "blacklist"))
    jobs.wait_for(jobs.start_enforced_blacklist(
        ads_clicks_stream(spark, data_dir), root, threshold=threshold, trigger=AVAILABLE_NOW, table=table))
    return root


def ad_blacklist_enforced_job(
    spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10, blacklist: str | None = None
) -> DataFrame:
    """Admitted clicks per day, ad and user.

    New bans go to the blacklist table at the path ``blacklist``, which other
    jobs can share; without one, the job has a table of its own under ``root``.
    """
    return jobs.read_enforced_counts(spark, _enforced(spark, data_dir, root, threshold, blacklist))


def ad_blacklist_enforced_bans_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10) -> DataFrame:
    return jobs.read_enforced_bans(spark, _enforced(spark, data_dir, root, threshold))


def ad_blacklist_dropped_counts_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10) -> DataFrame:
    return jobs.read_enforced_dropped(spark, _enforced(spark, data_dir, root, threshold))


def ad_geo_daily_counts_admitted_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10) -> DataFrame:
    return jobs.read_enforced_geo_counts(spark, _enforced(spark, data_dir, root, threshold))


def area_top_ads_admitted_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: int = 10, k: int = 3) -> DataFrame:
    geo = jobs.read_enforced_geo_counts(spark, _enforced(spark, data_dir, root, threshold))
    area = geo.groupBy("date", "area", "adid").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    return ops.area_top_ads_json(ops.rank_area_top_ads(area, k))
