"""Batch reports over the ad-click log: decoding, daily totals, rankings, trends.

Each report reads ``ads_log`` (and ``blacklist`` where bans apply) from a data
folder.  The streaming jobs in ``clickpulse.streaming`` keep the same results
current while records arrive; these batch forms state what the streams must
converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import ads as ops
from clickpulse.operators.blacklist import EnforcedResult, enforce_blacklist, initial_bans
from clickpulse.operators.joins import join_nulls
from clickpulse.session import run_folder
from clickpulse.sources.ads import ads_log_rejects, decoded_ads_log, with_arrival_batch
from clickpulse.sources.tables import read_table
from clickpulse.streaming.blacklist_table import BlacklistTable
from clickpulse.streaming.state import BATCH_COL


def decode_ads_log_report(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return decoded_ads_log(spark, data_dir, zone)


def ads_log_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_log_rejects(read_table(spark, data_dir, "ads_log"))


def ad_clicks_not_blacklisted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = decoded_ads_log(spark, data_dir)
    kept = ops.drop_blacklisted(clicks, read_table(spark, data_dir, "blacklist"))
    return kept.select("log_offset", "event_ts", "date", "area", "city", "userid", "adid")


def ad_user_daily_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ad_user_daily_counts(decoded_ads_log(spark, data_dir))


def users_over_click_threshold_report(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    return ops.users_over_click_threshold(ad_user_daily_counts_report(spark, data_dir), threshold)


def blacklist_merge_job(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 10,
    target_path: str | None = None,
) -> DataFrame:
    """Add the existing blacklist and newly detected users to the blacklist table that jobs share.

    The table lies at ``target_path`` (a new one under the checkpoint root when
    not given).  Only users that it lacks are added, so merging again changes
    nothing.  A detected user is banned from their last counted click on.
    """
    table = BlacklistTable(target_path or f"{run_folder(spark, 'blacklist_merge')}/blacklist")
    table.add_entries(read_table(spark, data_dir, "blacklist"))
    known = table.rows(spark)
    run = (known.filter(F.col("writer") == "merge").agg(F.max(BATCH_COL)).first()[0] or 0) + 1
    counts = with_arrival_batch(decoded_ads_log(spark, data_dir)).groupBy("date", "adid", "userid").agg(
        F.count(F.lit(1)).alias("click_count"), F.max("batch").alias("batch"))
    detected = ops.users_over_click_threshold(counts, threshold).groupBy("userid").agg(F.max("batch").alias("ban_batch"))
    table.add(detected.join(known.select("userid"), "userid", "left_anti"), "merge", run)
    return table.users(spark)


def geo_daily_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.geo_daily_counts(decoded_ads_log(spark, data_dir))


def area_ad_daily_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.area_ad_daily_counts(decoded_ads_log(spark, data_dir))


def area_daily_clicks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.area_daily_clicks(decoded_ads_log(spark, data_dir))


def area_top_ads_ranked_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return ops.rank_area_top_ads(area_ad_daily_counts_report(spark, data_dir), k)


def area_top_ads_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return ops.area_top_ads_json(area_top_ads_ranked_report(spark, data_dir, k))


def area_top_ads_documents_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return ops.top_ads_documents(area_top_ads_report(spark, data_dir, k))


def ad_geo_counter_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.geo_counter_fields(geo_daily_counts_report(spark, data_dir))


def ad_user_counter_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_counter_fields(ad_user_daily_counts_report(spark, data_dir))


def click_buckets_10s_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.click_buckets(decoded_ads_log(spark, data_dir), 10)


def ad_click_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.click_trend(decoded_ads_log(spark, data_dir))


def ad_click_trend_by_ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = ops.click_trend(decoded_ads_log(spark, data_dir), by=("adid",))
    return trend.select("window_end", "adid", "bucket", "click_count")


def ad_click_trend_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.click_trend_by_arrival(decoded_ads_log(spark, data_dir))


def enforced_blacklist(spark: SparkSession, data_dir: str, threshold: int = 10, batch_seconds: int = 5) -> EnforcedResult:
    """The enforced blacklist over the whole log in one pass (batch form)."""
    clicks = with_arrival_batch(decoded_ads_log(spark, data_dir), batch_seconds)
    return enforce_blacklist(clicks, initial_bans(read_table(spark, data_dir, "blacklist")), threshold)


def line_counts_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "socket_lines")
    return lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("line_count"))


def area_top_ads_approx_report(spark: SparkSession, data_dir: str, k: int = 3, eps: float = 0.001) -> DataFrame:
    """Top k ads per day and area from heavy-hitter summaries of at most 1/eps counters.

    Estimates are never below an ad's true count and at most eps * N above it
    for a day and area of N clicks; ranks order estimates descending, ties by
    adid.
    """
    from clickpulse.operators.heavy_hitters import heavy_hitter_estimates

    clicks = decoded_ads_log(spark, data_dir)
    estimates = heavy_hitter_estimates(clicks, ["date", "area"], ["adid"], eps).estimates
    return ops.top_k_per_group_rows(estimates, k)


def ad_blacklist_detect_approx_report(
    spark: SparkSession, data_dir: str, threshold: int = 10, eps: float = 0.0001
) -> DataFrame:
    """Users whose estimated daily clicks on one ad reach ``threshold``.

    A first pass keeps per-day heavy-hitter summaries over (adid, userid) in
    bounded memory.  Their estimates never fall below true counts, so a user
    without one that reaches ``threshold`` is no offender, and only the clicks of
    the others are counted in a second pass.  On a day whose error bound itself
    reaches the threshold the summary rules nobody out, so that day is counted
    like any other daily total; a loose bound costs time but flags no one.
    """
    from clickpulse.operators.heavy_hitters import heavy_hitter_estimates

    clicks = decoded_ads_log(spark, data_dir).select("date", "adid", "userid")
    hitters = heavy_hitter_estimates(clicks, ["date"], ["adid", "userid"], eps)
    candidates = hitters.estimates.filter((F.col("estimate") >= F.lit(threshold)) & (F.col("error") < F.lit(threshold)))
    loose_days = hitters.bounds.filter(F.col("error") >= F.lit(threshold)).select("date")
    # The bounds are small and already stored, so asking costs no pass over the log.
    if loose_days.isEmpty():
        counted = join_nulls(clicks, candidates.select("date", "adid", "userid"), ["date", "adid", "userid"])
    else:
        # A loose day has at least threshold / eps clicks, so these days are few.  Broadcast, they
        # leave the clicks where they are; a shuffle by day would put a whole day into one task.
        loose_days = F.broadcast(loose_days)
        others = join_nulls(clicks, loose_days, ["date"], "left_anti")
        counted = join_nulls(clicks, loose_days, ["date"]).unionByName(
            join_nulls(others, candidates.select("date", "adid", "userid"), ["date", "adid", "userid"]))
    return ops.users_over_click_threshold(ops.ad_user_daily_counts(counted), threshold).select("userid").distinct()
