"""Operators over decoded ad clicks.

All counts are exact hash aggregations with map-side partial counts, so a hot
ad, user or area costs one partial row per task before the shuffle.  Names
(areas, cities, ad and user ids) are compared exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.json import ranked_json_object
from clickpulse.functions.time import floor_to_seconds, window_ends
from clickpulse.operators.ranking import top_k_per_group


def _count(df: DataFrame, keys: Sequence[str], name: str = "click_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ad_user_daily_counts(clicks: DataFrame) -> DataFrame:
    return _count(clicks, ["date", "adid", "userid"])


def users_over_click_threshold(counts: DataFrame, threshold: int = 10) -> DataFrame:
    return counts.filter(F.col("click_count") >= F.lit(threshold))


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose userid text equals no blacklist entry exactly.

    The blacklist grows with the data, so no broadcast is forced; adaptive
    execution broadcasts it at runtime when its measured size is small and
    splits a hot user's partition otherwise.
    """
    return clicks.join(blacklist.select("userid"), "userid", "left_anti").select(*clicks.columns)


def merge_blacklist(blacklist: DataFrame, detected_users: DataFrame) -> DataFrame:
    """Set union of the existing entries and newly detected users."""
    return blacklist.select("userid").unionByName(detected_users.select("userid")).distinct()


def geo_daily_counts(clicks: DataFrame) -> DataFrame:
    return _count(clicks, ["date", "area", "city", "adid"])


def area_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Daily totals per area and ad over all of the area's cities, in one aggregation."""
    return _count(clicks, ["date", "area", "adid"])


def area_daily_clicks(clicks: DataFrame) -> DataFrame:
    return _count(clicks, ["date", "area"])


def rank_area_top_ads(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked ads of each day and area, ties by adid text ascending."""
    ranked = top_k_per_group(
        area_counts, ["date", "area"], [F.desc("click_count"), F.asc("adid")], k
    )
    return ranked.select("date", "area", "rank", "adid", "click_count")


def top_k_per_group_rows(estimates: DataFrame, k: int = 3) -> DataFrame:
    """Rank estimated ad counts per day and area: ``date, area, rank, adid, click_count_estimate``."""
    ranked = top_k_per_group(estimates, ["date", "area"], [F.desc("estimate"), F.asc("adid")], k)
    return ranked.select("date", "area", "rank", "adid", F.col("estimate").alias("click_count_estimate"))


def area_top_ads_json(ranked: DataFrame) -> DataFrame:
    """One compact JSON object per day and area, adid keys in rank order.

    Each group holds at most k ranked rows, so collecting them is bounded.
    """
    entries = F.collect_list(
        F.struct(F.col("rank").alias("rank"), F.col("adid").alias("key"), F.col("click_count").alias("value"))
    )
    return ranked.groupBy("date", "area").agg(ranked_json_object(entries).alias("top_ads_json"))


def top_ads_documents(top_json: DataFrame) -> DataFrame:
    """Key, field and value of the daily top-three documents for a keyed store."""
    return top_json.select(
        F.concat(F.lit("top3_ads_per_day:"), F.date_format("date", "yyyy-MM-dd")).alias("store_key"),
        F.col("area").alias("field"),
        F.col("top_ads_json").alias("value"),
    )


# Hashes of a keyed store that hold counters.
GEO_COUNTERS = "date:area:city:ads"
USER_COUNTERS = "date:ads:user:click"


def geo_counter_field() -> Column:
    return F.concat_ws("_", F.date_format("date", "yyyy-MM-dd"), "area", "city", "adid")


def user_counter_field() -> Column:
    return F.concat_ws("_", F.date_format("date", "yyyy-MM-dd"), "adid", "userid")


def geo_counter_fields(geo_counts: DataFrame) -> DataFrame:
    """Counter fields ``date_area_city_adid`` of the hash ``date:area:city:ads``.

    Fields are built once and never split again, so names containing ``_``
    stay intact in the stored totals.
    """
    return geo_counts.select(
        F.lit(GEO_COUNTERS).alias("store_key"),
        geo_counter_field().alias("field"),
        F.col("click_count").alias("value"),
    )


def user_counter_fields(user_counts: DataFrame) -> DataFrame:
    """Counter fields ``date_adid_userid`` of the hash ``date:ads:user:click``."""
    return user_counts.select(
        F.lit(USER_COUNTERS).alias("store_key"),
        user_counter_field().alias("field"),
        F.col("click_count").alias("value"),
    )


def click_buckets(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per event-time bucket, in ascending bucket order."""
    bucketed = clicks.select(floor_to_seconds(F.col("event_ts"), bucket_seconds).alias("bucket"))
    return _count(bucketed, ["bucket"]).orderBy("bucket")


def click_trend(
    clicks: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clicks per event-time bucket within every sliding window, by event time.

    Window ``e`` covers buckets in ``[e - window, e)``.  Clicks are counted per
    bucket first (one shuffle with map-side partial counts), and only those
    counts are fanned out to the ``window / slide`` windows each bucket lies in.
    """
    if bucket_seconds % slide_seconds and slide_seconds % bucket_seconds:
        raise ValueError("bucket and slide must divide one another")
    bucketed = clicks.select(*by, floor_to_seconds(F.col("event_ts"), bucket_seconds).alias("bucket"))
    per_bucket = _count(bucketed, [*by, "bucket"])
    return per_bucket.select(
        F.explode(window_ends(F.col("bucket"), window_seconds, slide_seconds)).alias("window_end"),
        *by,
        "bucket",
        "click_count",
    ).filter(
        # A bucket wider than the slide may start before a window it reaches into.
        F.col("bucket") >= F.col("window_end") - F.make_dt_interval(secs=F.lit(window_seconds))
    )


def click_trend_by_arrival(
    clicks: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
) -> DataFrame:
    """Windows by arrival time, buckets by event time.

    Window ``e`` holds the clicks that arrived in ``[e - window, e)``; within it
    clicks are grouped by their event-time bucket, which may lie outside the
    window.  Clicks are pre-counted per (arrival slide, bucket) so that only
    those counts are fanned out to windows.
    """
    keyed = clicks.select(
        floor_to_seconds(F.col("arrival_ts"), slide_seconds).alias("_arrival"),
        floor_to_seconds(F.col("event_ts"), bucket_seconds).alias("bucket"),
    )
    pre = _count(keyed, ["_arrival", "bucket"])
    fanned = pre.select(
        F.explode(window_ends(F.col("_arrival"), window_seconds, slide_seconds)).alias("window_end"),
        "bucket",
        "click_count",
    )
    return fanned.groupBy("window_end", "bucket").agg(F.sum("click_count").alias("click_count"))
