"""Decoding of ad-click records.

A record's value is ``"<epoch ms> <area> <city> <userid> <adid>"``.  It is split
on every single space, so doubled spaces give empty fields and a trailing space
gives an empty last field.  A record is accepted when the value is not null,
has at least five fields and its first field is an optional minus sign followed
by ASCII digits only.  Fields past the fifth are ignored.  Everything else goes
to a reject output with the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import floor_to_seconds, local_date

EPOCH_MS_PATTERN = r"\A-?[0-9]+\z"
# The same acceptance test as one pattern over the whole value: an integer
# first field, then at least four more single-space separators.
ACCEPTED_PATTERN = r"(?s)\A-?[0-9]+ [^ ]* [^ ]* [^ ]* [^ ]*(?: .*)?\z"
# Largest magnitude of epoch milliseconds that a Spark timestamp (64-bit microseconds) holds.
MAX_EPOCH_MS = 9_223_372_036_854_775

CLICK_COLUMNS = ["log_offset", "arrival_ts", "event_ts", "date", "area", "city", "userid", "adid"]
REJECT_COLUMNS = ["log_offset", "arrival_ts", "value", "reason"]


def _fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def reject_reason(value: Column) -> Column:
    """Null for a decodable value, else ``null``, ``too_few_fields`` or ``bad_timestamp``."""
    fields = _fields(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(~F.get(fields, 0).rlike(EPOCH_MS_PATTERN), F.lit("bad_timestamp"))
    )


def decode_ads_log(raw: DataFrame, zone: str = "UTC", session_zone: str = "UTC") -> DataFrame:
    """Accepted clicks: ``log_offset, arrival_ts, event_ts, date, area, city, userid, adid``.

    Extra input columns (a replay batch id, for instance) are kept after these.
    ``date`` is the calendar day of ``event_ts`` in ``zone``.
    """
    fields = _fields(F.col("value"))
    ms = F.get(fields, 0).try_cast("bigint")
    extra = [c for c in raw.columns if c not in ("log_offset", "arrival_ts", "value", "log_shard")]
    # One pattern test per record, then one split of the accepted ones.
    decoded = (
        raw.filter(F.col("value").rlike(ACCEPTED_PATTERN))
        .withColumn("_f", fields)
        .withColumn("_ms", ms)
        .select(
            "log_offset",
            "arrival_ts",
            F.when(F.col("_ms").between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(F.col("_ms"))).alias("event_ts"),
            F.get(F.col("_f"), 1).alias("area"),
            F.get(F.col("_f"), 2).alias("city"),
            F.get(F.col("_f"), 3).alias("userid"),
            F.get(F.col("_f"), 4).alias("adid"),
            *extra,
        )
        .withColumn("date", local_date(F.col("event_ts"), zone, session_zone))
    )
    return decoded.select(*CLICK_COLUMNS, *extra)


def ads_log_rejects(raw: DataFrame) -> DataFrame:
    """Records that do not decode, value unchanged, with the first failing check."""
    return (
        raw.withColumn("reason", reject_reason(F.col("value")))
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def with_arrival_batch(clicks: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Add ``batch`` (index of the arrival interval) and ``batch_start``.

    Batch ``b`` holds the records whose ``arrival_ts`` lies in
    ``[b * batch_seconds, (b + 1) * batch_seconds)`` seconds since the epoch.
    """
    step = batch_seconds * 1_000_000
    return clicks.withColumn(
        "batch", F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(step)).cast("bigint")
    ).withColumn("batch_start", floor_to_seconds(F.col("arrival_ts"), batch_seconds))


def decoded_ads_log(spark, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Read ``ads_log`` from ``data_dir`` and decode it."""
    from clickpulse.session import session_time_zone
    from clickpulse.sources.tables import read_table

    return decode_ads_log(read_table(spark, data_dir, "ads_log"), zone, session_time_zone(spark))
