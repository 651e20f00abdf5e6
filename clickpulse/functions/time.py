"""Strict parsing of text times, epoch milliseconds, buckets and windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECOND_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_strict_date(c: Column) -> Column:
    """DATE from exactly ``yyyy-MM-dd`` text; null for anything else.

    The pattern fixes the layout, so Spark's built-in cast parser (much faster
    than a formatter) gives the same days and nulls impossible ones.
    """
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_strict_utc_time(c: Column) -> Column:
    """TIMESTAMP for exactly ``yyyy-MM-dd HH:mm:ss`` text read as UTC; else null.

    The pattern fixes the layout, so Spark's built-in cast parser gives the
    same instants as a ``yyyy-MM-dd HH:mm:ss`` formatter (and nulls for
    impossible days, hours or seconds) at a fraction of the cost.  The text is
    marked as UTC, so the session's zone and its clock changes don't matter.
    """
    return F.when(c.rlike(SECOND_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, truncated like Spark's own casts."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def local_date(ts: Column, zone: str = "UTC", session_zone: str = "UTC") -> Column:
    """Calendar day of the instant ``ts`` in ``zone``, whatever the session zone."""
    if zone.upper() == session_zone.upper():
        return F.to_date(ts)
    shifted = F.from_utc_timestamp(ts, zone)
    if session_zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC"):
        shifted = F.to_utc_timestamp(shifted, session_zone)
    return F.to_date(shifted)


def window_ends(t: Column, window_seconds: int, slide_seconds: int) -> Column:
    """Ends of the sliding windows ``[end - window, end)`` that contain time ``t``.

    Windows end at every multiple of ``slide_seconds``; ``t`` lies in the
    ``window_seconds / slide_seconds`` windows whose end is in ``(t, t + window]``.
    Returns an array of timestamps, to be exploded.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    first = F.unix_micros(floor_to_seconds(t, slide_seconds)) + F.lit(slide_seconds * 1_000_000)
    count = window_seconds // slide_seconds
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda k: F.timestamp_micros(first + k.cast("bigint") * F.lit(slide_seconds * 1_000_000)),
    )
