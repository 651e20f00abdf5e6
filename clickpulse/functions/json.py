"""Compact JSON documents of ranked pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_json_object(entries: Column) -> Column:
    """``{"key":value,...}`` with keys in the order of ``entries``.

    ``entries`` is an array of ``struct(rank, key, value)``; it is sorted by rank
    and written without spaces, values as JSON integers, keys JSON-escaped.
    Spark keeps map entries in insertion order when writing JSON, which gives
    rank order.
    """
    ordered = F.array_sort(entries)
    pairs = F.transform(ordered, lambda e: F.struct(e.getField("key").alias("key"), e.getField("value").alias("value")))
    return F.to_json(F.map_from_entries(pairs))
