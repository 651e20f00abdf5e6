"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        least.select("a", F.col("low").alias("b"))
    ).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Alternates large-star and small-star steps until the links form stars,
    which takes a few rounds even for long chains.  Returns ``node`` and
    ``component``; nodes without links are absent, and no links give no rows.
    """
    seen = None
    while True:
        links = stored(_small_star(_large_star(links.where("a <> b"))).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
