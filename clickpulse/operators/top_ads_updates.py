"""Top ads of each day and area after every arrival batch.

After batch b, a (day, area) group's top k is taken over every click of
batches 0..b.  Totals only grow, so an ad outside the top k before batch b
that gets no click in b cannot enter it: the new top k is the best k of the
previous top k and the ads that b updated, at their new totals.  The same
argument holds for any span of batches, which makes "best k of the latest
totals" an associative merge.

That gives a two-level plan that never sends a whole group to one task:

1. Running totals per (group, ad) at each batch that touched the ad: a window
   over pre-aggregated rows (one row per ad and batch, not per click).
2. The batches of each group are cut into chunks of ``chunk_batches``.  Each
   chunk's summary is the best k of its ads' last totals; the best k of all
   earlier chunks' summaries (and of the ranking stored by an earlier run)
   seeds the chunk.  Both steps are windows over at most k rows per chunk.
3. The k-th seed is a floor: an ad whose last total in the chunk stays below it
   is in no ranking of the chunk and goes.  The few ads left are ranked after
   each batch.  Their totals within a chunk are bounded by its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.joins import join_nulls

GROUP = ["date", "area"]

def best_k(entries: Column, k: int) -> Column:
    """The best k distinct ads of an array of ``struct(adid, total)``.

    Sorted by total descending, then adid; the first entry of an ad is its
    largest total, later ones are skipped.
    """
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(a["total"] > b["total"], -1)
        .when(a["total"] < b["total"], 1)
        .when(a["adid"] < b["adid"], -1)
        .when(a["adid"] > b["adid"], 1)
        .otherwise(0),
    )
    empty = F.array().cast("array<struct<adid:string,total:bigint>>")
    return F.aggregate(
        ordered,
        empty,
        lambda acc, x: F.when(
            (F.size(acc) >= k) | F.exists(acc, lambda y: y["adid"] == x["adid"]), acc
        ).otherwise(F.concat(acc, F.array(x))),
    )


def running_totals(clicks: DataFrame, prior_totals: DataFrame | None = None, chunk_batches: int = 360) -> DataFrame:
    """Absolute total of each (day, area, ad) at every batch that touched it.

    ``clicks`` needs ``date, area, adid, batch``; ``prior_totals`` (``date,
    area, adid, click_count``) holds totals from earlier runs.  Adds the chunk
    each batch belongs to.
    """
    per_batch = clicks.groupBy("date", "area", "adid", "batch").agg(F.count(F.lit(1)).alias("_n"))
    if prior_totals is not None:
        prior = prior_totals.select("date", "area", "adid", F.col("click_count").alias("_prior"))
        per_batch = join_nulls(per_batch, prior, [*GROUP, "adid"], "left")
    else:
        per_batch = per_batch.withColumn("_prior", F.lit(None).cast("bigint"))
    running = Window.partitionBy("date", "area", "adid").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        "date",
        "area",
        "adid",
        "batch",
        (F.coalesce(F.col("_prior"), F.lit(0)) + F.sum("_n").over(running)).cast("bigint").alias("total"),
        F.floor(F.col("batch") / F.lit(chunk_batches)).cast("bigint").alias("_chunk"),
    )


def latest_of(updates: DataFrame) -> DataFrame:
    """The last total of every ad in ``updates``: the new stored totals."""
    last = Window.partitionBy("date", "area", "adid").orderBy(F.desc("batch"))
    return (
        updates.withColumn("_r", F.row_number().over(last))
        .filter(F.col("_r") == 1)
        .select("date", "area", "adid", F.col("total").alias("click_count"))
    )


def rankings_after_each_batch(updates: DataFrame, prior_ranked: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Top k of every touched group after each batch: ``date, area, batch, rank, adid, click_count``.

    ``prior_ranked`` (``date, area, adid, click_count``) is the last stored top
    k of each group from earlier runs.
    """
    chunk = [*GROUP, "_chunk"]
    last_totals = updates.groupBy(*chunk, "adid").agg(F.max("total").alias("total"))
    best_first = Window.partitionBy(*chunk).orderBy(F.desc("total"), F.asc("adid"))
    summaries = (
        last_totals.withColumn("_r", F.row_number().over(best_first))
        .filter(F.col("_r") <= k)
        .groupBy(*chunk)
        .agg(F.collect_list(F.struct("adid", "total")).alias("_best"))
    )
    if prior_ranked is not None:
        stored = (
            join_nulls(prior_ranked, updates.select(*GROUP).distinct(), GROUP)
            .groupBy(*GROUP)
            .agg(F.collect_list(F.struct(F.col("adid"), F.col("click_count").cast("bigint").alias("total"))).alias("_best"))
            .withColumn("_chunk", F.lit(None).cast("bigint"))
        )
        summaries = summaries.unionByName(stored)
    before = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        summaries.withColumn("_seeds", best_k(F.flatten(F.collect_list("_best").over(before)), k))
        .filter(F.col("_chunk").isNotNull())
        .select(*chunk, "_seeds", F.coalesce(F.get("_seeds", F.lit(k - 1))["total"], F.lit(0)).alias("_floor"))
    )
    batches = updates.groupBy(*chunk).agg(F.collect_set("batch").alias("_batches"))
    chunks = join_nulls(seeds, batches, chunk, "inner")

    # A seed counts like an update before the chunk's first batch.
    seeded = seeds.select(*chunk, F.explode("_seeds").alias("_s")).select(
        *chunk, "_s.adid", F.lit(-(1 << 62)).alias("batch"), "_s.total")
    ads = (
        updates.select(*chunk, "adid", "batch", "total").unionByName(seeded)
        .groupBy(*chunk, "adid").agg(F.collect_list(F.struct("batch", "total")).alias("_totals"), F.max("total").alias("_last"))
    )
    after = F.array_max(F.transform(F.filter("_totals", lambda t: t["batch"] <= F.col("batch")), lambda t: t["total"]))
    ranking = Window.partitionBy(*GROUP, "batch").orderBy(F.desc("click_count"), F.asc("adid"))
    return (
        join_nulls(ads, chunks.drop("_seeds"), chunk, "inner")
        .filter(F.col("_last") >= F.col("_floor"))
        .select(*GROUP, "adid", "_totals", F.explode("_batches").alias("batch"))
        .select(*GROUP, "batch", "adid", after.alias("click_count"))
        .filter(F.col("click_count").isNotNull())
        .withColumn("rank", F.row_number().over(ranking))
        .filter(F.col("rank") <= k)
        .select(*GROUP, "batch", "rank", "adid", "click_count")
    )
