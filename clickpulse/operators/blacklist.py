"""Click-fraud blacklist with feedback: bans made after one batch filter the next.

Clicks arrive in numbered batches (5-second arrival intervals).  A click is
admitted when its user is not banned at the start of its batch.  After batch
b, a user whose admitted clicks over batches 0..b reach the threshold for some
(day, ad) is banned from every ad, for good; the crossing batch counts in full.

The loop needs no batch-by-batch recursion.  A user's admitted clicks equal
their unfiltered clicks until their ban, and a ban depends only on the user's
own clicks.  So each (user, day, ad) gets a running sum of its per-batch
counts (a window over at most one row per batch after pre-aggregation), each
user's ban batch is the first batch where any running sum reaches the
threshold, and the admitted clicks are those in or before that batch.  This
equals processing the batches one by one.  The same step also continues from
stored state: counts admitted in earlier runs and bans already made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.joins import join_nulls

# Ban batch given to users of the initial blacklist: before every real batch.
INITIAL_BAN = -(1 << 62)


@dataclass
class EnforcedResult:
    marked: DataFrame  # keys, ``batch``, ``clicks`` (count) and ``admitted`` (boolean)
    new_bans: DataFrame  # userid, ban_batch

    @property
    def admitted(self) -> DataFrame:
        return self.marked.filter(F.col("admitted")).drop("admitted")

    @property
    def dropped(self) -> DataFrame:
        return self.marked.filter(~F.col("admitted")).drop("admitted")


def initial_bans(blacklist: DataFrame) -> DataFrame:
    return blacklist.select("userid", F.lit(INITIAL_BAN).cast("bigint").alias("ban_batch"))


def count_groups(clicks: DataFrame, keep: tuple[str, ...] = ("area", "city")) -> DataFrame:
    """Clicks per user, day, ad, ``keep`` columns and batch, as ``clicks``."""
    return clicks.groupBy("userid", "date", "adid", *keep, "batch").agg(F.count(F.lit(1)).alias("clicks"))


def enforce_blacklist(
    clicks: DataFrame,
    bans: DataFrame,
    threshold: int = 10,
    prior_counts: DataFrame | None = None,
    keep: tuple[str, ...] = ("area", "city"),
) -> EnforcedResult:
    """Split the clicks of ``clicks`` (with a ``batch`` column) into admitted and refused.

    ``bans`` holds ``userid, ban_batch`` for users banned before these clicks
    (initial entries use ``INITIAL_BAN``); a click is refused when its user's
    ban batch is before the click's batch.  ``prior_counts`` holds admitted
    ``date, adid, userid, click_count`` from earlier batches.

    Admission depends only on the user and the batch, so clicks are first
    counted per (user, day, ad, ``keep`` columns, batch): one shuffle with
    map-side partial counts, after which a bot's thousands of clicks on one
    ad in one batch are one row.  The result marks these groups (``clicks``
    is their size); every output is a sum over them.  Clicks that
    ``count_groups`` has counted are taken as they are.

    Plan: the pre-aggregation; a join with the earliest bans per user (small;
    adaptive execution broadcasts it when measured small); a running-sum
    window per (user, day, ad) over at most one row per batch; a per-user
    minimum for the new bans; one more join to mark groups after a new ban.
    """
    keys = ["userid", "date", "adid", *keep, "batch"]
    groups = clicks if "clicks" in clicks.columns else count_groups(clicks, keep)
    earliest = bans.groupBy("userid").agg(F.min("ban_batch").alias("_ban"))
    joined = groups.join(earliest, "userid", "left").withColumn(
        "_open", ~F.coalesce(F.col("_ban") < F.col("batch"), F.lit(False))
    )
    per_batch = (
        joined.filter(F.col("_open"))
        .groupBy("userid", "date", "adid", "batch")
        .agg(F.sum("clicks").alias("_n"))
    )
    if prior_counts is not None:
        prior = prior_counts.groupBy("date", "adid", "userid").agg(F.sum("click_count").alias("_prior"))
        per_batch = join_nulls(per_batch, prior, ["date", "adid", "userid"], "left")
    else:
        per_batch = per_batch.withColumn("_prior", F.lit(None).cast("bigint"))
    running = Window.partitionBy("userid", "date", "adid").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = per_batch.withColumn(
        "_total", F.coalesce(F.col("_prior"), F.lit(0)) + F.sum("_n").over(running)
    )
    new_bans = (
        cumulative.filter(F.col("_total") >= F.lit(threshold))
        .groupBy("userid")
        .agg(F.min("batch").alias("ban_batch"))
        # A batch split across two runs can cross again for a user already banned.
        .join(earliest, "userid", "left_anti")
    )
    marked = joined.join(new_bans.withColumnRenamed("ban_batch", "_new_ban"), "userid", "left").select(
        *keys,
        "clicks",
        (F.col("_open") & (F.col("_new_ban").isNull() | (F.col("batch") <= F.col("_new_ban")))).alias("admitted"),
    )
    return EnforcedResult(marked, new_bans)
