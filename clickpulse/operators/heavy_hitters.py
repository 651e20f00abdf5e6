"""Bounded-memory heavy-hitter counts: mergeable Misra-Gries summaries.

A summary keeps at most ``m`` counters per group.  When a group holds more,
the (m+1)-th largest counter value is subtracted from all of them and the
ones that reach zero are dropped.  Every such step removes at least m+1 times
the subtracted value, so over a group of N items the total subtracted from
any counter is at most ``(N - sum of counters) / (m + 1)``.  Adding that bound
to a counter gives an estimate that is never below the true count and at most
``N / (m + 1)`` above it; items without a counter have at most that many.

Summaries merge by adding counters and reducing again, with the same bound:
every reduction, at any level, removes at least m+1 times what it subtracts.
Each partition folds its rows into per-group summaries with ``mapInPandas``
(memory bounded by m counters per group plus one Arrow batch), and Spark
merges the partition summaries in two levels.  A hot group costs at most m
rows per partition in the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def counters_for(eps: float) -> int:
    """Counters per group so that ``N / (m + 1) <= eps * N``."""
    return max(1, math.ceil(1.0 / eps) - 1)


def _partition_summaries(group_cols: Sequence[str], item_cols: Sequence[str], m: int):
    """The per-partition fold, vectorised with pandas; self-contained for executors.

    The running summary is a frame of (group, item, count).  Each Arrow batch's
    counts are added to it with one groupby; groups holding more than m
    counters are cut at their (m+1)-th largest value.
    """
    keys = [*group_cols, *item_cols]

    def reduce_to_m(summary: pd.DataFrame) -> pd.DataFrame:
        sizes = summary.groupby(group_cols, dropna=False, sort=False)["_count"].transform("size")
        if not (sizes > m).any():
            return summary
        ordered = summary.sort_values([*group_cols, "_count"], ascending=[True] * len(group_cols) + [False])
        position = ordered.groupby(group_cols, dropna=False, sort=False).cumcount()
        cut = (
            ordered[position == m]
            .set_index(group_cols)["_count"]
            .rename("_cut")
        )
        ordered = ordered.join(cut, on=group_cols)
        ordered["_count"] = ordered["_count"] - ordered["_cut"].fillna(0).astype("int64")
        return ordered[ordered["_count"] > 0].drop(columns="_cut")

    # Batch counts are buffered up to this many rows before they are merged
    # into the summary, which keeps memory bounded and merges rare.
    buffer_rows = max(8 * m, 200_000)

    def run(frames):
        summary, totals = None, None
        pending, pending_rows = [], 0

        def merge(summary, totals, pending):
            batch = pd.concat(pending if summary is None else [summary, *pending], ignore_index=True)
            summary = reduce_to_m(batch.groupby(keys, dropna=False, sort=False)["_count"].sum().reset_index())
            sizes = batch.groupby(group_cols, dropna=False, sort=False)["_n"].sum().reset_index()
            totals = sizes if totals is None else (
                pd.concat([totals, sizes], ignore_index=True)
                .groupby(group_cols, dropna=False, sort=False)["_n"].sum().reset_index()
            )
            return summary.assign(_n=0), totals

        for pdf in frames:
            if pdf.empty:
                continue
            counts = pdf.groupby(keys, dropna=False, sort=False).size().rename("_count").reset_index()
            counts["_n"] = counts["_count"]
            pending.append(counts)
            pending_rows += len(counts)
            if pending_rows >= buffer_rows:
                summary, totals = merge(summary, totals, pending)
                pending, pending_rows = [], 0
        if pending:
            summary, totals = merge(summary, totals, pending)
        if summary is None:
            yield pd.DataFrame(
                {c: pd.Series(dtype="object") for c in keys}
                | {"_count": pd.Series(dtype="int64"), "_total": pd.Series(dtype="bool")}
            )
            return
        summary["_total"] = False
        totals = totals.rename(columns={"_n": "_count"})
        for c in item_cols:
            totals[c] = None
        totals["_total"] = True
        yield pd.concat([summary[[*keys, "_count", "_total"]], totals[[*keys, "_count", "_total"]]], ignore_index=True)

    return run


def _merge(summaries: DataFrame, group_cols: Sequence[str], item_cols: Sequence[str], m: int) -> DataFrame:
    """Add the counters of summaries per (group, item) and reduce each group to m counters.

    Rows flagged ``_total`` carry group sizes; they are summed and never cut.
    """
    keys = [*group_cols, "_total", *item_cols]
    summed = summaries.groupBy(*keys).agg(F.sum("_count").alias("_count"))
    by_size = Window.partitionBy(*group_cols, "_total").orderBy(F.desc("_count"))
    ranked = summed.withColumn("_r", F.row_number().over(by_size))
    cuts = ranked.filter((F.col("_r") == m + 1) & ~F.col("_total")).select(
        *group_cols, F.col("_count").alias("_cut")
    )
    return (
        ranked.join(cuts, list(group_cols), "left")
        .withColumn(
            "_count",
            F.when(F.col("_total"), F.col("_count")).otherwise(F.col("_count") - F.coalesce(F.col("_cut"), F.lit(0))),
        )
        .filter(F.col("_count") > 0)
        .drop("_r", "_cut")
    )


@dataclass
class HeavyHitters:
    estimates: DataFrame  # group..., item..., estimate, error
    bounds: DataFrame  # group..., n, error: a group's size and the most any item is over- or left-out-counted


def heavy_hitter_estimates(
    df: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    eps: float,
    fan_in: int = 64,
) -> HeavyHitters:
    """Upper estimates of item counts per group.

    ``estimate`` is at least the true count and at most ``error`` above it,
    with ``error <= eps * N`` for a group of N rows; items left out have a true
    count of at most their group's ``error``.

    One pass over ``df``: each partition folds its rows into summaries and
    group sizes.  The summaries are merged in two levels, first within sets of
    partitions chosen by ``spark_partition_id() % fan_in``, then per group, so
    no merge sees more than about ``fan_in * m`` rows of one group from a
    level below.  The merged result (at most m counters and one size per
    group) is checkpointed once, so its two uses do not repeat the pass.
    """
    m = counters_for(eps)
    keys = [*group_cols, *item_cols]
    schema = T.StructType(
        [T.StructField(c, df.schema[c].dataType) for c in keys]
        + [T.StructField("_count", T.LongType()), T.StructField("_total", T.BooleanType())]
    )
    partials = df.select(*keys).mapInPandas(_partition_summaries(group_cols, item_cols, m), schema)
    salted = partials.withColumn("_set", F.pmod(F.spark_partition_id(), F.lit(fan_in)))
    first = _merge(salted, [*group_cols, "_set"], item_cols, m).drop("_set")
    merged = _merge(first, group_cols, item_cols, m).checkpoint()
    kept = merged.groupBy(*group_cols).agg(
        F.sum(F.when(F.col("_total"), F.col("_count"))).alias("n"),
        F.sum(F.when(~F.col("_total"), F.col("_count"))).alias("_kept"),
    )
    bounds = kept.select(
        *group_cols,
        "n",
        F.floor((F.col("n") - F.coalesce(F.col("_kept"), F.lit(0))) / F.lit(m + 1)).cast("bigint").alias("error"),
    )
    estimates = (
        merged.filter(~F.col("_total"))
        .join(bounds, list(group_cols))
        .select(*keys, (F.col("_count") + F.col("error")).alias("estimate"), "error")
    )
    return HeavyHitters(estimates, bounds)
