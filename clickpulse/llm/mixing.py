"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

# Blocks that a source's documents are dealt into, whatever its size.
BLOCKS = 256
# Exponents looked at in one pass: six halvings of the interval at once.
_GRID = 64
_PASSES = 4


def count_words(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


@dataclass(frozen=True)
class Mix:
    """Weights ``share ** exponent / norm`` of the sources, and what they lead to."""

    exponent: float
    norm: float
    entropy: float
    budget: float
    tokens: int


def _mix(exponent: float, norm: float, slope: float, facts, budget: float | None) -> Mix:
    """``norm`` sums share ** exponent, ``slope`` the same times log(share)."""
    whole = facts["tokens"] * facts["top"] ** (1 - exponent) * norm
    return Mix(exponent, norm, math.log(norm) - exponent * slope / norm, whole if budget is None else budget,
               facts["tokens"])


def find_exponent(totals: DataFrame, max_passes: float = 2.0, entropy: float | None = None,
                  budget: float | None = None) -> Mix | None:
    """The exponent from 0 (equal weights) to 1 (natural shares) that meets the target.

    That is the flattest mix in which no source is read more than ``max_passes``
    times, or with ``entropy`` the one of that entropy (in nats) if it keeps to
    the limit too.  ``budget`` is the number of tokens of the mix; by default it
    is the least that reads every document once.  Where even natural shares read
    sources more often than the limit, the exponent is 1.  Bisects the exponent;
    each pass over ``totals`` (one row a source, with ``tokens``) settles six
    halvings.  None without tokens.
    """
    totals = totals.where("tokens > 0")
    facts = totals.agg(F.sum("tokens").alias("tokens"), F.max("tokens").alias("top"), F.min("tokens").alias("low")).first()
    if facts["tokens"] is None:
        return None
    facts = {"tokens": facts["tokens"], "top": facts["top"] / facts["tokens"], "low": facts["low"] / facts["tokens"]}
    share = F.col("tokens") / F.lit(facts["tokens"])

    def too_flat(m: Mix) -> bool:
        most = m.budget / facts["tokens"] * facts["low"] ** (m.exponent - 1) / m.norm
        return most > max_passes * (1 + 1e-9) or entropy is not None and m.entropy > entropy

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        grid = [low + (high - low) * k / _GRID for k in range(_GRID + 1)]
        power = F.pow(share, F.col("exponent"))
        sums = (
            totals.select("tokens", F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
            .groupBy("exponent").agg(F.sum(power).alias("norm"), F.sum(power * F.log(share)).alias("slope"))
            .orderBy("exponent").collect()
        )
        mixes = [_mix(*row, facts, budget) for row in sums]
        at = next((k for k, m in enumerate(mixes) if not too_flat(m)), len(mixes) - 1)
        if at == 0 or mixes[at].exponent == mixes[at - 1].exponent:
            return mixes[at]
        low, high = mixes[at - 1].exponent, mixes[at].exponent
    return mixes[at]


def _schedule(blocks: DataFrame, totals: DataFrame, mix: Mix, seed: int) -> DataFrame:
    """Which blocks of each source are read in which pass, and at what place.

    Every pass over a source has a permutation of the source's blocks of its
    own.  The last pass ends where it comes nearest to the source's budget.
    """
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(mix.tokens), F.lit(mix.exponent)) / mix.norm).otherwise(0.0)
    sources = totals.select(
        F.col("source").alias("of"), weight.alias("weight"), F.col("tokens").alias("source_tokens"),
        F.when(F.col("tokens") > 0, F.round(weight * mix.budget / F.col("tokens"), 6)).otherwise(1.0).alias("passes"))
    turn = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "block", "pass", F.lit(seed)), "block")
    quota = (F.col("passes") - F.col("pass")) * F.col("source_tokens")
    return (
        blocks.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))))
        .withColumn("place", F.row_number().over(turn)).withColumn("read", F.sum("tokens").over(turn.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("read") - F.col("tokens") / 2 <= quota)
        .select(F.col("source").alias("of"), F.col("block").alias("at"), "weight", "pass", "place")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_passes: float = 2.0, entropy: float | None = None, budget: float | None = None, seed: int = 11) -> DataFrame:
    """Read sources in proportion to temperature weights, as permuted blocks.

    Weights are the sources' word shares to a power that ``find_exponent``
    bisects.  Each source gets its weight's part of ``budget`` and is read that
    far, pass after pass.  By default every document is read at least once, and
    small sources more often, up to ``max_passes``.

    Returns a row for each reading of a document: ``doc`` (the row as it was),
    ``n_words``, ``weight`` (of its source), ``pass`` and ``place`` (of its
    block in the source's pass).  Reading in order of pass and place gives the
    mix.  A null source is a source of its own.  Sources without words have no
    weight and are read once.  Repeated rows count as often as they occur.  An
    empty table gives no rows.
    """
    block = F.pmod(F.xxhash64(id_col, F.length(text_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), block.alias("block"),
                       count_words(F.col(text_col)).alias("n_words"))
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("n_words").alias("tokens")), "mix-blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    mix = find_exponent(totals, max_passes, entropy, budget) or Mix(1.0, 1.0, 0.0, 0.0, 1)
    schedule = stored(_schedule(blocks, totals, mix, seed), "mix-schedule")
    return rows.join(schedule, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select(
        "doc", "n_words", "weight", "pass", "place")
