"""Global top n and top k per group.

A global top n becomes Spark's ``TakeOrderedAndProject``: every task keeps its
own best n and one task merges them.  A top k per group is ``row_number`` over
a window; Spark plans a partial ``WindowGroupLimit`` before the shuffle, so a
hot group ships at most k rows per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, without gaps or repeats."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
