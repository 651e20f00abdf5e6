"""Operators over the user-action log.

The log has no action-kind column: a row is a click when it carries a click
category, else an order when it carries a non-blank order list, else a pay
when it carries a non-blank pay list, else none (searches and rows with blank
lists).  Category ids are compared as text, exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import id_tokens, not_blank
from clickpulse.functions.time import parse_strict_utc_time
from clickpulse.operators.ranking import top_k_per_group, top_n

def category_order() -> list[Column]:
    """Clicks, orders, payments descending, then category id ascending as text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def _bound(value: str | None) -> str | None:
    if value is None or not str(value).strip():
        return None
    return str(value)


def actions_in_date_range(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose filed ``date`` text lies in ``[start, end]``; a null or blank bound is skipped.

    The comparison is on the stored text, so it reaches the Parquet scan as a
    pushed filter and, on a table partitioned by date, prunes partitions.
    """
    start, end = _bound(start), _bound(end)
    if start is not None:
        actions = actions.filter(F.col("date") >= F.lit(start))
    if end is not None:
        actions = actions.filter(F.col("date") <= F.lit(end))
    return actions


def is_click() -> Column:
    return F.col("click_category_id").isNotNull() & (F.col("click_category_id") != F.lit(-1))


def action_kind() -> Column:
    return (
        F.when(is_click(), F.lit("click"))
        .when(not_blank(F.col("order_category_ids")), F.lit("order"))
        .when(not_blank(F.col("pay_category_ids")), F.lit("pay"))
        .otherwise(F.lit("none"))
    )


def classify_actions(actions: DataFrame) -> DataFrame:
    return actions.withColumn("action_kind", action_kind())


def action_category_tokens(actions: DataFrame, keep: tuple[str, ...] = ("date", "session_id")) -> DataFrame:
    """One row per category id an action counts toward: the ``keep`` columns, ``action_kind, category_id``.

    A click gives its click category as decimal text; an order or a pay gives
    each non-empty token of its own list, untrimmed and with repeats.  The
    lists of the losing kinds on a row are ignored.
    """
    kind = action_kind()
    tokens = (
        F.when(kind == "click", F.array(F.col("click_category_id").cast("string")))
        .when(kind == "order", id_tokens(F.col("order_category_ids")))
        .when(kind == "pay", id_tokens(F.col("pay_category_ids")))
        .otherwise(F.array().cast("array<string>"))
    )
    return actions.select(
        *keep,
        kind.alias("action_kind"),
        F.explode(tokens).alias("category_id"),
    )


def category_metrics(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks, orders and payments per category (and per ``by`` columns).

    One hash aggregation with map-side partial counts: a popular category
    costs one partial row per task before the shuffle, however hot it is.
    """
    tokens = action_category_tokens(actions)
    kind = F.col("action_kind")
    return tokens.groupBy(*by, "category_id").agg(
        F.count_if(kind == "click").alias("click_count"),
        F.count_if(kind == "order").alias("order_count"),
        F.count_if(kind == "pay").alias("pay_count"),
    )


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n categories first by clicks, then orders, then payments, then id text."""
    return top_n(category_metrics(actions), category_order(), n)


def daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_k_per_group(category_metrics(actions, by=("date",)), ["date"], category_order(), n)
    return ranked.select("date", "rank", "category_id", "click_count", "order_count", "pay_count")


def click_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(is_click())


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per ``(category_id, session_id)``; session ids are taken whole."""
    return (
        click_actions(actions)
        .groupBy(F.col("click_category_id").cast("string").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def session_order() -> list[Column]:
    return [F.desc("click_count"), F.asc("session_id")]


def top_sessions_per_category(session_clicks: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(session_clicks, ["category_id"], session_order(), k)
    return ranked.select("category_id", "rank", "session_id", "click_count")


def daily_top_category_sessions(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """The k busiest sessions of each day's top n categories, by the clicks of that day."""
    top = daily_top_categories(actions, n).select("date", "category_id")
    clicks = (
        click_actions(actions)
        .select("date", F.col("click_category_id").cast("string").alias("category_id"), "session_id")
        .groupBy("date", "category_id", "session_id").agg(F.count("*").alias("click_count"))
        .join(top, ["date", "category_id"], "left_semi")
    )
    ranked = top_k_per_group(clicks, ["date", "category_id"], session_order(), k, "session_rank")
    return ranked.select("date", "category_id", "session_rank", "session_id", "click_count")


def following_actions(actions: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Every action with the time and page of the next action of its session.

    Rows whose ``action_time`` is not exactly ``yyyy-MM-dd HH:mm:ss`` are
    dropped; the rest are ordered by time, then page id.  Returns ``session_id,
    page_id, action_time, next_action_time, next_page_id``; the last action of a
    session has nulls for the next one.

    A session may hold a large share of all rows (a crawler), so a session is
    never one window partition.  Its actions are cut into chunks of
    ``chunk_seconds`` and paired there; the last row of each chunk is paired with
    the first of the session's next chunk, in a window over one row per chunk.
    """
    timed = (
        actions.select("session_id", "page_id", parse_strict_utc_time(F.col("action_time")).alias("action_time"))
        .filter(F.col("action_time").isNotNull())
        .withColumn("_chunk", F.floor(F.unix_seconds("action_time") / F.lit(chunk_seconds)))
    )
    action = F.struct("action_time", "page_id")
    in_chunk = Window.partitionBy("session_id", "_chunk").orderBy("action_time", "page_id")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paired = timed.withColumn("_next", F.lead(action).over(in_chunk)).withColumn("_first", F.first(action).over(so_far))
    across = Window.partitionBy("session_id").orderBy("_chunk")
    chunk_ends = paired.filter(F.col("_next").isNull()).withColumn("_next", F.lead("_first").over(across))
    return (
        paired.filter(F.col("_next").isNotNull()).unionByName(chunk_ends)
        .select("session_id", "page_id", "action_time", F.col("_next.action_time").alias("next_action_time"),
                F.col("_next.page_id").alias("next_page_id"))
    )


def page_dwell_samples(actions: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """The gap from every action to the next action of its session, in milliseconds.

    The last action of a session gives no sample; see ``following_actions``.
    """
    dwell = F.unix_millis(F.col("next_action_time")) - F.unix_millis(F.col("action_time"))
    return (
        following_actions(actions, chunk_seconds)
        .filter(F.col("next_action_time").isNotNull())
        .select("session_id", "page_id", "action_time", "next_action_time", dwell.alias("dwell_ms"))
    )


def page_avg_dwell(samples: DataFrame) -> DataFrame:
    """Mean dwell per page, the sum divided by the count truncated toward zero."""
    return samples.groupBy("page_id").agg(
        F.expr("sum(dwell_ms) div count(dwell_ms)").alias("avg_dwell_ms")
    )


def page_avg_dwell_capped(samples: DataFrame, timeout_seconds: int = 1800) -> DataFrame:
    """Mean dwell per page without the gaps longer than the timeout, and over all gaps."""
    idle = F.col("dwell_ms") > F.lit(timeout_seconds * 1000)
    return (
        samples.groupBy("page_id")
        .agg(
            F.sum(F.when(~idle, F.col("dwell_ms"))).alias("_active_ms"),
            F.sum("dwell_ms").alias("_all_ms"),
            F.count("*").alias("sample_count"),
            F.count_if(idle).alias("idle_count"),
        )
        .select(
            "page_id",
            F.expr("_active_ms div nullif(sample_count - idle_count, 0)").alias("avg_dwell_ms"),
            F.expr("_all_ms div sample_count").alias("avg_dwell_all_ms"),
            "sample_count",
            "idle_count",
        )
    )
