"""Category rankings over the user-action log.

``top_categories_job`` ranks categories by clicks, then orders, then payments
over an optional date range and appends the ten best, stamped with one task id
for the run, to the ``category_top10`` table.  ``top_category_sessions_job``
recomputes those categories in the same run and finds each one's ten most
clicking sessions, appended to ``category_top10_session_count``.

Plan shape: one pruned scan with the date bounds pushed into it, a token
explode, a hash aggregation with map-side partial counts and a
``TakeOrderedAndProject`` for the global top n.  The sessions job broadcasts
the n top ids (at most n rows, a proven bound) into a semi join that filters
clicks before the session count is shuffled, and ranks sessions with a window
that Spark pre-limits on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import actions as ops
from clickpulse.session import checkpoint_root
from clickpulse.sinks.tables import append_jdbc, append_stamped, new_task_id, stamp_task_id
from clickpulse.sources.tables import as_logged, read_table

# Largest n for which the top-category ids are broadcast into the semi join.
BROADCAST_TOP_LIMIT = 100_000


def load_actions(
    spark: SparkSession, data_dir: str | None, start: str | None = None, end: str | None = None, source_table: str | None = None
) -> DataFrame:
    """The action log with date bounds applied first, from ``data_dir`` or from the loaded catalog table ``source_table``.

    On the catalog table the bounds select partitions.
    """
    if source_table is not None:
        return as_logged(ops.actions_in_date_range(spark.table(source_table), start, end))
    return ops.actions_in_date_range(read_table(spark, data_dir, "user_visit_action"), start, end)


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    return ops.top_categories(actions, n)


def top_category_sessions(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    top = ops.top_categories(actions, n).select("category_id")
    if n <= BROADCAST_TOP_LIMIT:
        top = F.broadcast(top)
    clicks = ops.click_actions(actions).withColumn(
        "category_id", F.col("click_category_id").cast("string")
    )
    kept = clicks.join(top, "category_id", "left_semi")
    counts = kept.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    return ops.top_sessions_per_category(counts, k).select("category_id", "session_id", "click_count")


def clicks_in_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    top = ops.top_categories(actions, n).select("category_id")
    if n <= BROADCAST_TOP_LIMIT:
        top = F.broadcast(top)
    clicks = ops.click_actions(actions).withColumn(
        "category_id", F.col("click_category_id").cast("string")
    )
    return clicks.join(top, "category_id", "left_semi").select(
        "date", "session_id", "page_id", "action_time", "click_category_id"
    )


# Column names of the database table ``category_top10_session_count``.
SESSION_COUNT_NAMES = {"category_id": "categoryId", "session_id": "sessionId", "click_count": "clickCount"}


def top_categories_job(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    n: int = 10,
    result_path: str | None = None,
    result_table: str | None = None,
    task_id: str | None = None,
    jdbc: dict | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Rank categories and append the top n to ``category_top10``.

    With ``source_table``, reads the loaded catalog table instead of ``data_dir``.
    Without a target, the rows of every run are appended to one folder of that
    name under the checkpoint root.
    With ``jdbc`` (``url``, ``table``, optional ``properties``) the stored rows
    are also appended to a database table.  Returns the stored rows of this run.
    """
    result = top_categories(load_actions(spark, data_dir, start, end, source_table), n)
    return _store(spark, result, "category_top10", result_path, result_table, task_id, jdbc)


def _store(spark, result, name, result_path, result_table, task_id, jdbc, jdbc_names=None) -> DataFrame:
    if result_path is None and result_table is None:
        result_path = f"{checkpoint_root(spark)}/clickpulse/tables/{name}"
    task_id = task_id or new_task_id()
    stored = append_stamped(result, task_id, path=result_path, table=result_table)
    if jdbc:
        append_jdbc(
            stamp_task_id(stored.withColumnsRenamed(jdbc_names or {}), task_id), jdbc["url"], jdbc.get("table", name), jdbc.get("properties"),
            num_partitions=jdbc.get("num_partitions"),
        )
    return stored


def top_category_sessions_job(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    n: int = 10,
    k: int = 10,
    result_path: str | None = None,
    result_table: str | None = None,
    task_id: str | None = None,
    jdbc: dict | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Top k sessions of each top-n category, appended to ``category_top10_session_count``.

    The database append (``jdbc``) writes from every partition in parallel,
    at most ``num_partitions`` connections at a time.
    """
    result = top_category_sessions(load_actions(spark, data_dir, start, end, source_table), n, k)
    return _store(spark, result, "category_top10_session_count", result_path, result_table, task_id, jdbc, SESSION_COUNT_NAMES)


def category_metrics_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Clicks, orders and payments of every category, unranked."""
    return ops.category_metrics(load_actions(spark, data_dir, start, end))


def daily_top_categories_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, n: int = 10
) -> DataFrame:
    """The top n categories of each filed day."""
    return ops.daily_top_categories(load_actions(spark, data_dir, start, end), n)


def top_category_sessions_daily_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, n: int = 10, k: int = 10
) -> DataFrame:
    """The k busiest sessions of each filed day's top n categories."""
    return ops.daily_top_category_sessions(load_actions(spark, data_dir, start, end), n, k)


def session_category_clicks_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.session_category_clicks(load_actions(spark, data_dir, start, end))


def category_top_sessions_all_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, k: int = 10
) -> DataFrame:
    """The k busiest sessions of every clicked category."""
    clicks = ops.session_category_clicks(load_actions(spark, data_dir, start, end))
    return ops.top_sessions_per_category(clicks, k)


def clicks_in_top_categories_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, n: int = 10
) -> DataFrame:
    return clicks_in_top_categories(load_actions(spark, data_dir, start, end), n)


def actions_in_date_range_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return load_actions(spark, data_dir, start, end)


def classify_actions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.classify_actions(read_table(spark, data_dir, "user_visit_action")).select(
        "date",
        "session_id",
        "page_id",
        "action_time",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
        "action_kind",
    )


def action_category_tokens_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.action_category_tokens(read_table(spark, data_dir, "user_visit_action"))


def click_actions_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.click_actions(load_actions(spark, data_dir, start, end)).select(
        "date", "user_id", "session_id", "page_id", "action_time", "click_category_id", "click_product_id", "city_id"
    )
