"""Page dwell time: how long users stay on a page before their next action.

Each action is paired with the next action of the same session (by time, then
page id) and the gap is credited to the earlier action's page.  Date bounds
apply before pairing, so they can cut a session short.  The mean per page is
the sum of its gaps divided by their number, truncated to whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import actions as ops
from clickpulse.plans.categories import load_actions
from clickpulse.sinks.console import print_rows


def page_dwell_samples_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, source_table: str | None = None
) -> DataFrame:
    actions = load_actions(spark, data_dir, start, end, source_table)
    return ops.page_dwell_samples(actions)


def page_avg_dwell_job(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    console: bool = True,
    source_table: str | None = None,
) -> DataFrame:
    """Mean dwell per page, printed to the console and returned.

    With ``source_table``, reads the loaded catalog table instead of ``data_dir``.
    The result is checkpointed once into the checkpoint folder, so printing
    and the caller's read do not compute the plan twice.
    """
    samples = page_dwell_samples_report(spark, data_dir, start, end, source_table)
    result = ops.page_avg_dwell(samples)
    if console:
        result = result.checkpoint(eager=True)
        print_rows(result.orderBy("page_id"))
    return result


def page_avg_dwell_capped_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, timeout_seconds: int = 1800
) -> DataFrame:
    """Mean dwell per page without gaps over the session timeout, next to the mean of all gaps."""
    return ops.page_avg_dwell_capped(page_dwell_samples_report(spark, data_dir, start, end), timeout_seconds)
