"""Reports on what visitors do: traffic, page flow, purchases, retention and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import behaviour as ops
from clickpulse.plans.categories import load_actions
from clickpulse.plans.loads import load_user_visit_action_job
from clickpulse.sources.tables import read_table


def daily_traffic_summary_job(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
    table: str = "default.user_visit_action",
) -> DataFrame:
    """Load the action log into ``table`` and report each day's traffic from there."""
    load_user_visit_action_job(spark, data_dir, table=table)
    return ops.daily_traffic(spark.table(table), start, end)


def page_hop_conversion_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.page_hops(load_actions(spark, data_dir, start, end))


def area_top_products_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, k: int = 3
) -> DataFrame:
    return ops.area_top_products(
        load_actions(spark, data_dir, start, end), read_table(spark, data_dir, "city_info"),
        read_table(spark, data_dir, "product_info"), k,
    )


def category_purchase_funnel_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.category_funnel(load_actions(spark, data_dir, start, end))


def user_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_retention(read_table(spark, data_dir, "user_visit_action"))


def products_ordered_together_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.products_ordered_together(load_actions(spark, data_dir, start, end))


def search_keyword_outcomes_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.search_outcomes(load_actions(spark, data_dir, start, end))


def category_audience_report(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return ops.category_audience(load_actions(spark, data_dir, start, end), read_table(spark, data_dir, "user_info"))
