"""Loading the raw tables into catalog tables.

The dimensions are loaded as they are.  The action log is normalised on the
way in: ``date`` becomes a DATE, ``action_time`` a UTC TIMESTAMP (null unless
exactly ``yyyy-MM-dd HH:mm:ss``), the ``-1`` no-click sentinel becomes null and
the comma-separated id lists become arrays of their non-empty tokens.  The
table is partitioned by day so date-bounded jobs read only their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import id_tokens, is_blank
from clickpulse.functions.time import parse_strict_date, parse_strict_utc_time
from clickpulse.schemas import ACTION_COLUMNS
from clickpulse.session import run_folder
from clickpulse.sinks.tables import replace_catalog_table
from clickpulse.sources.tables import read_table

LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def normalise_actions(raw: DataFrame) -> DataFrame:
    def no_sentinel(name: str):
        return F.when(F.col(name) != F.lit(-1), F.col(name)).alias(name)

    def id_list(name: str):
        return F.when(~is_blank(F.col(name)), id_tokens(F.col(name))).alias(name)

    exprs = {
        "date": parse_strict_date(F.col("date")).alias("date"),
        "action_time": parse_strict_utc_time(F.col("action_time")).alias("action_time"),
        "click_category_id": no_sentinel("click_category_id"),
        "click_product_id": no_sentinel("click_product_id"),
        **{name: id_list(name) for name in LIST_COLUMNS},
    }
    return raw.select(*[exprs.get(c, F.col(c)) for c in ACTION_COLUMNS])


def _table_location(spark: SparkSession, table: str, location: str | None) -> str:
    return location or f"{run_folder(spark, 'tables')}/{table.split('.')[-1]}"


def load_user_visit_action_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "default.user_visit_action",
    location: str | None = None,
) -> DataFrame:
    actions = normalise_actions(read_table(spark, data_dir, "user_visit_action"))
    # Each task writes files for about one day; adaptive execution splits busy days.
    clustered = actions.hint("rebalance", "date")
    stored = replace_catalog_table(clustered, table, _table_location(spark, table, location), partition_by=["date"])
    return stored.select(*ACTION_COLUMNS)


def _load_as_is(spark: SparkSession, data_dir: str, name: str, table: str | None, location: str | None) -> DataFrame:
    df = read_table(spark, data_dir, name)
    table = table or f"default.{name}"
    return replace_catalog_table(df, table, _table_location(spark, table, location)).select(*df.columns)


def load_user_info_job(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    return _load_as_is(spark, data_dir, "user_info", table, location)


def load_product_info_job(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    return _load_as_is(spark, data_dir, "product_info", table, location)


def load_city_info_job(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    return _load_as_is(spark, data_dir, "city_info", table, location)


# Normalised action rows, for tests: strict dates and times, sentinels to null,
# blank lists to null and other lists to their non-empty tokens.
NORMALISED_ACTIONS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
  user_id, session_id, page_id,
  CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
  search_keyword,
  CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
  CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
  CASE WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false)
       THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '') END AS order_category_ids,
  CASE WHEN coalesce(regexp_matches(order_product_ids, '[^\x00-\x20]'), false)
       THEN list_filter(string_split(order_product_ids, ','), lambda x: x <> '') END AS order_product_ids,
  CASE WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false)
       THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END AS pay_category_ids,
  CASE WHEN coalesce(regexp_matches(pay_product_ids, '[^\x00-\x20]'), false)
       THEN list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') END AS pay_product_ids,
  city_id
FROM user_visit_action
"""

USER_INFO_SQL = "SELECT * FROM user_info"
PRODUCT_INFO_SQL = "SELECT * FROM product_info"
CITY_INFO_SQL = "SELECT * FROM city_info"
