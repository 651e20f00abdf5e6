"""The behaviour reports against the statements of their expected results, and by hand."""

import datetime as dt
import os

import pytest

from clickpulse import schemas
from clickpulse.operators import behaviour as ops
from clickpulse.plans import behaviour, behaviour_sql, categories, dwell
from clickpulse.sources.streams import kafka_options, topic_records
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "top_category_sessions_daily": (categories.top_category_sessions_daily_report, behaviour_sql.TOP_CATEGORY_SESSIONS_DAILY_SQL),
    "page_avg_dwell_capped": (dwell.page_avg_dwell_capped_report, behaviour_sql.PAGE_AVG_DWELL_CAPPED_SQL),
    "daily_traffic_summary": (behaviour.daily_traffic_summary_job, behaviour_sql.DAILY_TRAFFIC_SQL),
    "page_hop_conversion": (behaviour.page_hop_conversion_report, behaviour_sql.PAGE_HOPS_SQL),
    "area_top_products": (behaviour.area_top_products_report, behaviour_sql.AREA_TOP_PRODUCTS_SQL),
    "category_purchase_funnel": (behaviour.category_purchase_funnel_report, behaviour_sql.CATEGORY_FUNNEL_SQL),
    "search_keyword_outcomes": (behaviour.search_keyword_outcomes_report, behaviour_sql.SEARCH_OUTCOMES_SQL),
    "category_audience": (behaviour.category_audience_report, behaviour_sql.CATEGORY_AUDIENCE_SQL),
    "user_retention": (behaviour.user_retention_report, behaviour_sql.USER_RETENTION_SQL),
    "products_ordered_together": (behaviour.products_ordered_together_report, behaviour_sql.PRODUCTS_ORDERED_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, data_root, folder, name):
    report, sql = CASES[name]
    data = os.path.join(data_root, folder)
    assert_same_rows(report(spark, data), duckdb_rows(data, sql))


@pytest.mark.parametrize("name", [n for n in CASES if n != "user_retention"])
def test_date_bounds(spark, sf001, name):
    report, sql = CASES[name]
    where = {"user_visit_action": "date BETWEEN '2025-06-10' AND '2025-06-20'"}
    assert_same_rows(report(spark, sf001, start="2025-06-10", end="2025-06-20"), duckdb_rows(sf001, sql, where))


def test_funnel_steps_must_follow_each_other(spark):
    # Made-up actions: session a pays before it orders, b orders before it clicks, c does all at once.
    def act(session, second, click=None, orders=None, pays=None):
        return ("2025-06-03", 1, session, 1, f"2025-06-03 10:00:{second:02d}", None, click, None, orders, None, pays, None, 1)

    rows = [act("a", 1, click=7), act("a", 2, pays="7"), act("a", 3, orders="7"),
            act("b", 1, orders="7"), act("b", 2, click=7), act("b", 3, pays="7"),
            act("c", 1, click=7), act("c", 1, orders="7,7"), act("c", 1, pays="7")]
    got = ops.category_funnel(spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)).collect()
    assert [tuple(r) for r in got] == [("7", 3, 2, 1)]


def test_topic_records_keep_one_key_per_record(spark):
    # Made-up broker records: offsets repeat between partitions.
    at = dt.datetime(2025, 6, 3)
    raw = spark.createDataFrame(
        [(0, 0, at, b"a"), (1, 0, at, b""), (1, 1, at, None), (70_000, 0, at, "é".encode())],
        "partition int, offset long, timestamp timestamp, value binary")
    got = topic_records(raw).orderBy("log_offset").collect()
    assert [(r.log_shard, r.value) for r in got] == [(0, "a"), (1, ""), (1, None), (70_000, "é")]
    assert len({r.log_offset for r in got}) == 4


def test_topic_options():
    assert kafka_options("broker:9092", "ads_log", max_offsets_per_trigger=5) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "ads_log", "startingOffsets": "latest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5"}
