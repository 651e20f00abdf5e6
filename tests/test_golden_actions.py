"""Hand-derived cases for the action-log rules."""

import datetime as dt

import pytest
from pyspark.sql import Row

from clickpulse import schemas
from clickpulse.operators import actions as ops
from clickpulse.plans.categories import top_category_sessions
from clickpulse.plans.loads import normalise_actions
from tests.compare import normalise


def _action(aid, session, page, time, click=-1, orders=None, pays=None, date=None):
    return Row(
        date=date or time[:10], user_id=1, session_id=session, page_id=page, action_time=time,
        search_keyword=None, click_category_id=click, click_product_id=-1, order_category_ids=orders,
        order_product_ids=None, pay_category_ids=pays, pay_product_ids=None, city_id=1,
    )


@pytest.fixture()
def golden(spark):
    # Made-up actions covering click/order/pay precedence, blank lists, repeats and session ends.
    rows = [
        _action(1, "s1", 1, "2019-03-01 10:00:00", click=7),
        _action(2, "s1", 2, "2019-03-01 10:00:10", click=7),
        _action(3, "s1", 1, "2019-03-01 10:00:25", orders="7,8"),
        _action(4, "s1", 3, "2019-03-01 10:00:26", pays="7"),
        _action(5, "s2", 1, "2019-03-01 11:00:00", click=8, orders="9"),
        _action(6, "s2", 2, "2019-03-01 11:00:03", click=7),
        _action(7, "s2", 1, "2019-03-01 11:00:03", orders=" ", pays="8,8,"),
        _action(8, "s2", 4, "2019-03-02 00:00:00", orders="9", pays="9"),
        _action(9, "s3", 5, "2019-03-02 09:00:00"),
    ]
    return spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)


def test_category_counts(golden):
    got = normalise(ops.category_metrics(golden).collect())
    assert got == normalise([("7", 3, 1, 1), ("8", 1, 1, 2), ("9", 0, 1, 0)])


def test_top_sessions(golden):
    got = normalise(top_category_sessions(golden, 10, 10).collect())
    assert got == normalise([("7", "s1", 2), ("7", "s2", 1), ("8", "s2", 1)])


def test_dwell(golden):
    # Equal times order by page id: in s2 the page-1 action at 11:00:03 comes
    # before the page-2 one, so page 2 gets the gap to the next day.
    got = normalise(ops.page_avg_dwell(ops.page_dwell_samples(golden)).collect())
    assert got == normalise([(1, (10_000 + 1_000 + 3_000 + 0) // 4), (2, (15_000 + 46_797_000) // 2)])


def test_dwell_with_end_bound(golden):
    bounded = ops.actions_in_date_range(golden, None, "2019-03-01")
    got = normalise(ops.page_avg_dwell(ops.page_dwell_samples(bounded)).collect())
    assert got == normalise([(1, 14_000 // 4), (2, 15_000)])
    cats = {r.category_id for r in ops.category_metrics(bounded).collect()}
    assert "9" not in cats


@pytest.mark.parametrize("chunk_seconds", [1, 7, 60, 3600, 86400 * 30])
def test_dwell_chunking_does_not_change_samples(golden, chunk_seconds):
    base = normalise(ops.page_dwell_samples(golden, chunk_seconds=86400 * 3650).collect())
    assert normalise(ops.page_dwell_samples(golden, chunk_seconds=chunk_seconds).collect()) == base


@pytest.mark.parametrize("chunk_seconds", [1, 3600])
def test_dwell_chunking_on_real_rows(spark, sf001, chunk_seconds):
    from clickpulse.plans.categories import load_actions

    actions = load_actions(spark, sf001)
    base = normalise(ops.page_dwell_samples(actions).collect())
    assert normalise(ops.page_dwell_samples(actions, chunk_seconds=chunk_seconds).collect()) == base


def test_blank_and_token_rules(spark):
    # Made-up lists: tab-only is blank, ' , ' is not, tokens are kept untrimmed.
    rows = [
        _action(1, "a", 1, "2019-03-01 10:00:00", orders="\t"),
        _action(2, "a", 1, "2019-03-01 10:00:01", orders=" , "),
        _action(3, "a", 1, "2019-03-01 10:00:02", pays=" 7,7,,8,"),
        _action(4, "a", 1, "2019-03-01 10:00:03", click=None, orders=""),
    ]
    df = spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)
    kinds = [r.action_kind for r in ops.classify_actions(df).orderBy("action_time").collect()]
    assert kinds == ["none", "order", "pay", "none"]
    tokens = normalise(ops.action_category_tokens(df).select("action_kind", "category_id").collect())
    assert tokens == normalise([("order", " "), ("order", " "), ("pay", " 7"), ("pay", "7"), ("pay", "8")])


def test_normalised_load_rows(spark):
    rows = [
        _action(1, "a", 1, "2025-06-03T10:00:00Z", click=-1, orders=" 1,,2,", date="2025-06-03"),
        _action(2, "a", 1, "2025-06-03 10:00:00", click=5, pays=" \t", date="2025-13-40"),
    ]
    out = normalise_actions(spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)).orderBy("click_category_id").collect()
    first, second = out
    assert first.date == dt.date(2025, 6, 3) and first.action_time is None
    assert first.click_category_id is None and first.order_category_ids == [" 1", "2"]
    assert second.date is None and second.action_time == dt.datetime(2025, 6, 3, 10, 0, 0)
    assert second.pay_category_ids is None and second.click_category_id == 5
