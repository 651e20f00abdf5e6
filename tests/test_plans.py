"""Plan shape: pushdown, pruning, map-side limits, broadcast of bounded sides, no Python in hot paths."""

import contextlib
import io
import re

from clickpulse.operators import actions as ops
from clickpulse.operators import ads as ad_ops
from clickpulse.plans import ads_reports, categories, dwell


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_bounds_and_columns_reach_the_scan(spark, sf001):
    actions = categories.load_actions(spark, sf001, "2025-06-10", "2025-06-20")
    plan = plan_of(categories.top_categories(actions))
    assert "GreaterThanOrEqual(date,2025-06-10)" in plan and "LessThanOrEqual(date,2025-06-20)" in plan
    read_schema = plan.split("ReadSchema:")[1].splitlines()[0]
    assert "search_keyword" not in read_schema and "user_id" not in read_schema
    assert "TakeOrderedAndProject" in plan


def test_session_ranking_broadcasts_top_ids_and_limits_map_side(spark, sf001):
    plan = plan_of(categories.top_category_sessions(categories.load_actions(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_ranking_limits_map_side(spark, sf001):
    plan = plan_of(ops.daily_top_categories(categories.load_actions(spark, sf001)))
    assert "WindowGroupLimit" in plan


def test_dwell_windows_split_sessions_by_chunk(spark, sf001):
    plan = plan_of(dwell.page_dwell_samples_report(spark, sf001))
    assert "hashpartitioning(session_id" in plan and "_chunk" in plan
    assert "ReadSchema: struct<session_id:string,page_id:bigint,action_time:string>" in plan


def test_trend_counts_before_fanning_out(spark, sf001):
    plan = plan_of(ad_ops.click_trend(ads_reports.decoded_ads_log(spark, sf001)))
    generate = plan.index("Generate")
    assert plan.index("HashAggregate") < generate or "partial_count" in plan[generate:]


def test_no_python_in_batch_reports(spark, sf001):
    reports = [
        categories.top_categories(categories.load_actions(spark, sf001)),
        categories.top_category_sessions(categories.load_actions(spark, sf001)),
        ops.page_avg_dwell(dwell.page_dwell_samples_report(spark, sf001)),
        ads_reports.area_top_ads_report(spark, sf001),
        ads_reports.ad_click_trend_arrival_report(spark, sf001),
        ads_reports.enforced_blacklist(spark, sf001).marked,
    ]
    for df in reports:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_approximate_detection_never_gathers_a_day_in_one_task(spark, scratch_dir):
    # Made-up clicks: a day with more users than its summary can hold, and a small one.
    def clicks(ms, users):
        return [f"{ms} Area City {user} 7" for user, n in users.items() for _ in range(n)]

    large = clicks(1_750_000_000_000, {"often": 10, "nearly": 9} | {f"u{i}": 1 for i in range(800)})
    small = clicks(1_750_100_000_000, {"small_often": 10, "small_nearly": 9, "u1": 1})
    rows = [(i, 0, value) for i, value in enumerate(large + small)]
    log = spark.createDataFrame(rows, "log_offset bigint, log_shard int, value string")
    log.selectExpr("*", "timestamp_millis(log_offset) AS arrival_ts").write.parquet(f"{scratch_dir}/ads_log.parquet")

    detected = ads_reports.ad_blacklist_detect_approx_report(spark, scratch_dir, eps=0.02)
    by_day_alone = r"hashpartitioning\(coalesce\(date#\d+, [^)]*\), isnull\(date#\d+\), \d+\)"
    assert not re.search(by_day_alone, plan_of(detected))
    assert sorted(r.userid for r in detected.collect()) == ["often", "small_often"]
