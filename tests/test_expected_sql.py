"""Every batch report and streaming job against the DuckDB statement of its expected result."""

import os

import pytest

from clickpulse.plans import action_sql, ads_reports, ads_sql, categories, dwell, loads, streams
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("top_categories", categories.top_categories_job, action_sql.TOP_CATEGORIES_SQL),
    ("top_category_sessions", categories.top_category_sessions_job, action_sql.TOP_CATEGORY_SESSIONS_SQL),
    ("page_avg_dwell", dwell.page_avg_dwell_job, action_sql.PAGE_AVG_DWELL_SQL),
    ("daily_top_categories", categories.daily_top_categories_report, action_sql.DAILY_TOP_CATEGORIES_SQL),
    ("actions_in_date_range", categories.actions_in_date_range_report, action_sql.ACTIONS_IN_DATE_RANGE_SQL),
    ("classify_actions", categories.classify_actions_report, action_sql.CLASSIFY_ACTIONS_SQL),
    ("action_category_tokens", categories.action_category_tokens_report, action_sql.CATEGORY_TOKENS_SQL),
    ("click_actions", categories.click_actions_report, action_sql.CLICK_ACTIONS_SQL),
    ("category_metrics", categories.category_metrics_report, action_sql.CATEGORY_METRICS_SQL),
    ("session_category_clicks", categories.session_category_clicks_report, action_sql.SESSION_CATEGORY_CLICKS_SQL),
    ("clicks_in_top_categories", categories.clicks_in_top_categories_report, action_sql.CLICKS_IN_TOP_CATEGORIES_SQL),
    ("page_dwell_samples", dwell.page_dwell_samples_report, action_sql.PAGE_DWELL_SAMPLES_SQL),
    ("category_top_sessions_all", categories.category_top_sessions_all_report, action_sql.CATEGORY_TOP_SESSIONS_ALL_SQL),
    ("load_user_visit_action", loads.load_user_visit_action_job, loads.NORMALISED_ACTIONS_SQL),
    ("load_user_info", loads.load_user_info_job, loads.USER_INFO_SQL),
    ("load_product_info", loads.load_product_info_job, loads.PRODUCT_INFO_SQL),
    ("load_city_info", loads.load_city_info_job, loads.CITY_INFO_SQL),
    ("top_categories_stream", streams.top_categories_stream_job, action_sql.TOP_CATEGORIES_SQL),
    ("decode_ads_log", ads_reports.decode_ads_log_report, ads_sql.DECODED_CLICKS_SQL),
    ("ads_log_rejects", ads_reports.ads_log_rejects_report, ads_sql.ADS_LOG_REJECTS_SQL),
    ("ad_clicks_not_blacklisted", ads_reports.ad_clicks_not_blacklisted_report, ads_sql.CLICKS_NOT_BLACKLISTED_SQL),
    ("users_over_click_threshold", ads_reports.users_over_click_threshold_report, ads_sql.USERS_OVER_CLICK_THRESHOLD_SQL),
    ("blacklist_merge", ads_reports.blacklist_merge_job, ads_sql.BLACKLIST_MERGE_SQL),
    ("area_ad_daily_counts", ads_reports.area_ad_daily_counts_report, ads_sql.AREA_AD_DAILY_COUNTS_SQL),
    ("area_daily_clicks", ads_reports.area_daily_clicks_report, ads_sql.AREA_DAILY_CLICKS_SQL),
    ("area_top_ads_ranked", ads_reports.area_top_ads_ranked_report, ads_sql.AREA_TOP_ADS_RANKED_SQL),
    ("area_top_ads_documents", ads_reports.area_top_ads_documents_report, ads_sql.AREA_TOP_ADS_DOCUMENTS_SQL),
    ("ad_geo_counter_fields", ads_reports.ad_geo_counter_fields_report, ads_sql.AD_GEO_COUNTER_FIELDS_SQL),
    ("ad_user_counter_fields", ads_reports.ad_user_counter_fields_report, ads_sql.AD_USER_COUNTER_FIELDS_SQL),
    ("click_buckets_10s", ads_reports.click_buckets_10s_report, ads_sql.CLICK_BUCKETS_SQL),
    ("ad_click_trend_by_ad", ads_reports.ad_click_trend_by_ad_report, ads_sql.AD_CLICK_TREND_BY_AD_SQL),
    ("ad_click_trend_arrival", ads_reports.ad_click_trend_arrival_report, ads_sql.AD_CLICK_TREND_ARRIVAL_SQL),
    ("line_counts_total", ads_reports.line_counts_total_report, ads_sql.LINE_COUNTS_TOTAL_SQL),
    ("ingest_ads_log", streams.ingest_ads_log_job, ads_sql.DECODED_CLICKS_SQL),
    ("ad_user_daily_counts", streams.ad_user_daily_counts_job, ads_sql.AD_USER_DAILY_COUNTS_SQL),
    ("ad_blacklist_detect", streams.ad_blacklist_detect_job, ads_sql.BLACKLIST_DETECT_SQL),
    ("ad_geo_daily_counts", streams.ad_geo_daily_counts_job, ads_sql.GEO_DAILY_COUNTS_SQL),
    ("area_top_ads", streams.area_top_ads_job, ads_sql.AREA_TOP_ADS_SQL),
    ("ad_click_trend", streams.ad_click_trend_job, ads_sql.AD_CLICK_TREND_SQL),
    ("line_counts", streams.line_counts_job, ads_sql.LINE_COUNTS_SQL),
    ("ad_blacklist_enforced", streams.ad_blacklist_enforced_job, ads_sql.AD_BLACKLIST_ENFORCED_SQL),
    ("ad_blacklist_enforced_bans", streams.ad_blacklist_enforced_bans_job, ads_sql.AD_BLACKLIST_ENFORCED_BANS_SQL),
    ("ad_blacklist_dropped_counts", streams.ad_blacklist_dropped_counts_job, ads_sql.AD_BLACKLIST_DROPPED_COUNTS_SQL),
    ("ad_geo_daily_counts_admitted", streams.ad_geo_daily_counts_admitted_job, ads_sql.AD_GEO_DAILY_COUNTS_ADMITTED_SQL),
    ("area_top_ads_admitted", streams.area_top_ads_admitted_job, ads_sql.AREA_TOP_ADS_ADMITTED_SQL),
    ("area_top_ads_updates", streams.area_top_ads_updates_job, ads_sql.AREA_TOP_ADS_UPDATES_SQL),
]

# The odd tables carry nulls, repeated rows and repeated keys; every action and
# decoding rule is exercised on them as well.
ODD_CASES = {
    "top_categories", "top_category_sessions", "page_avg_dwell", "classify_actions", "action_category_tokens",
    "category_metrics", "page_dwell_samples", "load_user_visit_action", "decode_ads_log", "ads_log_rejects",
    "ad_clicks_not_blacklisted", "area_top_ads", "ad_blacklist_enforced", "ad_click_trend_arrival", "line_counts",
}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


@pytest.mark.parametrize(
    "name,job,sql", [c for c in CASES if c[0] in ODD_CASES], ids=[c[0] for c in CASES if c[0] in ODD_CASES]
)
def test_matches_expected_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duckdb_rows(odd, sql))


BOUNDED = [
    ("top_categories", categories.top_categories_job, action_sql.TOP_CATEGORIES_SQL),
    ("top_category_sessions", categories.top_category_sessions_job, action_sql.TOP_CATEGORY_SESSIONS_SQL),
    ("page_avg_dwell", dwell.page_avg_dwell_job, action_sql.PAGE_AVG_DWELL_SQL),
    ("daily_top_categories", categories.daily_top_categories_report, action_sql.DAILY_TOP_CATEGORIES_SQL),
    ("page_dwell_samples", dwell.page_dwell_samples_report, action_sql.PAGE_DWELL_SAMPLES_SQL),
    ("clicks_in_top_categories", categories.clicks_in_top_categories_report, action_sql.CLICKS_IN_TOP_CATEGORIES_SQL),
]


@pytest.mark.parametrize("start,end", [("2025-06-10", "2025-06-20"), (None, "2025-06-05"), ("2025-07-25", " ")])
@pytest.mark.parametrize("name,job,sql", BOUNDED, ids=[c[0] for c in BOUNDED])
def test_date_bounds_apply_before_everything(spark, sf001, name, job, sql, start, end):
    conditions = []
    if start and start.strip():
        conditions.append(f"date >= '{start}'")
    if end and end.strip():
        conditions.append(f"date <= '{end}'")
    where = {"user_visit_action": " AND ".join(conditions)} if conditions else None
    got = job(spark, sf001, start=start, end=end)
    assert_same_rows(got, duckdb_rows(sf001, sql, where))
