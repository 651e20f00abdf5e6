import datetime

from pyspark.sql import functions as F

from clickpulse.functions.time import parse_strict_utc_time
from clickpulse.plans import ads_reports, categories, dwell
from clickpulse.sources.ads import decode_ads_log
from clickpulse.streaming.state import latest_rows


def test_decode_keeps_far_times_and_survives_the_smallest_number(spark):
    values = ["95617584000000 a b 1 2", "-9223372036854775808 a b 1 2", "9223372036854775 a b 1 2"]
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "log_offset long, arrival_ts timestamp, value string")
    micros = decode_ads_log(raw).orderBy("log_offset").select(F.unix_micros("event_ts"), F.year("date")).collect()
    assert [m[0] for m in micros] == [95617584000000_000, None, 9223372036854775_000]
    assert micros[0][1] == 5000


def test_strict_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2025-03-09 02:30:00",)], "t string").select(F.unix_seconds(parse_strict_utc_time(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == datetime.datetime(2025, 3, 9, 2, 30, tzinfo=datetime.UTC).timestamp()


def test_latest_rows_keep_null_keys(spark):
    rows = spark.createDataFrame([(None, "n", 1, 0), (None, "n", 2, 1), ("d", "n", 5, 0)], "date string, area string, c int, micro_batch long")
    assert {r.c for r in latest_rows(rows, ["date", "area"]).collect()} == {2, 5}


def test_average_dwell_prints_every_page(spark, sf001, capsys):
    result = dwell.page_avg_dwell_job(spark, sf001)
    assert len(capsys.readouterr().out.splitlines()) == result.count() + 1


def test_runs_share_one_result_table(spark, sf001):
    for task in ("first", "second"):
        assert categories.top_categories_job(spark, sf001, task_id=task).count() == 10
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    stored = spark.read.parquet(f"{root}/clickpulse/tables/category_top10")
    assert {"first", "second"} <= {r.taskId for r in stored.select("taskId").distinct().collect()}


def test_merging_the_blacklist_again_changes_nothing(spark, sf001, scratch_dir):
    first = ads_reports.blacklist_merge_job(spark, sf001, target_path=f"{scratch_dir}/banned").collect()
    again = ads_reports.blacklist_merge_job(spark, sf001, target_path=f"{scratch_dir}/banned").collect()
    assert sorted(first) == sorted(again)


def test_session_counts_reach_the_database_table(spark, sf001):
    url, props = "jdbc:derby:memory:clickpulse_sessions;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    target = {"url": url, "table": "SESSION_COUNTS", "properties": props}
    stored = categories.top_category_sessions_job(spark, sf001, jdbc=target)
    back = spark.read.jdbc(url, "SESSION_COUNTS", properties=props)
    assert back.columns == ["taskId", "categoryId", "sessionId", "clickCount"]
    assert back.count() == stored.count()
