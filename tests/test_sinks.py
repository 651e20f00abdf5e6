"""Result tables: stamped appends, catalog reloads, JDBC and keyed-store layouts."""

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import categories, dwell, loads
from clickpulse.sinks.keyed_store import write_counter_fields, write_documents
from clickpulse.sinks.tables import append_jdbc, append_stamped, replace_catalog_table
from tests.compare import normalise


def test_appends_keep_runs_apart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "category_top10")
    df = spark.createDataFrame([("7", 3, 1, 1)], "category_id string, click_count long, order_count long, pay_count long")
    first = append_stamped(df, "run-a", path=path)
    second = append_stamped(df.withColumn("click_count", F.lit(4).cast("long")), "run-b", path=path)
    assert [r.click_count for r in first.collect()] == [3]
    assert [r.click_count for r in second.collect()] == [4]
    assert sorted(r.taskId for r in spark.read.parquet(path).collect()) == ["run-a", "run-b"]


def test_catalog_table_is_recreated(spark, scratch_dir):
    df = spark.range(3)
    replace_catalog_table(df, "default.reload_check", os.path.join(scratch_dir, "t1"))
    again = replace_catalog_table(spark.range(5), "default.reload_check", os.path.join(scratch_dir, "t2"))
    assert again.count() == 5


def test_action_table_is_partitioned_by_day(spark, sf001, scratch_dir):
    loads.load_user_visit_action_job(spark, sf001, "default.uva_check", os.path.join(scratch_dir, "uva"))
    parts = [c.name for c in spark.catalog.listColumns("default.uva_check") if c.isPartition]
    assert parts == ["date"]
    assert spark.table("default.uva_check").filter("date = date'2025-06-05'").count() > 0


def test_jdbc_append_to_embedded_database(spark):
    url = "jdbc:derby:memory:clickpulse_sinks;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame([("t1", "7", "s1", 2), ("t1", "8", "s2", 1)], "taskId string, categoryId string, sessionId string, clickCount long")
    append_jdbc(df, url, "CATEGORY_TOP10_SESSION_COUNT", props, num_partitions=2, batch_size=10)
    append_jdbc(df, url, "CATEGORY_TOP10_SESSION_COUNT", props)
    back = spark.read.jdbc(url, "CATEGORY_TOP10_SESSION_COUNT", properties=props)
    assert back.count() == 4


class FakeStore:
    """Stands in for a keyed-store client; appends each write to a file in a test folder."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, key, field, value):
        import json

        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps([key, field, value]) + "\n")

    def close(self):
        pass


def test_keyed_store_layouts(spark, scratch_dir):
    import json

    counters = spark.createDataFrame([("date:area:city:ads", "2025-07-28_a_b_1", 5)], "store_key string, field string, value long")
    docs = spark.createDataFrame([("top3_ads_per_day:2025-07-28", "north", '{"1":5}')], "store_key string, field string, value string")
    write_counter_fields(counters, lambda: FakeStore(scratch_dir))
    write_documents(docs, lambda: FakeStore(scratch_dir))
    write_documents(docs, lambda: FakeStore(scratch_dir))
    merged = {}
    for name in os.listdir(scratch_dir):
        with open(os.path.join(scratch_dir, name), encoding="utf-8") as f:
            for line in f:
                key, field, value = json.loads(line)
                merged.setdefault(key, {})[field] = value
    assert merged == {"date:area:city:ads": {"2025-07-28_a_b_1": 5}, "top3_ads_per_day:2025-07-28": {"north": '{"1":5}'}}


def test_result_tables_also_go_to_a_database(spark, sf001, scratch_dir):
    from clickpulse.plans import categories

    url = "jdbc:derby:memory:clickpulse_results;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    stored = categories.top_categories_job(
        spark, sf001, result_path=os.path.join(scratch_dir, "top"), task_id="t-1",
        jdbc={"url": url, "table": "CATEGORY_TOP10", "properties": props},
    )
    assert stored.count() == 10
    back = spark.read.jdbc(url, "CATEGORY_TOP10", properties=props)
    assert back.count() == 10 and {r.taskId for r in back.collect()} == {"t-1"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rankings_and_dwell_are_equal_from_the_loaded_table(spark, data_root, scratch_dir, folder):
    data, table = os.path.join(data_root, folder), "default.uva_source"
    loads.load_user_visit_action_job(spark, data, table, os.path.join(scratch_dir, "uva"))
    for job in (categories.top_categories_job, categories.top_category_sessions_job, dwell.page_avg_dwell_job):
        for bounds in ({}, {"start": "2025-06-10", "end": "2025-06-20"}):
            assert normalise(job(spark, None, source_table=table, **bounds).collect()) == normalise(job(spark, data, **bounds).collect())
    plan = categories.load_actions(spark, None, "2025-06-10", None, table)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
