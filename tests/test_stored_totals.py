"""Jobs that keep stores, closed days and the shared blacklist, over pieces of a log with restarts."""

import collections
import glob
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators.blacklist import enforce_blacklist
from clickpulse.plans import ads_reports, ads_sql, streams
from clickpulse.sources.ads import decode_ads_log, with_arrival_batch
from clickpulse.sources.streams import replay_parquet
from clickpulse.streaming import daily_closing, jobs, store_sync
from clickpulse.streaming.blacklist_table import BlacklistTable
from tests.compare import assert_same_rows, duckdb_rows, normalise
from tests.replay import ads_records, split_by, write_files
from tests.test_sinks import FakeStore
from tests.test_streaming import ONCE, run_in_pieces


@pytest.fixture()
def ads_path(sf001):
    return os.path.join(sf001, "ads_log.parquet")


def test_store_follows_the_clicks(spark, sf001, ads_path, scratch_dir):
    sent = os.path.join(scratch_dir, "store")
    os.makedirs(sent)
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts", lambda s, r: store_sync.start_store_sync(
        decode_ads_log(s), r, lambda: FakeStore(sent), trigger=ONCE, snapshot_every=2))
    expected = duckdb_rows(sf001, ads_sql.AD_STORE_SQL)
    assert_same_rows(store_sync.read_store(spark, root), expected)
    # Files of later micro-batches have later times; the last value set is what the store holds.
    held = {}
    for path in sorted(glob.glob(os.path.join(sent, "*.jsonl")), key=os.path.getmtime):
        with open(path, encoding="utf-8") as lines:
            held.update({tuple(entry[:2]): entry[2] for entry in map(json.loads, lines)})
    assert held == {(key, field): value for key, field, value in expected}


def test_days_close_and_late_clicks_correct_them(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts", lambda s, r: daily_closing.start_daily_closing(
        decode_ads_log(s), r, trigger=ONCE, snapshot_every=2), parts=6)
    assert_same_rows(daily_closing.read_daily_totals(spark, root), duckdb_rows(sf001, ads_sql.AD_DAILY_CLOSING_SQL))
    last = duckdb_rows(sf001, "SELECT CAST(max(arrival_ts) AT TIME ZONE 'UTC' AS DATE) FROM ads_log")[0][0]
    closed = {r.date for r in daily_closing.read_closed_days(spark, root).select("date").distinct().collect()}
    running = {r.date for r in daily_closing.read_open_days(spark, root).select("date").distinct().collect()}
    assert closed and running and max(closed) < min(running) and (last - max(closed)).days == 2


def test_closing_does_not_depend_on_order(spark, sf001, ads_path, scratch_dir):
    log, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "job")
    write_files(log, split_by(pq.read_table(ads_path), "arrival_ts", 4)[::-1])
    stream = decode_ads_log(replay_parquet(spark, log, schemas.ADS_LOG, max_files_per_trigger=1))
    jobs.wait_for(daily_closing.start_daily_closing(stream, root, trigger=ONCE))
    assert_same_rows(daily_closing.read_daily_totals(spark, root), duckdb_rows(sf001, ads_sql.AD_DAILY_CLOSING_SQL))


FAR = "99999999999999999999"  # a time that is accepted, but beyond any day


@pytest.fixture()
def undated(scratch_dir):
    """Made-up clicks without a day, spread over four files, with a few dated ones."""
    clicks = [(FAR, ad, "u1" if k < 12 else f"u{k}") for k, ad in enumerate("777777777777" + "5599955991")]
    clicks += [("1753660800000", ad, "u2") for ad in "1233"]
    clicks = clicks[::3] + clicks[1::3] + clicks[2::3]
    rows = [(k, 1753660800000 + 5000 * k, f"{ms} north city {user} {ad}") for k, (ms, ad, user) in enumerate(clicks)]
    folder = os.path.join(scratch_dir, "ads_log.parquet")
    write_files(folder, [ads_records(rows[k:k + 7]) for k in range(0, len(rows), 7)])
    return scratch_dir


def _pieces(spark, folder):
    return decode_ads_log(replay_parquet(spark, f"{folder}/ads_log.parquet", schemas.ADS_LOG, max_files_per_trigger=1))


def test_clicks_without_a_day_count_over_micro_batches(spark, undated):
    root = os.path.join(undated, "rankings")
    jobs.wait_for(jobs.start_area_top_ads(_pieces(spark, undated), root, trigger=ONCE, snapshot_every=2))
    rankings = jobs.read_area_top_ads(spark, root)
    assert normalise(rankings.collect()) == normalise(ads_reports.area_top_ads_report(spark, undated).collect())

    piecewise, whole = os.path.join(undated, "updates"), os.path.join(undated, "updates-at-once")
    jobs.wait_for(jobs.start_area_top_ads_updates(_pieces(spark, undated), piecewise, trigger=ONCE, snapshot_every=2))
    streams.area_top_ads_updates_job(spark, undated, root=whole)
    updates = [normalise(jobs.read_area_top_ads_updates(spark, r).collect()) for r in (piecewise, whole)]
    assert updates[0] == updates[1] and any(row[1] is None for row in updates[0])


def test_users_are_banned_for_clicks_without_a_day(spark, undated):
    root = os.path.join(undated, "bans")
    jobs.wait_for(jobs.start_enforced_blacklist(_pieces(spark, undated), root, trigger=ONCE, snapshot_every=2))
    assert [r.userid for r in jobs.read_enforced_bans(spark, root).collect()] == ["u1"]


def test_a_second_job_refuses_whom_the_first_one_banned(spark, sf001, scratch_dir):
    table = BlacklistTable(os.path.join(scratch_dir, "blacklist"))
    start = 1753660800000
    # Made-up clicks: u1 clicks one ad ten times in the first job, and other ads in the second one later.
    first = [(k, start + k, f"{start} north city u1 7") for k in range(10)]
    second = [(k, start + 60_000 + k, f"{start} north city {user} 8") for k, user in enumerate(("u1", "u2", "u1"))]
    early = [(9, start + 1, f"{start} north city u1 9")]
    for name, rows in (("one", [first]), ("two", [early, second])):
        log = os.path.join(scratch_dir, name)
        write_files(log, [ads_records(r) for r in rows])
        stream = decode_ads_log(replay_parquet(spark, log, schemas.ADS_LOG, max_files_per_trigger=1))
        jobs.wait_for(jobs.start_enforced_blacklist(stream, os.path.join(scratch_dir, f"job-{name}"), trigger=ONCE, table=table, writer=name))
    assert [r.userid for r in table.users(spark).collect()] == ["u1"]
    counts = {(r.userid, r.adid): r.click_count for r in jobs.read_enforced_counts(spark, os.path.join(scratch_dir, "job-two")).collect()}
    assert counts == {("u2", "8"): 1, ("u1", "9"): 1}
    assert {r.userid: r.dropped_count for r in jobs.read_enforced_dropped(spark, os.path.join(scratch_dir, "job-two")).collect()} == {"u1": 2}


def test_merge_and_enforcement_share_a_table(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "blacklist")
    for _ in range(2):  # running again, or after the other job, changes nothing
        counts = streams.ad_blacklist_enforced_job(spark, sf001, blacklist=path)
        assert_same_rows(counts, duckdb_rows(sf001, ads_sql.AD_BLACKLIST_ENFORCED_SQL))
        merged = ads_reports.blacklist_merge_job(spark, sf001, target_path=path)
        assert_same_rows(merged, duckdb_rows(sf001, ads_sql.BLACKLIST_MERGE_SQL))
    entries = collections.Counter(r.userid for r in BlacklistTable(path).rows(spark).filter(F.col("writer") == "merge").collect())
    assert set(entries.values()) <= {1}


def test_shards_that_drift_apart_give_the_same_bans(spark, scratch_dir):
    rng, start = random.Random(4), 1753660800000
    # Made-up clicks of few users on few ads, each in one of two shards.
    rows = [(k, start + 700 * k, f"{start} north city u{rng.randrange(6)} {rng.randrange(3)}", rng.randrange(2)) for k in range(400)]
    # At the end both shards show a later arrival batch, which itself keeps waiting.
    ends = [(1000 + shard, start + 10_000_000, f"{start} north city last 1", shard) for shard in (0, 1)]
    of = [[r for r in [*rows, *ends] if r[3] == shard] for shard in (0, 1)]
    # The first shard is read far ahead of the second one.
    files = [of[0][:150], of[1][:10], of[0][150:], of[1][10:90], of[1][90:]]
    log, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "job")

    def table(part):
        records = ads_records([r[:3] for r in part])
        return records.set_column(1, "log_shard", pa.array([r[3] for r in part], pa.int32()))

    write_files(log, [table(part) for part in files])
    records = replay_parquet(spark, log, schemas.ADS_LOG, max_files_per_trigger=1)
    clicks = decode_ads_log(records.withColumn("shard", F.col("log_shard")))
    jobs.wait_for(jobs.start_enforced_blacklist(clicks, root, trigger=ONCE, snapshot_every=2, shards=[0, 1]))

    ordered = decode_ads_log(spark.createDataFrame(table(rows).to_pandas(), schemas.ADS_LOG))
    expected = enforce_blacklist(with_arrival_batch(ordered), spark.createDataFrame([], "userid string, ban_batch long"))
    bans = {r.userid: int(r.ban_batch_start.timestamp()) // 5 for r in jobs.read_enforced_bans(spark, root).collect()}
    assert bans == {r.userid: r.ban_batch for r in expected.new_bans.collect()} and len(bans) > 3
    counts = expected.admitted.groupBy("date", "adid", "userid").agg(F.sum("clicks").alias("click_count"))
    assert normalise(jobs.read_enforced_counts(spark, root).collect()) == normalise(counts.collect())
