"""Streaming jobs fed in pieces, stopped, restarted and re-fed a batch, equal their batch results."""

import collections
import datetime as dt
import os
import threading
import time

import pyarrow.parquet as pq
import pytest

from clickpulse import schemas
from clickpulse.plans import action_sql, ads_sql
from clickpulse.session import session_time_zone
from clickpulse.sources.ads import decode_ads_log
from clickpulse.sources.streams import replay_parquet
from clickpulse.streaming import jobs
from tests.compare import assert_same_rows, duckdb_rows, normalise
from tests.replay import split_by, write_files

ONCE = {"availableNow": True}


def _forget_last_commits(root):
    """Drop each query's last commit so the restart re-delivers that micro-batch."""
    base = os.path.join(root, "checkpoints")
    for name in os.listdir(base):
        commits = os.path.join(base, name, "commits")
        numbered = [n for n in os.listdir(commits) if n.isdigit()]
        if not numbered:
            continue
        last = max(numbered, key=int)
        for f in (last, f".{last}.crc"):
            if os.path.exists(os.path.join(commits, f)):
                os.remove(os.path.join(commits, f))


def run_in_pieces(spark, scratch, source, schema, order_col, start, parts=4):
    """Feed ``source`` as ``parts`` files, two runs, restarting in between."""
    pieces = split_by(pq.read_table(source), order_col, parts)
    log, root = os.path.join(scratch, "log"), os.path.join(scratch, "job")
    half = len(pieces) // 2

    def run():
        stream = replay_parquet(spark, log, schema, max_files_per_trigger=1)
        queries = start(stream, root)
        jobs.wait_for(*(queries if isinstance(queries, list) else [queries]))

    write_files(log, pieces[:half])
    run()
    write_files(log, pieces[half:], start_index=half)
    _forget_last_commits(root)
    run()
    return root


def _clicks(stream):
    return decode_ads_log(stream, "UTC", session_time_zone(stream.sparkSession))


@pytest.fixture()
def ads_path(sf001):
    return os.path.join(sf001, "ads_log.parquet")


def test_ingest_exactly_once(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts",
                         lambda s, r: jobs.start_ingest(s, r, trigger=ONCE))
    clicks, rejects = jobs.read_ingested(spark, root)
    assert_same_rows(clicks, duckdb_rows(sf001, ads_sql.DECODED_CLICKS_SQL))
    assert_same_rows(rejects, duckdb_rows(sf001, ads_sql.ADS_LOG_REJECTS_SQL))


def test_daily_user_counts_and_detection(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts",
                         lambda s, r: jobs.start_daily_user_counts(_clicks(s), r, trigger=ONCE, snapshot_every=2))
    assert_same_rows(jobs.read_daily_user_counts(spark, root), duckdb_rows(sf001, ads_sql.AD_USER_DAILY_COUNTS_SQL))
    assert_same_rows(jobs.read_detected_blacklist(spark, root), duckdb_rows(sf001, ads_sql.BLACKLIST_DETECT_SQL))


def test_geo_daily_counts(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts",
                         lambda s, r: jobs.start_geo_daily_counts(_clicks(s), r, trigger=ONCE, snapshot_every=2))
    assert_same_rows(jobs.read_geo_daily_counts(spark, root), duckdb_rows(sf001, ads_sql.GEO_DAILY_COUNTS_SQL))


def test_area_top_ads_reranks_whole_groups(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts",
                         lambda s, r: jobs.start_area_top_ads(_clicks(s), r, trigger=ONCE, snapshot_every=2), parts=6)
    assert_same_rows(jobs.read_area_top_ads(spark, root), duckdb_rows(sf001, ads_sql.AREA_TOP_ADS_SQL))


def test_click_trend(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts",
                         lambda s, r: jobs.start_click_trend(_clicks(s), r, trigger=ONCE, snapshot_every=2))
    assert_same_rows(jobs.read_click_trend(spark, root), duckdb_rows(sf001, ads_sql.AD_CLICK_TREND_SQL))


def test_line_counts(spark, sf001, scratch_dir):
    source = os.path.join(sf001, "socket_lines.parquet")
    root = run_in_pieces(spark, scratch_dir, source, schemas.SOCKET_LINES, "arrival_ts",
                         lambda s, r: jobs.start_line_counts(s, r, console=False, trigger=ONCE, snapshot_every=2))
    assert_same_rows(jobs.read_line_counts(spark, root), duckdb_rows(sf001, ads_sql.LINE_COUNTS_SQL))


def test_top_categories_stream(spark, sf001, scratch_dir):
    source = os.path.join(sf001, "user_visit_action.parquet")
    root = run_in_pieces(spark, scratch_dir, source, schemas.USER_VISIT_ACTION, "action_time",
                         lambda s, r: jobs.start_category_counts(s, r, trigger=ONCE, snapshot_every=2))
    assert_same_rows(jobs.read_top_categories(spark, root), duckdb_rows(sf001, action_sql.TOP_CATEGORIES_SQL))


def simulate_top_ads_updates(rows, k=3):
    """Top k of each touched (day, area) after every 5-second batch, batch by batch."""
    totals = collections.defaultdict(lambda: collections.Counter())
    by_batch = collections.defaultdict(list)
    for b, d, a, ad in rows:
        by_batch[b].append((d, a, ad))
    out = []
    for b in sorted(by_batch):
        touched = set()
        for d, a, ad in by_batch[b]:
            totals[(d, a)][ad] += 1
            touched.add((d, a))
        for d, a in touched:
            best = sorted(totals[(d, a)].items(), key=lambda e: (-e[1], e[0]))[:k]
            doc = "{" + ",".join(f'"{ad}":{c}' for ad, c in best) + "}"
            out.append((dt.datetime(1970, 1, 1) + dt.timedelta(seconds=5 * b), d, a, doc))
    return out


def test_area_top_ads_updates_equals_simulation(spark, sf001, ads_path, scratch_dir):
    root = run_in_pieces(spark, scratch_dir, ads_path, schemas.ADS_LOG, "arrival_ts", parts=6, start=
                         lambda s, r: jobs.start_area_top_ads_updates(_clicks(s), r, trigger=ONCE, snapshot_every=2))
    rows = duckdb_rows(
        sf001, f"SELECT epoch_us(arrival_ts) // 5000000, date, area, adid FROM ({ads_sql.DECODED_CLICKS_SQL})"
    )
    assert normalise(jobs.read_area_top_ads_updates(spark, root).collect()) == normalise(simulate_top_ads_updates(rows))


def test_graceful_stop_finishes_the_running_batch(spark, sf001, scratch_dir):
    source = os.path.join(sf001, "socket_lines.parquet")
    log, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "job")
    write_files(log, split_by(pq.read_table(source), "arrival_ts", 3))
    stream = replay_parquet(spark, log, schemas.SOCKET_LINES, max_files_per_trigger=1)
    query = jobs.start_line_counts(stream, root, console=False, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    jobs.stop_after_current_batch(query)
    assert not query.isActive
    assert_same_rows(jobs.read_line_counts(spark, root), duckdb_rows(sf001, ads_sql.LINE_COUNTS_SQL))


def test_stop_during_a_batch_lets_it_finish(spark, sf001, scratch_dir):
    source = os.path.join(sf001, "socket_lines.parquet")
    log, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "job")
    write_files(log, split_by(pq.read_table(source), "arrival_ts", 6))
    begun, finished, running = [], [], threading.Event()

    def slow_sink(batch, batch_id):
        begun.append(batch_id)
        running.set()
        time.sleep(2)
        finished.append((batch_id, batch.count()))

    def start(trigger):
        stream = replay_parquet(spark, log, schemas.SOCKET_LINES, max_files_per_trigger=1)
        return jobs.start_sink(stream, slow_sink, "slow", root, trigger)

    query = start({"processingTime": "0 seconds"})
    assert running.wait(60)
    jobs.stop_after_current_batch(query)
    assert not query.isActive and begun == [n for n, _ in finished] == [0]
    jobs.wait_for(query)
    jobs.wait_for(start(ONCE))
    assert begun == [n for n, _ in finished] == list(range(6))
    assert sum(rows for _, rows in finished) == pq.read_table(source).num_rows


def test_line_counts_from_dropped_text_files(spark, scratch_dir):
    from clickpulse.sources.streams import text_lines

    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    # Made-up feed lines: repeats, case and spacing variants, an empty line.
    feeds = [["a b", "a b", "a", ""], ["a", "A", "a  b"]]
    for i, lines in enumerate(feeds):
        path = os.path.join(folder, f"part-{i}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    root = os.path.join(scratch_dir, "job")
    stream = text_lines(spark, folder, max_files_per_trigger=1)
    jobs.wait_for(jobs.start_line_counts(stream, root, console=False, trigger=ONCE))
    totals = collections.Counter()
    for r in jobs.read_line_counts(spark, root).collect():
        totals[r.line] += r.line_count
    assert totals == collections.Counter(line for lines in feeds for line in lines)
