"""The enforced blacklist against a batch-by-batch simulation, in batch and stream form."""

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators.blacklist import enforce_blacklist, initial_bans
from clickpulse.plans.ads_reports import enforced_blacklist
from clickpulse.sources.ads import decode_ads_log, with_arrival_batch
from clickpulse.sources.streams import replay_parquet
from clickpulse.streaming import jobs
from tests.compare import duckdb_rows
from tests.replay import ads_records, write_files

DAY1 = 1551434400000  # 2019-03-01 10:00 UTC
DAY2 = DAY1 + 86_400_000


def simulate(clicks, initial, threshold=10):
    """Process batches one by one: the definition of the enforced blacklist.

    ``clicks`` are (batch, date, adid, userid); returns admitted counts, bans
    (user -> batch) and dropped counts.
    """
    banned = set(initial)
    ban_batch = {}
    counts = collections.Counter()
    dropped = collections.Counter()
    by_batch = collections.defaultdict(list)
    for b, d, ad, u in clicks:
        by_batch[b].append((d, ad, u))
    for b in sorted(by_batch):
        for d, ad, u in by_batch[b]:
            if u in banned:
                dropped[u] += 1
            else:
                counts[(d, ad, u)] += 1
        for (d, ad, u), n in counts.items():
            if n >= threshold and u not in banned:
                banned.add(u)
                ban_batch[u] = b
    return counts, ban_batch, dropped


def _golden_batches():
    # Made-up clicks: batch -> (day, ad, user) x count; batch 2 holds a late click for day 1.
    spec = {
        0: [(DAY1, "1", "u1", 9), (DAY1, "1", "u2", 5), (DAY1, "2", "u2", 5), (DAY1, "1", "u3", 9)],
        1: [(DAY1, "1", "u1", 3), (DAY2, "1", "u3", 1)],
        2: [(DAY2, "2", "u1", 4), (DAY1, "1", "u2", 5)],
    }
    offset, files = 0, []
    for batch, groups in spec.items():
        rows = []
        for day, ad, user, n in groups:
            for _ in range(n):
                rows.append((offset, batch * 5000 + 1000, f"{day} north a {user} {ad}"))
                offset += 1
        files.append(ads_records(rows))
    return files


EXPECTED = {
    (dt.date(2019, 3, 1), "1", "u1"): 12,
    (dt.date(2019, 3, 1), "1", "u2"): 10,
    (dt.date(2019, 3, 1), "2", "u2"): 5,
    (dt.date(2019, 3, 1), "1", "u3"): 9,
    (dt.date(2019, 3, 2), "1", "u3"): 1,
}


def _counts(df):
    return {(r.date, r.adid, r.userid): r.click_count for r in df.collect()}


def test_golden_batch_form(spark, scratch_dir):
    write_files(os.path.join(scratch_dir, "log"), _golden_batches())
    raw = spark.read.schema(schemas.ADS_LOG).parquet(os.path.join(scratch_dir, "log"))
    clicks = with_arrival_batch(decode_ads_log(raw))
    result = enforce_blacklist(clicks, initial_bans(spark.createDataFrame([], schemas.BLACKLIST)))
    counted = result.admitted.groupBy("date", "adid", "userid").agg(F.sum("clicks").alias("click_count"))
    assert _counts(counted) == EXPECTED
    assert {r.userid: r.ban_batch for r in result.new_bans.collect()} == {"u1": 1, "u2": 2}


def test_golden_stream_three_micro_batches(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    write_files(log, _golden_batches())
    root = os.path.join(scratch_dir, "job")
    stream = decode_ads_log(replay_parquet(spark, log, schemas.ADS_LOG, max_files_per_trigger=1))
    empty = spark.createDataFrame([], schemas.BLACKLIST)
    query = jobs.start_enforced_blacklist(stream, root, lambda: empty, trigger={"availableNow": True})
    jobs.wait_for(query)
    assert _counts(jobs.read_enforced_counts(spark, root)) == EXPECTED
    bans = {r.userid for r in jobs.read_enforced_bans(spark, root).collect()}
    assert bans == {"u1", "u2"}
    assert {r.userid: r.dropped_count for r in jobs.read_enforced_dropped(spark, root).collect()} == {"u1": 4}


def _simulated(data_dir):
    rows = duckdb_rows(
        data_dir,
        "SELECT epoch_us(arrival_ts) // 5000000, CAST(epoch_ms(CAST(string_split(value, ' ')[1] AS BIGINT)) AS DATE),"
        " string_split(value, ' ')[5], string_split(value, ' ')[4] FROM ads_log WHERE value IS NOT NULL"
        " AND len(string_split(value, ' ')) >= 5 AND regexp_full_match(string_split(value, ' ')[1], '-?[0-9]+')",
    )
    initial = [r[0] for r in duckdb_rows(data_dir, "SELECT userid FROM blacklist")]
    return simulate(rows, initial)


def test_closed_form_equals_simulation(spark, sf001):
    counts, bans, dropped = _simulated(sf001)
    result = enforced_blacklist(spark, sf001)
    admitted = result.admitted.groupBy("date", "adid", "userid").agg(F.sum("clicks").alias("n"))
    got = {(r.date, r.adid, r.userid): r.n for r in admitted.collect()}
    assert got == dict(counts)
    assert {r.userid: r.ban_batch for r in result.new_bans.collect()} == bans
    got_dropped = {r.userid: r.n for r in result.dropped.groupBy("userid").agg(F.sum("clicks").alias("n")).collect()}
    assert got_dropped == dict(dropped)


def test_stream_in_pieces_with_restart_equals_simulation(spark, sf001, scratch_dir):
    import pyarrow.parquet as pq

    from tests.replay import split_by

    counts, bans, dropped = _simulated(sf001)
    table = pq.read_table(os.path.join(sf001, "ads_log.parquet"))
    pieces = split_by(table, "arrival_ts", 6)
    log, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "job")

    def blacklist():
        return spark.read.schema(schemas.BLACKLIST).parquet(os.path.join(sf001, "blacklist.parquet"))

    def run():
        stream = decode_ads_log(replay_parquet(spark, log, schemas.ADS_LOG, max_files_per_trigger=1))
        jobs.wait_for(
            jobs.start_enforced_blacklist(stream, root, blacklist, trigger={"availableNow": True}, snapshot_every=2)
        )

    write_files(log, pieces[:3])
    run()
    write_files(log, pieces[3:], start_index=3)
    # Forget the last commit: the restarted query re-delivers that micro-batch.
    commits = os.path.join(root, "checkpoints", "enforced_blacklist", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert _counts(jobs.read_enforced_counts(spark, root)) == dict(counts)
    got_bans = {r.userid: r.ban_batch_start for r in jobs.read_enforced_bans(spark, root).collect()}
    assert got_bans == {u: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=5 * b) for u, b in bans.items()}
    assert {r.userid: r.dropped_count for r in jobs.read_enforced_dropped(spark, root).collect()} == dict(dropped)
