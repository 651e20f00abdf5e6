"""Hand-derived cases for decoding, trends, top ads and line counts."""

import datetime as dt

from clickpulse import schemas
from clickpulse.operators import ads as ops
from clickpulse.sources.ads import ads_log_rejects, decode_ads_log
from tests.compare import normalise

T0 = dt.datetime(2019, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def _records(spark, values):
    rows = [(i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        [(o, 0, t, v) for o, t, v in rows], schemas.ADS_LOG
    )


def test_decoding_rules(spark):
    # Made-up records: valid, extra field, too few fields, bad times, doubled space, null.
    values = [
        "1551456000000 华北 北京 3 5",
        "1551456000000 north a 3 5 extra",
        "1551456000000 north a 3",
        "abc north a 3 5",
        "NaN north a 3 5",
        "1.7e12 north a 3 5",
        "1551456000000  a 3 5",
        "",
        None,
        "-5 n c u a",
    ]
    raw = _records(spark, values)
    decoded = {r.log_offset: r for r in decode_ads_log(raw).collect()}
    assert sorted(decoded) == [0, 1, 6, 9]
    assert decoded[0].date == dt.date(2019, 3, 1) and decoded[0].area == "华北"
    assert (decoded[6].area, decoded[6].city, decoded[6].userid, decoded[6].adid) == ("", "a", "3", "5")
    assert decoded[9].event_ts == dt.datetime(1969, 12, 31, 23, 59, 59, 995000)
    shanghai = {r.log_offset: r.date for r in decode_ads_log(raw, zone="Asia/Shanghai").collect()}
    assert shanghai[0] == dt.date(2019, 3, 2)
    reasons = {r.log_offset: r.reason for r in ads_log_rejects(raw).collect()}
    assert reasons == {2: "too_few_fields", 3: "bad_timestamp", 4: "bad_timestamp", 5: "bad_timestamp",
                       7: "too_few_fields", 8: "null"}


def test_trend_windows(spark):
    base = 1551434400000
    values = [f"{base + d} n c u 1" for d in (0, 9_999, 10_000, 25_000, 61_000)]
    trend = ops.click_trend(decode_ads_log(_records(spark, values)))
    rows = {(r.window_end, r.bucket): r.click_count for r in trend.collect()}
    start = dt.datetime(2019, 3, 1, 10, 0, 0)

    def at(s):
        return start + dt.timedelta(seconds=s)

    assert {b: c for (e, b), c in rows.items() if e == at(60)} == {at(0): 2, at(10): 1, at(20): 1}
    assert {b: c for (e, b), c in rows.items() if e == at(70)} == {at(10): 1, at(20): 1, at(60): 1}
    assert sum(1 for (e, b) in rows if b == at(0)) == 6


def test_top_three_json(spark):
    day = 1551434400000
    # Made-up clicks: (area, city, ad) x count.
    clicks = [("north", "a", "1")] * 3 + [("north", "b", "1")] * 2 + [("north", "a", "2")] * 4 \
        + [("north", "a", "3")] * 2 + [("north", "b", "4")] * 2 + [("east", "c", "5")]
    values = [f"{day} {a} {c} u {ad}" for a, c, ad in clicks]
    decoded = decode_ads_log(_records(spark, values))
    docs = {r.area: r.top_ads_json for r in ops.area_top_ads_json(ops.rank_area_top_ads(ops.area_ad_daily_counts(decoded))).collect()}
    assert docs == {"north": '{"1":5,"2":4,"3":2}', "east": '{"5":1}'}
    more = decode_ads_log(_records(spark, values + [f"{day} north b u 4"]))
    docs = {r.area: r.top_ads_json for r in ops.area_top_ads_json(ops.rank_area_top_ads(ops.area_ad_daily_counts(more))).collect()}
    assert docs["north"] == '{"1":5,"2":4,"4":3}'


def test_counter_fields_keep_underscores(spark):
    values = ["1551434400000 north_x c-1 u_1 7"]
    decoded = decode_ads_log(_records(spark, values))
    geo = ops.geo_counter_fields(ops.geo_daily_counts(decoded)).collect()
    assert normalise(geo) == normalise([("date:area:city:ads", "2019-03-01_north_x_c-1_7", 1)])
    user = ops.user_counter_fields(ops.ad_user_daily_counts(decoded)).collect()
    assert normalise(user) == normalise([("date:ads:user:click", "2019-03-01_7_u_1", 1)])


def test_blacklist_matches_text_exactly(spark):
    # Made-up clicks and entries: ' 7' bans only the literal ' 7', not '7'.
    decoded = decode_ads_log(_records(spark, ["1551434400000 n c 7 1", "1551434400000 n c  7 1"]))
    assert sorted(r.userid for r in decoded.collect()) == ["", "7"]
    blacklist = spark.createDataFrame([(" 7",), ("guest",)], schemas.BLACKLIST)
    kept = ops.drop_blacklisted(decoded, blacklist)
    assert sorted(r.userid for r in kept.collect()) == ["", "7"]
    blacklist = spark.createDataFrame([("7",)], schemas.BLACKLIST)
    assert [r.userid for r in ops.drop_blacklisted(decoded, blacklist).collect()] == [""]


def test_blacklist_merge_is_idempotent(spark, sf001, scratch_dir):
    import os

    from clickpulse.plans.ads_reports import users_over_click_threshold_report
    from clickpulse.sources.tables import read_table

    detected = users_over_click_threshold_report(spark, sf001)
    once = ops.merge_blacklist(read_table(spark, sf001, "blacklist"), detected)
    path = os.path.join(scratch_dir, "merged")
    once.write.parquet(path)
    twice = ops.merge_blacklist(spark.read.parquet(path), detected)
    assert normalise(twice.collect()) == normalise(once.collect())
    existing = {r.userid for r in read_table(spark, sf001, "blacklist").collect()}
    assert existing <= {r.userid for r in once.collect()}
