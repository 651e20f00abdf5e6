"""Heavy-hitter estimates against exact counts: bounds, coverage and ranking."""

import collections
import random

import pytest

from clickpulse.operators.heavy_hitters import heavy_hitter_estimates
from clickpulse.plans import ads_sql
from clickpulse.plans.ads_reports import ad_blacklist_detect_approx_report, area_top_ads_approx_report
from tests.compare import duckdb_rows


@pytest.mark.parametrize("eps,partitions", [(0.2, 1), (0.05, 4), (0.01, 7)])
def test_estimate_bounds_on_skewed_items(spark, eps, partitions):
    rng = random.Random(7)
    # Made-up skewed items: a few heavy ones and a long tail, in three groups.
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(3000):
            item = str(int(rng.paretovariate(1.1))) if rng.random() < 0.9 else f"t{rng.randrange(5000)}"
            rows.append((g, item))
    df = spark.createDataFrame(rows, "g string, item string").repartition(partitions)
    true = collections.Counter(rows)
    n = collections.Counter(g for g, _ in rows)
    hitters = heavy_hitter_estimates(df, ["g"], ["item"], eps)
    got = {(r.g, r.item): (r.estimate, r.error) for r in hitters.estimates.collect()}
    assert {r.g: r.n for r in hitters.bounds.collect()} == dict(n)
    for (g, item), (est, err) in got.items():
        assert true[(g, item)] <= est <= true[(g, item)] + eps * n[g]
        assert err <= eps * n[g]
    errors = {r.g: r.error for r in hitters.bounds.collect()}
    for (g, item), c in true.items():
        if (g, item) not in got:
            assert c <= errors[g] <= eps * n[g]


def test_area_top_ads_approx_guarantees(spark, sf001):
    eps = 0.001
    exact = collections.defaultdict(dict)
    for d, a, ad, c in duckdb_rows(sf001, ads_sql.AREA_AD_DAILY_COUNTS_SQL):
        exact[(d, a)][ad] = c
    rows = area_top_ads_approx_report(spark, sf001).collect()
    by_group = collections.defaultdict(list)
    for r in rows:
        by_group[(r.date, r.area)].append(r)
    assert set(by_group) == set(exact)
    for g, reported in by_group.items():
        counts = exact[g]
        n = sum(counts.values())
        c3 = sorted(counts.values(), reverse=True)[:3][-1]
        reported.sort(key=lambda r: r.rank)
        assert [r.rank for r in reported] == list(range(1, len(reported) + 1))
        keys = [(-r.click_count_estimate, r.adid) for r in reported]
        assert keys == sorted(keys)
        for r in reported:
            assert counts[r.adid] <= r.click_count_estimate <= counts[r.adid] + eps * n
            assert counts[r.adid] >= c3 - eps * n
        names = {r.adid for r in reported}
        assert all(ad in names for ad, c in counts.items() if c > c3 + eps * n)


def test_blacklist_detect_approx_guarantees(spark, sf001):
    eps, threshold = 0.0001, 10
    exact = duckdb_rows(sf001, ads_sql.AD_USER_DAILY_COUNTS_SQL)
    per_day = collections.Counter()
    for d, _, _, c in exact:
        per_day[d] += c
    offenders = {u for d, ad, u, c in exact if c >= threshold}
    plausible = {u for d, ad, u, c in exact if c >= threshold - eps * per_day[d]}
    flagged = {r.userid for r in ad_blacklist_detect_approx_report(spark, sf001).collect()}
    assert offenders <= flagged <= plausible


def test_blacklist_detect_approx_lists_only_offenders_when_bounds_are_loose(spark, sf001):
    # With eps this large every day's error bound exceeds the threshold.
    exact = duckdb_rows(sf001, ads_sql.AD_USER_DAILY_COUNTS_SQL)
    flagged = {r.userid for r in ad_blacklist_detect_approx_report(spark, sf001, eps=0.05).collect()}
    assert flagged == {u for _, _, u, c in exact if c >= 10} and len(flagged) < len({u for _, _, u, _ in exact}) / 4
