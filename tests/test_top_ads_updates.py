"""Per-batch top-ads rankings with small chunks equal a batch-by-batch simulation."""

import datetime as dt
import random

import pytest

from clickpulse.operators.top_ads_updates import latest_of, rankings_after_each_batch, running_totals
from tests.compare import normalise


def _simulate(rows, k=3):
    totals, out = {}, []
    for b in sorted({r[0] for r in rows}):
        touched = set()
        for batch, d, a, ad in rows:
            if batch == b:
                totals.setdefault((d, a), {}).setdefault(ad, 0)
                totals[(d, a)][ad] += 1
                touched.add((d, a))
        for d, a in touched:
            best = sorted(totals[(d, a)].items(), key=lambda e: (-e[1], e[0]))[:k]
            out.extend((d, a, b, r + 1, ad, c) for r, (ad, c) in enumerate(best))
    return out


@pytest.mark.parametrize("chunk_batches", [1, 2, 7])
def test_small_chunks(spark, chunk_batches):
    rng = random.Random(3)
    day = dt.date(2025, 7, 28)
    # Made-up clicks: one hot ad, a tail of others, two areas, thirty batches.
    rows = []
    for b in range(30):
        for _ in range(rng.randrange(0, 6)):
            area = rng.choice(["north", "east_1"])
            ad = "7" if rng.random() < 0.4 else str(rng.randrange(1, 12))
            rows.append((b, day, area, ad))
    clicks = spark.createDataFrame(rows, "batch long, date date, area string, adid string")
    updates = running_totals(clicks, chunk_batches=chunk_batches)
    got = rankings_after_each_batch(updates, None, 3).select("date", "area", "batch", "rank", "adid", "click_count")
    assert normalise(got.collect()) == normalise(_simulate(rows))
    totals = {(r.area, r.adid): r.click_count for r in latest_of(updates).collect()}
    want = {}
    for _, _, a, ad in rows:
        want[(a, ad)] = want.get((a, ad), 0) + 1
    assert totals == want


def test_seeded_from_an_earlier_ranking(spark):
    day = dt.date(2025, 7, 28)
    # Made-up state: ad 5 led with 10 clicks before these batches; new clicks on ads 6 and 7.
    prior_totals = spark.createDataFrame([(day, "north", "5", 10), (day, "north", "6", 4)],
                                         "date date, area string, adid string, click_count long")
    prior_ranked = spark.createDataFrame([(day, "north", "5", 10), (day, "north", "6", 4)],
                                         "date date, area string, adid string, click_count long")
    rows = [(100, day, "north", "6")] * 7 + [(101, day, "north", "7")] * 2
    clicks = spark.createDataFrame(rows, "batch long, date date, area string, adid string")
    updates = running_totals(clicks, prior_totals, chunk_batches=1)
    got = rankings_after_each_batch(updates, prior_ranked, 3).select("batch", "rank", "adid", "click_count").collect()
    assert normalise(got) == normalise([(100, 1, "6", 11), (100, 2, "5", 10), (101, 1, "6", 11), (101, 2, "5", 10),
                                        (101, 3, "7", 2)])
