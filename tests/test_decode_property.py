"""Accepted and rejected ad-click records partition every value, as a plain split rule says."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from clickpulse import schemas
from clickpulse.sources.ads import ads_log_rejects, decode_ads_log

T0 = dt.datetime(2025, 7, 28, tzinfo=dt.timezone.utc)

# Made-up record values: digits, signs, spaces, tabs, newlines, letters, dots.
values = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- \t\n.aé", max_size=24),
    st.builds(
        lambda ms, rest: f"{ms}{rest}",
        st.integers(-(10**13), 10**13),
        st.text(alphabet=" xy_", max_size=12),
    ),
)


def expected_reason(value):
    if value is None:
        return "null"
    fields = value.split(" ")
    if len(fields) < 5:
        return "too_few_fields"
    head = fields[0][1:] if fields[0].startswith("-") else fields[0]
    if not head or not all("0" <= ch <= "9" for ch in head):
        return "bad_timestamp"
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(values, min_size=1, max_size=40))
def test_accept_and_reject_partition(spark, batch):
    raw = spark.createDataFrame([(i, 0, T0, v) for i, v in enumerate(batch)], schemas.ADS_LOG)
    accepted = {r.log_offset for r in decode_ads_log(raw).select("log_offset").collect()}
    rejected = {r.log_offset: r.reason for r in ads_log_rejects(raw).collect()}
    assert accepted.isdisjoint(rejected) and accepted | set(rejected) == set(range(len(batch)))
    for i, v in enumerate(batch):
        assert rejected.get(i) == expected_reason(v)
