"""Readers for the action log, the dimensions, the ad-click log and text feeds."""

from clickpulse.sources.tables import read_table, table_path
from clickpulse.sources.ads import (
    decode_ads_log,
    decoded_ads_log,
    ads_log_rejects,
    with_arrival_batch,
)

__all__ = [
    "read_table",
    "table_path",
    "decode_ads_log",
    "decoded_ads_log",
    "ads_log_rejects",
    "with_arrival_batch",
]
