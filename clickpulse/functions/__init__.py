"""Column expressions shared by the jobs: all built-in Spark functions, no UDFs."""

from clickpulse.functions.text import id_tokens, is_blank, not_blank
from clickpulse.functions.time import (
    epoch_millis,
    floor_to_seconds,
    local_date,
    parse_strict_date,
    parse_strict_utc_time,
    window_ends,
)
from clickpulse.functions.json import ranked_json_object

__all__ = [
    "id_tokens",
    "is_blank",
    "not_blank",
    "epoch_millis",
    "floor_to_seconds",
    "local_date",
    "parse_strict_date",
    "parse_strict_utc_time",
    "window_ends",
    "ranked_json_object",
]
