"""Column expressions shared by the operators and jobs."""

from quarry.functions.dates import (
    epoch_ms_to_date,
    iso_instant,
    month_start,
    parse_day_first,
    parse_iso_or_day_first,
    strict_int,
)
from quarry.functions.ids import canonical_uuid, is_uuid_v1_to_v5
from quarry.functions.text import nullify, recode, remove_token, strip_spaces, title_case

__all__ = [
    "canonical_uuid",
    "epoch_ms_to_date",
    "is_uuid_v1_to_v5",
    "iso_instant",
    "month_start",
    "nullify",
    "parse_day_first",
    "parse_iso_or_day_first",
    "recode",
    "remove_token",
    "strict_int",
    "strip_spaces",
    "title_case",
]
