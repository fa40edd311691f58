"""Column-level helpers shared by the operators."""

from clickcredit.functions.time import (
    floor_time, utc_day, millis_between, shift_minutes, within_lookback,
    format_event_time, parse_event_time, stamp_processing_time,
)
from clickcredit.functions.rows import first_row, last_row, nulls_last

__all__ = [
    "floor_time", "utc_day", "millis_between", "shift_minutes", "within_lookback",
    "format_event_time", "parse_event_time", "stamp_processing_time",
    "first_row", "last_row", "nulls_last",
]
