"""Column functions: event-time conversion and typing of raw text."""

from eventlake.functions.times import (
    EVENT_TIME_PATTERN,
    day_key,
    day_of_seconds,
    epoch_seconds,
    event_instant,
    local_date,
    local_seconds,
    local_wall_time,
    stored_local_timestamp,
    stored_timestamp_text,
    utc_now,
    utc_wall_time,
    wall_time_text,
)
from eventlake.functions.values import NUMBER_PATTERN, batch_key, blank_to_null, last_segment, parse_price

__all__ = [
    "EVENT_TIME_PATTERN",
    "NUMBER_PATTERN",
    "batch_key",
    "blank_to_null",
    "day_key",
    "day_of_seconds",
    "epoch_seconds",
    "event_instant",
    "last_segment",
    "local_date",
    "local_seconds",
    "local_wall_time",
    "parse_price",
    "stored_local_timestamp",
    "stored_timestamp_text",
    "utc_now",
    "utc_wall_time",
    "wall_time_text",
]
