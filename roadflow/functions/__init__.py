"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from roadflow.functions.text import strip_spaces, tok, is_closed_text
from roadflow.functions.times import (
    parse_ntz, parse_minute, parse_closing, minute_stamp, day_key, parse_day,
    seconds_between, minutes_between, floor_to_seconds, weekday_iso, epoch_micros,
    micros_between, whole_minutes_between,
)
from roadflow.functions.measures import (
    plain_number, strip_unit, strip_unit_long, distance_metres, duration_seconds,
    default_label, default_count,
)
from roadflow.functions.hashing import java_string_hash

__all__ = [
    "strip_spaces", "tok", "is_closed_text",
    "parse_ntz", "parse_minute", "parse_closing", "minute_stamp", "day_key", "parse_day",
    "seconds_between", "minutes_between", "floor_to_seconds", "weekday_iso", "epoch_micros",
    "micros_between", "whole_minutes_between",
    "plain_number", "strip_unit", "strip_unit_long", "distance_metres", "duration_seconds",
    "default_label", "default_count", "java_string_hash",
]
