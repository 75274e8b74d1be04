from .parse import (
    empty_to_null, is_present, parse_as, parse_boolean, parse_date, parse_double, parse_int,
    parse_timestamp, format_timestamp,
)
from .measures import count_true, hours_between, pct, round_half_away, seconds_between

__all__ = [
    "empty_to_null", "is_present", "parse_as", "parse_boolean", "parse_date", "parse_double",
    "parse_int", "parse_timestamp", "format_timestamp", "count_true", "hours_between", "pct",
    "round_half_away", "seconds_between",
]
