"""Column functions: time conversion, calendar parts in UTC, tag parsing and flags."""

from sparkmart.functions.text import blank_to_null, parse_tag_list, yes_no_flag
from sparkmart.functions.time import (
    date_to_utc,
    minutes_between,
    naive_to_utc,
    utc_date,
    utc_date_key,
    utc_hour,
    utc_minute,
    utc_month_label,
    utc_offset,
)

__all__ = [
    "blank_to_null",
    "date_to_utc",
    "minutes_between",
    "naive_to_utc",
    "parse_tag_list",
    "utc_date",
    "utc_date_key",
    "utc_hour",
    "utc_minute",
    "utc_month_label",
    "utc_offset",
    "yes_no_flag",
]
