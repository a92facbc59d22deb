"""Column expressions shared by the operators."""

from logbook.functions.access import (
    LOG_LINE_PATTERN,
    browser_family,
    event_time_from_log,
    log_field,
    response_bytes,
    well_formed,
)
from logbook.functions.text import jvm_double_text
from logbook.functions.time import hour_start, utc_date

__all__ = [
    "LOG_LINE_PATTERN",
    "browser_family",
    "event_time_from_log",
    "hour_start",
    "jvm_double_text",
    "log_field",
    "response_bytes",
    "utc_date",
    "well_formed",
]
