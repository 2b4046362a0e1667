"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from encore.functions.text import (
    NUMERIC_TEXT,
    is_numeric_text,
    is_whole_number,
    lenient_long,
    streams_as_long,
    thousands,
    two_decimals,
)
from encore.functions.time import event_time, utc_date, week_start
from encore.functions.json import json_member, point_cells

__all__ = [
    "NUMERIC_TEXT",
    "is_numeric_text",
    "is_whole_number",
    "lenient_long",
    "streams_as_long",
    "thousands",
    "two_decimals",
    "event_time",
    "utc_date",
    "week_start",
    "json_member",
    "point_cells",
]
