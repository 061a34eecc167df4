"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tidings.functions.html import element_texts
from tidings.functions.ids import is_invalid_id
from tidings.functions.text import (
    WHITESPACE_RUN,
    full_text,
    hashtags,
    mention_handles,
    words,
)
from tidings.functions.time import (
    delivery_week,
    parse_event_date,
    post_time,
    utc_day,
    utc_hour,
    week_start,
    weekday_monday_first,
)

__all__ = [
    "WHITESPACE_RUN",
    "delivery_week",
    "element_texts",
    "full_text",
    "hashtags",
    "is_invalid_id",
    "mention_handles",
    "parse_event_date",
    "post_time",
    "utc_day",
    "utc_hour",
    "week_start",
    "weekday_monday_first",
    "words",
]
