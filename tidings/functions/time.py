"""Time parsing and calendar arithmetic that does not depend on the session
time zone: days and hours are computed from epoch seconds, so a cluster whose
session zone is not UTC still counts UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times look like 'Wed Jan 13 23:30:00 +0000 2021'.  Spark refuses the
# weekday letter when parsing, so the weekday is checked by shape and cut off.
_WEEKDAY_PREFIX = r"^[A-Za-z]{3} "
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Event date forms accepted for speeches, in the order they are tried.
SPEECH_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
DECISION_DATE_FORMAT = "d MMMM yyyy"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_time(created_at: Column | str) -> Column:
    """Timestamp of a post from its ``created_at`` text; null for other forms."""
    c = _col(created_at)
    parsed = F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(POST_TIME_PATTERN))
    return F.when(c.rlike(_WEEKDAY_PREFIX), parsed)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def weekday_monday_first(day: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1).cast("int")


def parse_event_date(text: Column | str, formats: tuple[str, ...] = SPEECH_DATE_FORMATS) -> Column:
    """First of ``formats`` that parses the whole text; null when none does."""
    c = _col(text)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def delivery_week(source_file: Column | str) -> Column:
    """Date of the delivery folder in ``drop/yyyy-MM-dd/<file>.json``."""
    folder = F.regexp_extract(_col(source_file), r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return F.try_to_date(F.nullif(folder, F.lit("")), "yyyy-MM-dd")
