"""Zone-free time expressions over ``timestamp_ntz`` values.

Client times arrive as text. Only a leading ``y-m-d h:m:s`` is read; anything
after it (fractions, ``Z``, offsets) is ignored and no zone shift is applied.
Elapsed time is computed by subtracting and casting to a single-unit interval,
which truncates and never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks, then a four-digit year and one- or two-digit month, day, hour,
# minute and second, separated by '-', ' ' and ':'.
CLIENT_TIME_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_client_time(text: Column | str) -> Column:
    """Client time text to ``timestamp_ntz``; NULL when there is no valid leading date and time."""
    lead = F.regexp_extract(_col(text), CLIENT_TIME_PATTERN, 1)
    return F.when(lead != "", lead).try_cast("timestamp_ntz")


def wall_clock(when) -> Column:
    """A ``timestamp_ntz`` literal for a Python date or naive datetime, built from its text.

    Python datetimes passed to ``lit`` become zoned timestamps through the
    local zone of the Python process; going through text keeps the wall clock
    whatever the session and process zones are.
    """
    text = when.isoformat(sep=" ") if hasattr(when, "hour") else f"{when.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def _elapsed(start: Column | str, end: Column | str, unit: str) -> Column:
    return (_col(end) - _col(start)).cast(f"interval {unit}").cast("long")


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated; NULL if either is NULL."""
    return _elapsed(start, end, "minute")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    return _elapsed(start, end, "hour")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    return _elapsed(start, end, "second")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time, reading it as UTC."""
    return _elapsed(F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), ts, "second")


def hour_of(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as ``timestamp_ntz``; unlike ``date_trunc`` it never passes through a zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_of(ts: Column | str) -> Column:
    return _col(ts).cast("date")


def week_of(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(_col(ts).cast("date"), "week")


def month_of(ts: Column | str) -> Column:
    """The first day of the month of ``ts``."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of ``ts`` without consulting the session time zone."""
    return F.substring(_col(ts).cast("date").cast("string"), 1, 7)


def has_text(c: Column | str) -> Column:
    """Neither NULL nor empty text; a blank counts as text."""
    return _col(c).isNotNull() & (_col(c) != "")
