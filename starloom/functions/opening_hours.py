"""Parse opening hours such as "11AM–2PM, 5–9PM"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    pmod,
    regexp_extract,
    split,
    when,
)

_MINUTES_PER_DAY = 24 * 60
_TIME_PATTERN = r"(1[0-2]|[1-9])(?::([0-5][0-9]))?"
_TIME_RANGE_PATTERN = rf"\A{_TIME_PATTERN}(AM|PM)?[–-]{_TIME_PATTERN}(AM|PM)\z"


def open_minutes(hours: Column) -> Column:
    """Sum a day's time ranges in minutes without merging overlaps; null if parsing fails."""
    total = aggregate(
        split(hours, ", "), lit(0), lambda acc, part: acc + _duration_minutes(part)
    )
    return (
        when(hours == "Closed", 0)
        .when(hours == "Open 24 hours", _MINUTES_PER_DAY)
        .otherwise(total)
    )


def _duration_minutes(time_range: Column) -> Column:
    """Return the duration of a time range in minutes.

    A start without AM/PM inherits it from the end. An end at or before the start is the next day.
    """
    start_hour, start_minute, start_am_pm, end_hour, end_minute, end_am_pm = (
        regexp_extract(time_range, _TIME_RANGE_PATTERN, group) for group in range(1, 7)
    )
    start_am_pm = when(start_am_pm == "", end_am_pm).otherwise(start_am_pm)
    start = _minute_of_day(start_hour, start_minute, start_am_pm)
    end = _minute_of_day(end_hour, end_minute, end_am_pm)
    return pmod(end - start - 1, lit(_MINUTES_PER_DAY)) + 1


def _minute_of_day(hour: Column, minute: Column, am_pm: Column) -> Column:
    """Convert a 12-hour time to minutes since midnight.

    ``hour`` and ``minute`` are digit strings or empty. An empty hour means the regex did not match.
    """
    hour_24 = when(hour != "", hour).cast("int") % 12 + when(
        am_pm == "PM", 12
    ).otherwise(0)
    return hour_24 * 60 + concat(lit("0"), minute).cast("int")
