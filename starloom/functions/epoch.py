"""UTC date and time conversions for epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, get, lit, weekday, when

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the supported range, years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# English weekday names, indexed by Spark's weekday().
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_epoch_ms(millis: str) -> Column:
    """Check that the value is within years 1 to 9999. The conversions below are null otherwise."""
    return expr(f"{millis} >= {MIN_EPOCH_MS} AND {millis} <= {MAX_EPOCH_MS}")


def to_timestamp(millis: str) -> Column:
    return when(
        is_valid_epoch_ms(millis),
        expr(f"timestampadd(MILLISECOND, {millis}, {_EPOCH})"),
    )


def truncate_to_second(millis: str) -> Column:
    """Return the timestamp truncated toward zero to seconds, so -1500 is 1969-12-31 23:59:59."""
    return when(
        is_valid_epoch_ms(millis),
        expr(f"timestampadd(SECOND, {millis} DIV 1000, {_EPOCH})"),
    )


def to_date(millis: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return when(
        is_valid_epoch_ms(millis),
        date_from_unix_date(period_index(millis, DAY_MS).cast("int")),
    )


def hour_of_day(millis: str) -> Column:
    return when(
        is_valid_epoch_ms(millis), expr(f"int(pmod({millis}, {DAY_MS}) DIV {HOUR_MS})")
    )


def period_index(millis: str, period_ms: int) -> Column:
    """Return the index of the period containing the instant. Period 0 starts at the Unix epoch."""
    return expr(f"({millis} - pmod({millis}, {period_ms})) DIV {period_ms}")


def weekday_name(day: Column | str) -> Column:
    return get(lit(WEEKDAYS), weekday(day))


def from_timestamp(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds, rounding down."""
    return expr(f"bigint(floor(CAST({timestamp} - {_EPOCH} AS decimal(20, 6)) * 1000))")
