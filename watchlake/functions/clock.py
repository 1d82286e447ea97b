"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def instant_of(micros: int | None) -> Column:
    """Return a timestamp literal from microseconds since the Unix epoch."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def now() -> Column:
    """Return the current time as a literal, so it stays fixed when a plan is re-executed."""
    return instant_of(time.time_ns() // 1_000)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def count_whole_periods(micros: Column, period: int) -> Column:
    """Count the whole periods in ``micros`` using exact floor division."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(period)), F.lit(period))


def elapsed(start: Column | str, end: Column | str, unit: int, decimals: int) -> Column:
    """Return ``end - start`` in ``unit``, rounded half to even to ``decimals`` places."""
    scale = 10**decimals
    return F.rint(micros_between(start, end) / (unit // scale)) / scale


def add_micros(moment: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(moment) + micros)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        count_whole_periods(F.unix_micros(moment), DAY).cast("int")
    )


def truncate_to_period(moment: Column | str, period: int) -> Column:
    """Truncate a timestamp to the start of its UTC ``HOUR`` or ``DAY``."""
    return F.timestamp_micros(
        count_whole_periods(F.unix_micros(moment), period) * period
    )


def format_utc(moment: Column | str, pattern: str = ISO_PATTERN) -> Column:
    """Format a timestamp in UTC."""
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    # ``date_format`` always uses the session time zone, but ``to_json`` accepts an explicit one.
    return F.get_json_object(
        F.to_json(F.named_struct(F.lit("at"), moment), options), "$.at"
    )
