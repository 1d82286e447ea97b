"""Parsers for raw strings from collectors. Unparseable input returns null.

Results are independent of the session time zone and ANSI mode. Each parser tries the most common
format first, so nearly all rows need only one cheap check and one cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.functions.clock import SECOND, utc_day, count_whole_periods

# Unicode whitespace, plus the four information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DIGITS_PATTERN = r"\A\d++\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*\z"
# Matches two numbers without decimal points, joined by "=", that differ only in zeros and exponent.
_SAME_DIGITS_PATTERN = r"\A(-?(\d*[1-9]|)0*)=\s*[+-]?0*+\2[0]*+(?:[eE]|\s*\z)"

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d)(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)

_DURATION_PATTERN = r"\APT(?:\d++H)?(?:\d++M)?(?:\d++S)?\z"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row. The result must be a top-level column.

    Predicate pushdown inlines an expression into every filter pushed below it, which repeats
    the parsing work. Filters on a generator's output are not pushed past it.
    """
    return F.explode(F.array(value))


def counter(text: Column) -> Column:
    """Parse a whole number that fits in a bigint, such as ``" 12 "``, ``12.0`` or ``1e3``."""
    # The decimal cast rounds off any fraction. The value was whole if no significant digit is lost.
    rounded = text.try_cast("decimal(38,0)").cast("string")
    comparison = F.concat(rounded, F.lit("="), F.replace(text, F.lit(".")))
    integer_text = F.regexp_extract(comparison, _SAME_DIGITS_PATTERN, 1)
    return (
        F.when(text.rlike(_DIGITS_PATTERN), text)
        .when(text.rlike(_NUMBER_PATTERN), integer_text)
        .try_cast("bigint")
    )


def instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Time, fraction and offset are optional; no offset means UTC."""
    reformatted = F.regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, "$1T$2:$3:$4$5")
    zero_filled = F.regexp_replace(reformatted, r"(?<=[T:])(?!\d)", "00")
    with_offset = F.regexp_replace(zero_filled, r"T[\d:.]+\z", "$0Z")
    normalized = F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_offset
    )
    return normalized.try_cast("timestamp")


def might_match_timestamp(text: Column, timestamp: Column) -> Column:
    """Cheaply prefilter strings for ``timestamp``, with no false negatives and few false positives.

    A UTC offset shifts the date by at most one day and never changes the seconds.
    """
    date_matches = [
        text.contains(F.date_add(utc_day(timestamp), days).cast("string"))
        for days in (0, -1, 1)
    ]
    second = F.pmod(count_whole_periods(F.unix_micros(timestamp), SECOND), F.lit(60))
    second_text = F.when(second > 0, F.lpad(second.cast("string"), 3, ":0")).otherwise(
        ""
    )
    return text.contains(second_text) & (
        date_matches[0] | date_matches[1] | date_matches[2]
    )


def duration_seconds(text: Column) -> Column:
    """Parse ``PT[nH][nM][nS]`` into seconds. Return null for days, weeks, fractions or overflow."""
    remaining = F.substr(text, F.lit(3))
    total = F.lit(0)
    for unit in "HMS":
        amount = F.when(
            text.contains(unit), F.substring_index(remaining, unit, 1)
        ).otherwise("0")
        total = F.try_add(F.try_multiply(total, F.lit(60)), amount.try_cast("bigint"))
        remaining = F.substring_index(remaining, unit, -1)
    return F.when(text.rlike(_DURATION_PATTERN), total)


def stripped(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def handle_slug(handle: Column) -> Column:
    """Normalize a handle by removing any leading ``@`` and lowercasing it."""
    return F.lower(F.ltrim(handle, F.lit("@")))
