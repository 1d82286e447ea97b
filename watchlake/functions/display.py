"""Display formatting for dashboard values, in Brazilian Portuguese."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.functions.clock import format_utc

NULL_PLACEHOLDER = "—"

# Thresholds and suffixes for the compact number format, in descending order.
MAGNITUDES = ((1e9, " bi"), (1e6, " mi"), (1e3, " mil"))

SECOND_PATTERN = "dd/MM/yyyy HH:mm:ss 'UTC'"
MINUTE_PATTERN = "dd/MM/yyyy 'às' HH:mm 'UTC'"


def fill_null_with_dash(text: Column) -> Column:
    """Replace null with a dash."""
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))


def _format_number(value: Column, pattern: str, suffix: str) -> Column:
    # Unlike ``%.1f``, ``format_number`` rounds the double's exact value half to even.
    return F.concat(
        F.call_function("format_number", value, F.lit(pattern)), F.lit(suffix)
    )


def compact_text(count: Column) -> Column:
    """Format ``1234`` as ``1.2 mil`` and ``2000000`` as ``2 mi``. Small numbers get no suffix."""
    abs_count = F.abs(count.cast("double"))
    abbreviations = [
        F.when(abs_count >= threshold, _format_number(count / threshold, "0.#", suffix))
        for threshold, suffix in MAGNITUDES
    ]
    return fill_null_with_dash(F.coalesce(*abbreviations, count.cast("string")))


def signed_text(count: Column) -> Column:
    """Format ``1234`` as ``+1.234``. Null is preserved so a KPI card can omit its delta."""
    formatted = F.translate(F.format_number(count, 0), ",", ".")
    return F.when(count >= 0, F.concat(F.lit("+"), formatted)).otherwise(formatted)


def percent_text(rate: Column) -> Column:
    """Format ``0.1234`` as ``12.34%``."""
    return fill_null_with_dash(_format_number(rate * 100, "0.00", "%"))


def format_one_decimal(value: Column, unit: str) -> Column:
    """Format a number with one decimal place, followed by ``unit``."""
    return fill_null_with_dash(_format_number(value, "0.0", unit))


def time_text(moment: Column | str, pattern: str = SECOND_PATTERN) -> Column:
    """Format a timestamp as day/month/year and time in UTC."""
    return fill_null_with_dash(format_utc(moment, pattern))


def map_status_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a status code to its display label. Return null for unmapped codes."""
    return F.coalesce(
        *[F.when(code == known_code, label) for known_code, label in labels.items()]
    )
