"""Row-level parsing and normalization of raw data, with null and parse failure counts.

Cleaning skips columns that are absent or already typed. A selective plan can therefore filter
first and parse only the remaining rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.functions.parsing import (
    counter,
    duration_seconds,
    evaluate_once,
    instant,
    stripped,
)

Parser = Callable[[Column], Column]
Parsers = Mapping[str, Parser]

# Parsers for each table's raw string columns.
CHANNEL_PARSERS: Parsers = {
    "view_count": counter,
    "subscriber_count": counter,
    "video_count": counter,
    "channel_published_at": instant,
    "ingested_at": instant,
}
VIDEO_PARSERS: Parsers = {
    "view_count": counter,
    "like_count": counter,
    "favorite_count": counter,
    "comment_count": counter,
    "video_published_at": instant,
    "video_duration": duration_seconds,
    "ingested_at": instant,
}

UNKNOWN_COUNTRY = "UNKNOWN"


def is_raw(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` exists and is still a string."""
    return (column, "string") in df.dtypes


def with_snapshot_time(df: DataFrame) -> DataFrame:
    """Parse only ``ingested_at``. Most plans filter on it, so prevent repeated evaluation."""
    if not is_raw(df, "ingested_at"):
        return df
    return df.withColumn(
        "ingested_at", evaluate_once(_get_parser_expression(instant, "ingested_at"))
    )


def clean_channels(df: DataFrame) -> DataFrame:
    """Parse counters and timestamps, trim the title and uppercase the country."""
    df = with_snapshot_time(df)
    normalizers = {"channel_title": stripped, "channel_country": _normalize_country}
    return df.withColumns(_values(df, {**CHANNEL_PARSERS, **normalizers}))


def clean_videos(df: DataFrame) -> DataFrame:
    """Parse counters and timestamps, trim the title and add ``video_duration_seconds``."""
    df = with_snapshot_time(df)
    parsed_columns = _values(df, {**VIDEO_PARSERS, "video_title": stripped})
    seconds = parsed_columns.pop("video_duration", None)
    if seconds is not None and "video_duration_seconds" not in df.columns:
        parsed_columns["video_duration_seconds"] = seconds
    return df.withColumns(parsed_columns)


def profile_data_quality(
    raw: DataFrame, table_name: str, parsers: Parsers
) -> DataFrame:
    """Count null and unparseable values per landing date and column."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            (F.count(name) - F.count(parsed)).alias("unreadable_count"),
        )
        for name, parsed in _values(raw, parsers).items()
    ]
    by_date = raw.groupBy(utc_day("landed_at").alias("landed_date"))
    return by_date.agg(F.array(*checks).alias("checks")).select(
        F.lit(table_name).alias("table_name"), "landed_date", F.inline("checks")
    )


def _normalize_country(code: Column) -> Column:
    return F.coalesce(F.upper(code), F.lit(UNKNOWN_COUNTRY))


def _values(df: DataFrame, parsers: Parsers) -> dict[str, Column]:
    return {
        name: _get_parser_expression(parser, name)
        for name, parser in parsers.items()
        if is_raw(df, name)
    }


@cache
def _get_parser_expression(read: Parser, column: str) -> Column:
    """Return a column's parser expression. Cached because building it takes many JVM calls."""
    return read(F.col(column))
