"""Run IDs: the start time in UTC as ``yyyyMMddTHHmmss``, a hyphen and eight hex digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.clock import format_utc

_SUFFIX_DIGITS = 6


def _format_timestamp_prefix(started_at: Column) -> Column:
    return format_utc(started_at, "yyyyMMdd'T'HHmmss-")


def generate_run_id(started_at: Column, source: Column) -> Column:
    """Build a run ID whose suffix is a hash of ``source``, so task retries produce the same ID."""
    return F.concat(
        _format_timestamp_prefix(started_at), F.substring(F.sha2(source, 256), 1, 8)
    )


def with_run_id(requests_df: DataFrame, key: str) -> DataFrame:
    """Add a unique ``run_id`` based on each row's ``started_at``, deterministic across retries.

    The hex digits are hashed from ``key``. IDs with the same second and first two hex digits are
    sorted, and each is incremented just enough to exceed the previous one, so only collisions change.
    """
    candidate_id = generate_run_id(F.col("started_at"), F.col(key))
    prefix = F.left(candidate_id, F.length(candidate_id) - _SUFFIX_DIGITS)
    # Halve the suffix to leave room for millions of increments without overflow.
    suffix_value = F.shiftright(
        F.conv(F.right(candidate_id, F.lit(_SUFFIX_DIGITS)), 16, 10).cast("bigint"), 1
    )
    prefix_window = Window.partitionBy("_stem").orderBy("_number", key)
    max_offset = F.max(F.col("_number") - F.col("_place")).over(prefix_window)
    suffix = F.lpad(F.lower(F.hex(max_offset + F.col("_place"))), _SUFFIX_DIGITS, "0")
    return (
        requests_df.withColumns({"_stem": prefix, "_number": suffix_value})
        .withColumn("_place", F.row_number().over(prefix_window))
        .withColumn("run_id", F.concat("_stem", suffix))
        .drop("_stem", "_number", "_place")
    )


def is_valid_run_id(run_id: Column, started_at: Column) -> Column:
    """Check that the ID is well formed and matches ``started_at``. The result is never null."""
    timestamp_prefix = F.regexp_extract(run_id, r"\A(.*-)[0-9a-f]{8}\z", 1)
    return F.coalesce(
        timestamp_prefix == _format_timestamp_prefix(started_at), F.lit(False)
    )


def run_day(run_id: Column | str) -> Column:
    """Extract the date from a run ID. Return null if it has no valid date prefix."""
    date_digits = F.regexp_extract(run_id, r"\A(\d{8})T", 1)
    return F.regexp_replace(date_digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")
