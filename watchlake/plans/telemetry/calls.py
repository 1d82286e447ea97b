"""Append-only API call log, with one record per call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import (
    HOUR,
    MILLISECOND,
    elapsed,
    truncate_to_period,
    utc_day,
)
from watchlake.functions.parsing import evaluate_once, instant
from watchlake.operators.ordered import with_running_sum
from watchlake.sources.lake import Lake

MAX_MESSAGE_LENGTH = 2000
HTTP_OK = 200
HTTP_QUOTA_EXCEEDED = 403
MIN_STREAK = 2


def typed_calls(raw_calls: DataFrame) -> DataFrame:
    """Parse the timestamps of a raw call log. Invalid values become null; no rows are dropped."""
    calls = raw_calls.withColumn(
        "called_at", evaluate_once(instant(F.col("called_at")))
    )
    return calls.withColumn("finished_at", instant(F.col("finished_at")))


def deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Drop response bodies and deduplicate calls, retaining superseded attempts."""
    return responses.drop("body").distinct()


def build_call_records(responses: DataFrame) -> DataFrame:
    """Build one log record per call. Any response counts as a success, regardless of content."""
    is_error = F.col("error_type").isNotNull()
    return deduplicate_calls(responses).withColumns(
        {
            "status": F.when(is_error, "error").otherwise("success"),
            "duration_ms": elapsed("called_at", "finished_at", MILLISECOND, 2),
            "http_status": F.when(is_error, F.col("http_status")).otherwise(HTTP_OK),
            "error_message": F.when(
                is_error, F.substring("error_message", 1, MAX_MESSAGE_LENGTH)
            ),
        }
    )


def find_calls_to_import(lake: Lake, raw_calls: DataFrame) -> DataFrame:
    """Return the rows of an external call log not yet in the lake, preserving duplicates."""
    calls = typed_calls(raw_calls)
    if lake.calls.exists():
        imported = lake.calls.read_dates(lake.calls.dates_of(raw_calls)).filter(
            "response_id IS NULL"
        )
        calls = calls.exceptAll(imported.select(*calls.columns))
    return calls.withColumn("response_id", F.lit(None).cast("bigint"))


def append_calls(lake: Lake, responses: DataFrame) -> None:
    """Append only the calls not already logged, so that reruns are idempotent."""
    records = build_call_records(responses)
    if lake.calls.exists():
        existing_calls = lake.calls.read_dates(lake.calls.dates_of(responses))
        records = records.join(existing_calls, ["run_id", "response_id"], "left_anti")
    lake.calls.append(records)


def compute_daily_usage(raw_calls: DataFrame) -> DataFrame:
    """Aggregate calls, errors and quota errors by UTC day and endpoint.

    Rows with a null endpoint hold the daily totals. Exact duplicates come from repeated logging
    and are counted once.
    """
    is_error = F.col("status") == "error"
    is_quota_error = is_error & (F.col("http_status") == HTTP_QUOTA_EXCEEDED)
    return (
        typed_calls(raw_calls.distinct())
        .filter(F.col("called_at").isNotNull())
        .withColumn("call_date", utc_day("called_at"))
        .groupingSets(
            [["call_date", "endpoint"], ["call_date"]], "call_date", "endpoint"
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_error).alias("errors"),
            F.count_if(is_quota_error).alias("quota_errors"),
            F.count_distinct("resource").alias("resources"),
            F.min(F.when(is_quota_error, F.col("called_at"))).alias(
                "first_quota_error_at"
            ),
            F.avg("duration_ms").alias("mean_duration_ms"),
        )
    )


def compute_hourly_health(calls: DataFrame) -> DataFrame:
    """Aggregate call volume, error rate and latency by UTC hour and endpoint.

    Accepts a batch or streaming DataFrame of parsed calls.
    """
    error_count = F.count_if(F.col("status") == "error")
    return (
        calls.filter(F.col("called_at").isNotNull())
        .groupBy(truncate_to_period("called_at", HOUR).alias("hour_start"), "endpoint")
        .agg(
            F.count("*").alias("calls"),
            error_count.alias("errors"),
            (error_count / F.count("*")).alias("error_rate"),
            F.avg("duration_ms").alias("mean_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )


def find_failure_streaks(calls: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive runs with a failed call to the same resource.

    Runs that did not call the resource do not break a streak. A streak is open if it includes the
    latest run that did. Popular resources appear in nearly every run, so the keys can be skewed.
    """
    resource_key = ["endpoint", "resource"]
    attempts = calls.groupBy(*resource_key, "run_id").agg(
        F.bool_or(F.col("status") == "error").alias("failed")
    )
    # Gaps and islands: failed runs in the same streak share a running count of successful runs.
    success_flag = (~F.col("failed")).cast("int")
    running_counts = with_running_sum(
        attempts, resource_key, ["run_id"], success_flag, "passes", total="all_passes"
    )
    return (
        running_counts.filter("failed")
        .groupBy(*resource_key, "passes")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("run_count"),
            (F.col("passes") == F.max("all_passes")).alias("is_open"),
        )
        .filter(F.col("run_count") >= MIN_STREAK)
        .drop("passes")
    )
