"""Queries over the logs and pending runs in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.operators.keyed import first_per_key
from watchlake.plans.telemetry import calls, health, quota, runs
from watchlake.session import run_concurrently
from watchlake.sources.inputs import (
    read_channels,
    read_input_table,
    read_optional_input,
    read_pending,
)
from watchlake.sources.lake import Lake

__all__ = [
    "api_failure_streaks",
    "api_quota_daily",
    "last_run_errors",
    "run_health",
    "run_health_cards",
    "run_history",
    "run_log_audit",
    "run_log_upsert",
    "watchlist_quota_plan",
]


def read_runs(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read and parse the latest record per run from the input log and, if given, the lake."""
    raw_runs = read_optional_input(spark, input_dir, "run_log")
    if lake_dir is None:
        return runs.get_latest_run_records(raw_runs)
    all_runs = runs.parse_runs(raw_runs).unionByName(Lake(spark, lake_dir).runs.read())
    return first_per_key(all_runs, ["run_id"], [F.desc("record_id")])


def read_calls(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read and parse all calls from the input log and, if given, the lake."""
    raw_calls = read_optional_input(spark, input_dir, "api_calls")
    if lake_dir is None:
        return calls.typed_calls(raw_calls)
    lake = Lake(spark, lake_dir)
    return (
        lake.calls.read()
        .unionByName(calls.find_calls_to_import(lake, raw_calls))
        .drop("response_id")
    )


def run_log_upsert(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the run log into the lake, keeping each run's latest record, and return the table."""
    table = Lake(spark, lake_dir).runs
    table.upsert(runs.parse_runs(read_optional_input(spark, input_dir, "run_log")))
    return table.read().drop("record_id")


def run_health(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the state of the latest run and the time of the last data refresh."""
    return health.get_latest_state(read_runs(spark, input_dir, lake_dir))


def run_health_cards(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return ``run_health`` formatted for display."""
    return health.build_state_cards(run_health(spark, input_dir, lake_dir))


def run_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the 20 most recent runs with their status, counts and errors."""
    return health.get_recent_runs(read_runs(spark, input_dir, lake_dir))


def last_run_errors(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the failed API calls of the latest run."""
    logs = (reader(spark, input_dir, lake_dir) for reader in (read_runs, read_calls))
    return health.get_latest_run_errors(*logs)


def watchlist_quota_plan(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate daily API calls per current watchlist, with and without pooling shared channels."""
    return quota.estimate_daily_calls(read_channels(spark, input_dir, lake_dir))


def api_quota_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily API usage and quota errors per endpoint, with daily totals."""
    return calls.compute_daily_usage(read_input_table(spark, input_dir, "api_calls"))


def api_failure_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find handles, playlists and channels whose calls failed in consecutive runs."""
    return calls.find_failure_streaks(read_input_table(spark, input_dir, "api_calls"))


def run_log_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find mismatches between the run log and call log, e.g. after a failed or duplicate write."""
    logged_calls = read_optional_input(spark, input_dir, "api_calls")
    return runs.audit_runs(read_runs(spark, input_dir), logged_calls)
