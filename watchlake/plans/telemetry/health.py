"""Data for the operations page: the latest run, its errors, and recent run history.

``runs`` holds one parsed record per run. Runs with a null finish time sort as the oldest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions import display

HISTORY_LENGTH = 20

# Display labels for run statuses.
STATUS_CAPTIONS = {"success": "Sucesso", "partial": "Parcial", "error": "Erro"}

_HEALTH_COLUMNS = (
    "finished_at",
    "duration_seconds",
    "api_calls",
    "api_errors",
    "successful_channels",
    "requested_channels",
)
_HISTORY_COLUMNS = (
    "run_id",
    "finished_at",
    "status",
    "duration_seconds",
    "requested_channels",
    "successful_channels",
    "failed_channels",
    "api_calls",
    "api_errors",
    "gold_rows",
    "error_message",
)


def _recency_key() -> Column:
    return F.struct("finished_at", "record_id")


def get_latest_state(runs: DataFrame) -> DataFrame:
    """Return the latest run, with the data timestamp from the last run that produced data."""
    produced_data = (
        F.col("status").isin("success", "partial") & F.col("data_latest_at").isNotNull()
    )
    summary = runs.agg(
        F.max_by(
            F.struct("run_id", "status", "data_latest_at", *_HEALTH_COLUMNS),
            _recency_key(),
        ).alias("latest"),
        F.max_by("data_latest_at", F.when(produced_data, _recency_key())).alias(
            "produced_at"
        ),
    )
    last_data_at = F.coalesce("produced_at", "data_latest_at")
    status_label = F.coalesce(
        display.map_status_label(F.col("status"), STATUS_CAPTIONS), "status"
    )
    return (
        summary.filter(F.col("latest").isNotNull())
        .select("latest.*", "produced_at")
        .select(
            "run_id",
            "status",
            status_label.alias("status_label"),
            *_HEALTH_COLUMNS,
            last_data_at.alias("last_data_at"),
            display.time_text(last_data_at).alias("last_data_text"),
        )
    )


def build_state_cards(state: DataFrame) -> DataFrame:
    """Format the output of ``get_latest_state`` for the cards on the operations page."""
    calls_text = F.concat("api_calls", F.lit(" ("), "api_errors", F.lit(" erros)"))
    channels_text = F.concat("successful_channels", F.lit("/"), "requested_channels")
    return state.select(
        "run_id",
        "status_label",
        display.time_text("finished_at").alias("finished_text"),
        display.format_one_decimal(F.col("duration_seconds"), "s").alias(
            "duration_text"
        ),
        display.fill_null_with_dash(calls_text).alias("calls_text"),
        display.fill_null_with_dash(channels_text).alias("channels_text"),
        "last_data_text",
    )


def get_recent_runs(runs: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return the ``limit`` most recent runs, numbered from newest to oldest."""
    entry = F.struct(_recency_key(), F.struct(*_HISTORY_COLUMNS).alias("run"))
    newest_first = F.sort_array(F.collect_list(entry), asc=False)["run"]
    return (
        runs.orderBy(_recency_key().desc())
        .limit(limit)
        .select(F.posexplode(newest_first).alias("index", "run"))
        .selectExpr("index + 1L AS position", "run.*")
    )


def get_latest_run_errors(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Filter parsed ``calls`` to the latest run's failures, with no fallback to earlier runs."""
    latest_run_id = runs.agg(F.max_by("run_id", _recency_key())).scalar()
    failed_calls = calls.filter(
        (F.col("status") == "error") & (F.col("run_id") == latest_run_id)
    )
    return failed_calls.select(
        "run_id",
        "called_at",
        "endpoint",
        "resource",
        "duration_ms",
        "http_status",
        "error_type",
        "error_message",
    )
