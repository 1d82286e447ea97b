"""Run a stream over an input directory until it terminates, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.sources import schemas
from watchlake.sources.inputs import stream_input
from watchlake.sources.lake import Lake
from watchlake.streaming import streams
from watchlake.streaming.schedule import ONCE, Schedule
from watchlake.streaming.tables import StreamingTables

__all__ = [
    "stream_call_health",
    "stream_channel_growth",
    "stream_new_uploads",
    "stream_snapshot_dedup",
    "stream_top_five_alerts",
    "stream_video_upsert",
]


def stream_video_upsert(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Return the silver video history, upserting late and replayed rows as they arrive."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "bronze_videos", schedule.files_per_batch)
    streams.start_video_history_stream(raw_df, lake, schedule).awaitTermination()
    return lake.silver_videos.read().select(*schemas.SILVER_VIDEOS.names)


def stream_snapshot_dedup(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
    lateness: str = streams.DEFAULT_LATENESS,
) -> DataFrame:
    """Return each channel snapshot once, dropping duplicates redelivered by collectors."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "bronze_channels", schedule.files_per_batch)
    streams.start_first_arrivals_stream(
        raw_df, lake, schedule, lateness
    ).awaitTermination()
    return StreamingTables(lake).first_arrivals.read()


def stream_channel_growth(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Return subscriber and view deltas per reading, corrected for late-arriving snapshots."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "bronze_channels", schedule.files_per_batch)
    streams.start_growth_stream(raw_df, lake, schedule).awaitTermination()
    return StreamingTables(lake).growth.read().drop("landing_id")


def stream_top_five_alerts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Return the snapshots at which a channel entered or left a watchlist's top five."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "bronze_channels", schedule.files_per_batch)
    streams.start_alerts_stream(raw_df, lake, schedule).awaitTermination()
    return StreamingTables(lake).alerts.read()


def stream_new_uploads(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Return videos published while their channel was tracked, with their detection delay."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "bronze_videos", schedule.files_per_batch)
    streams.start_uploads_stream(raw_df, lake, schedule).awaitTermination()
    return StreamingTables(lake).uploads.read()


def stream_call_health(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Return hourly call volume, error rate and latency per API endpoint."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_input(spark, input_dir, "api_calls", schedule.files_per_batch)
    streams.start_call_health_stream(raw_df, lake, schedule).awaitTermination()
    return StreamingTables(lake).call_health.read()
