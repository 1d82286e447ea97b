"""Approximate queries over a lake's tables, or over an input directory if no lake is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.plans.estimates import sketches
from watchlake.plans.silver.history import filter_snapshot_rows, get_video_readings
from watchlake.plans.telemetry.queries import read_calls
from watchlake.sources.inputs import read_videos

__all__ = [
    "approx_call_latency",
    "approx_engagement_quartiles",
    "approx_heavy_channels",
    "approx_history_counts",
]


def approx_history_counts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct clients, channels, videos and snapshots in the video history.

    Counts are reported per day and overall.
    """
    return sketches.estimate_history_counts(
        filter_snapshot_rows(read_videos(spark, input_dir, lake_dir))
    )


def approx_call_latency(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail latency of each API endpoint per day."""
    return sketches.estimate_call_latency(read_calls(spark, input_dir, lake_dir))


def approx_engagement_quartiles(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate video engagement quartiles per snapshot, as a benchmark for individual channels."""
    return sketches.estimate_engagement_quartiles(
        get_video_readings(read_videos(spark, input_dir, lake_dir))
    )


def approx_heavy_channels(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find the heavy-hitter channels by their share of the collected video rows."""
    return sketches.find_heavy_hitter_channels(read_videos(spark, input_dir, lake_dir))
