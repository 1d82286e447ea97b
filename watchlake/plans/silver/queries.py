"""Jobs that load bronze tables from an input directory into the silver history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_null_safe
from watchlake.plans.silver import cleaning
from watchlake.plans.silver.history import (
    upsert_history,
    landed_on_latest_day,
    count_upsert_changes,
)
from watchlake.session import run_concurrently
from watchlake.sources import schemas
from watchlake.sources.inputs import read_channels, read_input_table, read_videos
from watchlake.sources.lake import Lake

__all__ = ["bronze_quality_profile", "silver_channels", "silver_videos"]


def silver_channels(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert bronze channel rows into the history: one row per client, channel and snapshot."""
    history = Lake(spark, lake_dir).silver_channels
    upsert_history(history, cleaning.clean_channels(read_channels(spark, input_dir)))
    return history.read().select(*schemas.SILVER_CHANNELS.names)


def silver_videos(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert bronze video rows into the history: one row per client, video and snapshot."""
    history = Lake(spark, lake_dir).silver_videos
    upsert_history(history, cleaning.clean_videos(read_videos(spark, input_dir)))
    return history.read().select(*schemas.SILVER_VIDEOS.names)


def bronze_quality_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null and unparseable values per landing date and raw column."""
    channels, videos = (
        cleaning.profile_data_quality(
            read_input_table(spark, input_dir, name), name, parsers
        )
        for name, parsers in (
            ("bronze_channels", cleaning.CHANNEL_PARSERS),
            ("bronze_videos", cleaning.VIDEO_PARSERS),
        )
    )
    return channels.unionByName(videos)
