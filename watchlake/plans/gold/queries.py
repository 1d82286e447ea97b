"""Queries that build gold tables from an input directory's history, and jobs that write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.plans.gold import store
from watchlake.plans.gold.folder import GoldFolder
from watchlake.plans.gold.refresh import refresh_and_compare, refresh_gold
from watchlake.plans.gold.roster import summarize_channels
from watchlake.plans.gold.star import StarSchema
from watchlake.plans.silver.cleaning import clean_channels
from watchlake.plans.silver.history import upsert_history, landed_on_latest_day
from watchlake.sources.inputs import read_channels, read_videos
from watchlake.sources.lake import Lake
from watchlake.sources.schemas import GOLD

__all__ = [
    "canonical_channels",
    "canonical_videos",
    "channel_video_metrics",
    "dim_channel",
    "dim_client",
    "dim_video",
    "fact_channel_stats",
    "fact_video_stats",
    "gold_build",
    "mart_channel_growth",
    "mart_channel_snapshot",
]


def build_channel_star_schema(spark: SparkSession, input_dir: str) -> StarSchema:
    """Build the star schema from the channel history only."""
    return StarSchema(read_channels(spark, input_dir))


def build_full_star_schema(spark: SparkSession, input_dir: str) -> StarSchema:
    """Build the star schema from the channel and video history."""
    return StarSchema(read_channels(spark, input_dir), read_videos(spark, input_dir))


def open_gold(
    spark: SparkSession, input_dir: str, lake_dir: str | None, *, videos: bool = True
) -> StarSchema | GoldFolder:
    """Validate and open a lake's gold tables; without a lake, compute them from ``input_dir``."""
    if lake_dir is not None:
        return GoldFolder(spark, Lake(spark, lake_dir).gold_dir)
    return (
        build_full_star_schema(spark, input_dir)
        if videos
        else build_channel_star_schema(spark, input_dir)
    )


def canonical_channels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every channel reading with the channel's latest client and owner flag."""
    return build_channel_star_schema(spark, input_dir).canonical_channels


def canonical_videos(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return video rows with their channel's latest client, deduplicated by video and snapshot."""
    return build_full_star_schema(spark, input_dir).canonical_videos


def dim_client(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the client dimension, with owner handles and sequential ids in name order."""
    return build_channel_star_schema(spark, input_dir).dim_client


def dim_channel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the channel dimension, with first-seen attributes."""
    return summarize_channels(read_channels(spark, input_dir)).select(
        *GOLD["dim_channel"].names
    )


def dim_video(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the video dimension, with first-seen attributes."""
    return build_full_star_schema(spark, input_dir).dim_video


def fact_channel_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return channel metrics per snapshot, ranked by subscribers within each client."""
    return build_channel_star_schema(spark, input_dir).fact_channel_stats


def fact_video_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return video metrics per snapshot, with a foreign key to the client dimension."""
    return build_full_star_schema(spark, input_dir).fact_video_stats


def mart_channel_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each channel's growth and rank movement between its consecutive snapshots."""
    return build_channel_star_schema(spark, input_dir).mart_channel_growth


def channel_video_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each channel's engagement rate and posting cadence at the latest snapshot."""
    return build_full_star_schema(spark, input_dir).channel_video_metrics


def mart_channel_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rank, counts, engagement and cadence of every channel in the latest snapshot."""
    return build_full_star_schema(spark, input_dir).mart_channel_snapshot


def gold_build(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the seven gold tables, then read them back and return table statistics."""
    lake = Lake(spark, lake_dir)
    store.write_gold(lake, build_full_star_schema(spark, input_dir))
    return store.compute_gold_table_stats(lake)
