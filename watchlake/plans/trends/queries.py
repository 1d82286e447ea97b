"""Trend queries over the history in an input directory or, if one is given, in a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.operators.lineage import materialize
from watchlake.plans.gold.queries import open_gold
from watchlake.plans.silver.history import (
    get_channel_readings,
    newest_snapshot,
    get_video_readings,
)
from watchlake.plans.trends import growth, monetization, rivalry, videos
from watchlake.sources.inputs import (
    read_channels,
    read_input_table,
    read_optional_input,
    read_videos,
)

__all__ = [
    "channel_attribute_history",
    "daily_channel_growth",
    "engagement_history",
    "monetization_projection",
    "owner_overtakes",
    "snapshot_gaps",
    "subscriber_forecast",
    "subscriber_gain_frequency",
    "theme_top_five",
    "top_five_spells",
    "trending_videos",
    "video_launch_views",
    "video_length_performance",
    "watchlist_ranking_as_listed",
]


def daily_channel_growth(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return daily growth in subscribers, views and videos, regardless of snapshot interval."""
    return growth.compute_daily_growth(read_channels(spark, input_dir, lake_dir))


def subscriber_gain_frequency(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the frequency and rate of subscriber gains for each channel."""
    return growth.compute_gain_frequency(
        get_channel_readings(read_channels(spark, input_dir, lake_dir))
    )


def subscriber_forecast(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Project each channel's subscriber trend 30 days ahead."""
    return growth.forecast_subscribers(
        get_channel_readings(read_channels(spark, input_dir, lake_dir))
    )


def channel_attribute_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each channel's title and country."""
    return growth.build_attribute_history(
        get_channel_readings(read_channels(spark, input_dir, lake_dir))
    )


def snapshot_gaps(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the ranges of missing snapshots for each channel, including open-ended gaps."""
    return growth.find_snapshot_gaps(read_channels(spark, input_dir, lake_dir))


def monetization_projection(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Project each channel's monetization date and revenue using the default assumptions."""
    readings = get_channel_readings(read_channels(spark, input_dir, lake_dir))
    channel_metrics = readings.select(
        "channel_id", "ingested_at", "subscriber_count", "view_count"
    )
    latest_videos = videos.get_latest_video_readings(
        read_videos(spark, input_dir, lake_dir)
    )
    earnings = read_optional_input(spark, input_dir, "channel_earnings")
    return monetization.project_monetization(
        materialize(channel_metrics), latest_videos, earnings
    )


def theme_top_five(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each theme's current top five channels by subscribers, across all watchlists."""
    themes = read_input_table(spark, input_dir, "channel_themes")
    return rivalry.get_top_channels_by_theme(
        read_channels(spark, input_dir, lake_dir), themes
    )


def top_five_spells(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each channel's streaks in its watchlist's top five."""
    return rivalry.find_top_five_streaks(
        open_gold(spark, input_dir, lake_dir, videos=False).fact_channel_stats
    )


def owner_overtakes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every change of subscriber lead between a client's own channel and a rival."""
    return rivalry.find_overtakes(
        open_gold(spark, input_dir, lake_dir, videos=False).fact_channel_stats
    )


def watchlist_ranking_as_listed(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return point-in-time watchlist rankings, without reassigning channels to other clients."""
    ranks = rivalry.rank_within_watchlists(read_channels(spark, input_dir, lake_dir))
    return rivalry.with_rank_movement(ranks).drop("landing_id")


def trending_videos(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the ten videos per watchlist with the fastest view growth over the last day."""
    latest_snapshot = newest_snapshot(read_videos(spark, input_dir, lake_dir))
    return videos.find_trending_videos(
        open_gold(spark, input_dir, lake_dir).fact_video_stats,
        likely_now=latest_snapshot,
    )


def engagement_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return engagement and posting cadence per channel and snapshot."""
    return videos.compute_engagement_series(
        get_video_readings(read_videos(spark, input_dir, lake_dir))
    )


def video_length_performance(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return views and engagement for each channel's short, medium and long videos."""
    latest_videos = videos.get_latest_video_readings(
        read_videos(spark, input_dir, lake_dir)
    )
    return videos.compute_performance_by_duration(latest_videos)


def video_launch_views(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each video's views 1, 3 and 7 days after publication with its channel's baseline."""
    return videos.estimate_launch_views(
        get_video_readings(read_videos(spark, input_dir, lake_dir))
    )
