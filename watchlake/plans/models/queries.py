"""Models fitted to the history in an input directory, or in a lake if one is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.plans.gold.queries import open_gold
from watchlake.plans.models import peers, themes
from watchlake.sources.inputs import read_input_table, read_videos

__all__ = [
    "channel_peer_segments",
    "expected_engagement_fit",
    "model_channel_match",
    "theme_classifier",
]


def _load_channel_snapshot(
    spark: SparkSession, input_dir: str, lake_dir: str | None
) -> DataFrame:
    return open_gold(spark, input_dir, lake_dir).mart_channel_snapshot


def model_channel_match(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match each client's own channel to the most similar larger channels on any watchlist."""
    return peers.find_role_models(
        peers.ChannelProfiles.of(_load_channel_snapshot(spark, input_dir, lake_dir))
    )


def channel_peer_segments(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster the current channels into five peer segments by size, engagement and cadence."""
    return peers.segment_channels(
        peers.ChannelProfiles.of(_load_channel_snapshot(spark, input_dir, lake_dir))
    )


def expected_engagement_fit(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each channel's expected engagement from its size and flag those that exceed it."""
    return peers.fit_engagement_regression(
        _load_channel_snapshot(spark, input_dir, lake_dir)
    )


def theme_classifier(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each channel's labelled theme and the theme predicted from its video titles."""
    videos = read_videos(spark, input_dir, lake_dir)
    return themes.classify_channel_themes(
        videos, read_input_table(spark, input_dir, "channel_themes")
    )
