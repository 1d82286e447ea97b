"""Graph queries over the channel history in an input directory, or in a lake if one is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.plans.network import graph
from watchlake.sources.inputs import read_channels

__all__ = ["client_alias_groups", "competitor_groups", "reference_channel_score"]


def _load_listings(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    return graph.get_listings(read_channels(spark, input_dir, lake_dir))


def client_alias_groups(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group each client's aliases across renames and changes of its own channel."""
    return graph.group_client_aliases(_load_listings(spark, input_dir, lake_dir))


def competitor_groups(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group channels that are connected by shared watchlists into markets."""
    return graph.group_channels_into_markets(_load_listings(spark, input_dir, lake_dir))


def reference_channel_score(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score reference channels by PageRank, which rises when their watchers are also watched."""
    return graph.compute_channel_pagerank(_load_listings(spark, input_dir, lake_dir))
