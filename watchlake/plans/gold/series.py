"""Compute ranks within a snapshot and deltas between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchlake.functions.metrics import (
    TOP_RANKS,
    safe_difference,
    rank_movement,
    top_five_status,
)
from watchlake.operators.keyed import join_lookup
from watchlake.operators.ordered import with_position
from watchlake.sources import schemas

VIDEO_ATTRIBUTES = (
    "video_title",
    "video_published_at",
    "video_duration_seconds",
    "video_definition",
)
_VIDEO_FACT_COLUMNS = schemas.columns(
    schemas.GOLD["fact_video_stats"], client_id=None
).names


def channel_time_window() -> WindowSpec:
    """Return a window partitioned by channel and ordered by snapshot time.

    Use it on data with one row per channel and snapshot, which bounds the partition size.
    """
    return Window.partitionBy("channel_id").orderBy("ingested_at")


def with_rank(
    readings: DataFrame, client_column: str, max_channels: int | None = None
) -> DataFrame:
    """Add ``rank`` by subscribers within each ``client_column`` and snapshot, and ``is_top5``.

    Ties go to the row loaded first. Rows with a hidden (null) subscriber count get a null rank and
    do not affect other ranks. ``max_channels`` is a known upper bound on channels per client.
    """
    rank_order = [F.desc_nulls_last("subscriber_count"), F.asc("load_order")]
    ranked_readings = with_position(
        readings,
        [client_column, "ingested_at"],
        rank_order,
        "rank",
        group_bound=max_channels,
    )
    rank = F.when(F.col("subscriber_count").isNotNull(), F.col("rank"))
    return ranked_readings.withColumns({"rank": rank, "is_top5": rank <= TOP_RANKS})


def with_deltas(readings: DataFrame) -> DataFrame:
    """Add the channel's previous timestamp and the subscriber and view deltas since then."""
    window = channel_time_window()
    return readings.withColumns(
        {
            "prev_ingested_at": F.lag("ingested_at").over(window),
            "delta_subscribers": safe_difference(
                "subscriber_count", F.lag("subscriber_count").over(window)
            ),
            "delta_views": safe_difference(
                "view_count", F.lag("view_count").over(window)
            ),
        }
    )


def growth(facts: DataFrame) -> DataFrame:
    """Return each channel fact with its changes since the channel's previous snapshot.

    A positive ``rank_delta`` means the rank improved.
    """
    rank = F.col("rank")
    prev_rank = F.col("prev_rank")
    movement_columns = {
        "rank_delta": prev_rank - rank,
        "movement": rank_movement(rank, prev_rank),
        "was_top5": prev_rank <= TOP_RANKS,
        "status_top5": top_five_status(rank, prev_rank),
    }
    return (
        with_deltas(
            facts.withColumn("prev_rank", F.lag("rank").over(channel_time_window()))
        )
        .withColumns(movement_columns)
        .select(*schemas.GOLD["mart_channel_growth"].names)
    )


def get_latest_video_facts(video_facts: DataFrame) -> DataFrame:
    """Return the video facts from each channel's latest snapshot that has videos."""
    latest_snapshots = video_facts.groupBy("channel_id").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    return join_lookup(video_facts, latest_snapshots, latest_snapshots.columns, "inner")


def with_video_attributes(video_facts: DataFrame, dim_video: DataFrame) -> DataFrame:
    """Join video facts to their first-seen ``VIDEO_ATTRIBUTES`` from ``dim_video``."""
    attributes = dim_video.select("video_id", *VIDEO_ATTRIBUTES)
    return join_lookup(
        video_facts.select(*_VIDEO_FACT_COLUMNS), attributes, ["video_id"]
    )
