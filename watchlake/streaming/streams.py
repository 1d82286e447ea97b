"""Start the streams. Each function takes a raw streaming DataFrame and returns the running query."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchlake.plans.silver.cleaning import clean_channels, clean_videos
from watchlake.plans.silver.history import upsert_history
from watchlake.plans.telemetry.calls import compute_hourly_health, typed_calls
from watchlake.sources.lake import CHANNEL_KEY, Lake
from watchlake.streaming import updates
from watchlake.streaming.schedule import Schedule
from watchlake.streaming.tables import StreamingTables

# Collectors have been known to deliver weeks late.
DEFAULT_LATENESS = "90 days"


def start_video_history_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule
) -> StreamingQuery:
    """Upsert incoming video rows into the silver history."""

    def upsert_batch(batch_df: DataFrame) -> None:
        # Clean inside the micro-batch so that key-only scans do not parse the other columns.
        upsert_history(lake.silver_videos, clean_videos(batch_df))

    return schedule.start_batches(raw_df, lake, "video_history", upsert_batch)


def start_first_arrivals_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule, lateness: str = DEFAULT_LATENESS
) -> StreamingQuery:
    """Deduplicate by client, channel and snapshot, appending the first row to arrive for each.

    A key stays in state for ``lateness`` after it is first seen. The watermark uses processing
    time rather than event time, so no row is ever late: an unseen key is emitted regardless of
    its age, and an outlier timestamp can neither drop rows nor evict state.
    """
    output_table = StreamingTables(lake).first_arrivals
    # Streaming deduplication has no map-side combine. Deduplicate on a key salted with the input
    # partition ID first, so that a hot key is spread across tasks.
    deduplicated_df = (
        clean_channels(raw_df)
        .filter(F.col("ingested_at").isNotNull())
        .select(*output_table.schema.names, F.spark_partition_id().alias("salt"))
        .withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", lateness)
        .dropDuplicatesWithinWatermark([*CHANNEL_KEY, "salt"])
        .dropDuplicatesWithinWatermark([*CHANNEL_KEY])
        .drop("seen_at", "salt")
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", output_table.path
    )
    return schedule.start(writer, lake, "first_arrivals")


def start_growth_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update subscriber and view deltas."""
    process_batch = partial(updates.update_growth, StreamingTables(lake))
    return schedule.start_batches(raw_df, lake, "growth", process_batch)


def start_alerts_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update alerts for channels that enter or leave a watchlist's top five."""
    process_batch = partial(updates.update_alerts, StreamingTables(lake))
    return schedule.start_batches(raw_df, lake, "alerts", process_batch)


def start_uploads_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update the table of new uploads."""
    process_batch = partial(updates.update_uploads, StreamingTables(lake))
    return schedule.start_batches(raw_df, lake, "uploads", process_batch)


def start_call_health_stream(
    raw_df: DataFrame, lake: Lake, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update hourly API call metrics.

    There is no watermark, so a call is counted however late it is logged. The state is one small
    row per hour and endpoint.
    """
    metrics_df = compute_hourly_health(typed_calls(raw_df))
    return schedule.start_batches(
        metrics_df, lake, "call_health", StreamingTables(lake).call_health.upsert
    )
