"""Apply a micro-batch of raw rows to the streaming tables.

Rows may arrive out of order or more than once. Late rows are never dropped: affected results are
recomputed, new results are appended, and a partition is rewritten only if one of its existing
results changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import SECOND, micros_between, count_whole_periods
from watchlake.operators.keyed import KeySet, first_per_key, join_lookup
from watchlake.operators.lineage import materialize
from watchlake.plans.gold.series import with_deltas
from watchlake.plans.silver.cleaning import clean_channels, clean_videos
from watchlake.plans.silver.history import (
    get_channel_readings,
    filter_snapshot_rows,
    prefilter_to_boundary,
)
from watchlake.plans.trends.rivalry import (
    LISTING_KEY,
    rank_within_watchlists,
    with_rank_movement,
)
from watchlake.sources.tail import RecomputeRange
from watchlake.streaming.tables import FIRST_SEEN_VIDEOS, StreamingTables

TOP_FIVE_TRANSITIONS = ("entrou", "saiu")


def update_growth(live: StreamingTables, raw: DataFrame) -> None:
    """Update deltas between consecutive readings; a late reading also corrects the next delta."""
    reading_cols = [
        "channel_id",
        "ingested_at",
        "subscriber_count",
        "view_count",
        "landing_id",
    ]
    batch_df = materialize(
        filter_snapshot_rows(clean_channels(raw)).select(*reading_cols)
    )
    recompute_range = RecomputeRange(
        live.growth, ["channel_id"], "channel_id", batch_df
    )
    existing_df = recompute_range.of(live.growth)
    readings_df = get_channel_readings(
        batch_df.union(existing_df.select(*reading_cols))
    ).select(*reading_cols)
    deltas_df = with_deltas(recompute_range.continued(readings_df))
    recompute_range.store(
        lambda: live.growth.revise(existing_df, recompute_range.trimmed(deltas_df))
    )


def update_alerts(live: StreamingTables, raw: DataFrame) -> None:
    """Update top-five entry and exit alerts; late rows can add or retract alerts."""
    listing_cols = [*LISTING_KEY, "ingested_at", "subscriber_count", "landing_id"]
    batch_df = materialize(
        filter_snapshot_rows(clean_channels(raw)).select(*listing_cols)
    )
    recompute_range = RecomputeRange(
        live.list_ranks, LISTING_KEY, "client_name", batch_df
    )
    existing_df = recompute_range.of(live.list_ranks)
    ranks_df = materialize(
        rank_within_watchlists(batch_df.union(existing_df.select(*listing_cols)))
    )
    rank_changes_df = recompute_range.trimmed(
        with_rank_movement(recompute_range.continued(ranks_df))
    )
    # Rank changes read from the stored ranks, so update the ranks table last.
    live.alerts.revise(
        recompute_range.of(live.alerts),
        rank_changes_df.filter(F.col("status_top5").isin(*TOP_FIVE_TRANSITIONS)),
    )
    recompute_range.store(lambda: live.list_ranks.revise(existing_df, ranks_df))


def update_uploads(live: StreamingTables, raw: DataFrame) -> None:
    """Update the table of videos published while their channel was being tracked.

    Most rows in a batch repeat known videos. A first-seen record is appended only if it is new or
    predates or supersedes the existing one, and only the affected channels are recomputed.
    """
    earliest_df = prefilter_to_boundary(
        filter_snapshot_rows(raw), ["video_id", "channel_id"], F.min
    )
    batch_df = clean_videos(earliest_df).withColumnRenamed(
        "ingested_at", "first_seen_at"
    )
    buckets = live.sightings.dates_of(raw)
    known_videos_df = live.sightings.read_dates(buckets).withColumn(
        "is_new", F.lit(False)
    )
    if live.sightings.exists():
        known_videos_df = KeySet(raw, "channel_id").keep(known_videos_df)
    first_seen_df = materialize(
        first_per_key(
            known_videos_df.union(
                batch_df.select(*FIRST_SEEN_VIDEOS.names, F.lit(True))
            ),
            ["video_id", "channel_id"],
            ["first_seen_at", F.desc("load_order"), "is_new"],
        )
    )
    affected_channels_df = (
        first_seen_df.groupBy("channel_id")
        .agg(
            F.min("first_seen_at").alias("watched_from"),
            F.bool_or("is_new").alias("has_news"),
        )
        .filter("has_news")
    )
    delay_seconds = count_whole_periods(
        micros_between("video_published_at", "first_seen_at"), SECOND
    )
    uploads_df = (
        join_lookup(first_seen_df, affected_channels_df, ["channel_id"], "inner")
        .filter("video_published_at > watched_from")
        .withColumn("delay_seconds", delay_seconds)
    )
    # Write first-seen records last so that a retried batch still treats them as new.
    existing_df = join_lookup(
        live.uploads.read_dates(buckets),
        affected_channels_df,
        ["channel_id"],
        "left_semi",
    )
    live.uploads.revise(existing_df, uploads_df)
    live.sightings.append(first_seen_df.filter("is_new"))
