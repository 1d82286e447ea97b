"""Video performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.clock import DAY, HOUR, micros_between, add_micros
from watchlake.functions.metrics import (
    safe_difference,
    aggregate_engagement_rate,
    posting_cadence,
)
from watchlake.operators.keyed import first_per_key, join_lookup, top_per_key
from watchlake.operators.lineage import materialize
from watchlake.operators.ordered import with_middle_value
from watchlake.plans.gold.series import channel_time_window
from watchlake.plans.silver.cleaning import clean_videos
from watchlake.plans.silver.history import (
    filter_snapshot_rows,
    get_max_timestamp,
    prefilter_to_boundary,
)

TRENDING_COUNT = 10
LAUNCH_AGES = (1, 3, 7)

# Inclusive upper bounds of the short and medium duration buckets, in seconds.
SHORT_SECONDS = 60
MEDIUM_SECONDS = 1200


def get_latest_video_readings(history: DataFrame) -> DataFrame:
    """Return the latest reading for each video, cleaned. Accepts raw or cleaned video rows."""
    latest_first = [F.desc("ingested_at"), F.desc("load_order")]
    candidates = prefilter_to_boundary(
        filter_snapshot_rows(history), ["video_id"], F.max
    )
    return clean_videos(first_per_key(candidates, ["video_id"], latest_first))


def find_trending_videos(
    facts: DataFrame, top_n: int = TRENDING_COUNT, likely_now: Column | None = None
) -> DataFrame:
    """Return each client's top videos in the latest snapshot, ranked by views gained per hour.

    The baseline is the video's latest fact at least 24 hours before that snapshot. ``likely_now``
    is an optional estimate of the snapshot's timestamp. If correct, it saves one scan, which helps
    when ``facts`` is expensive to compute.
    """
    valid_facts = facts.dropna(subset=["client_id", "view_count"])

    def aggregate_views(as_of: Column) -> DataFrame:
        baseline_at = F.when(
            F.col("ingested_at") <= add_micros(as_of, -DAY), F.col("ingested_at")
        )
        return materialize(
            valid_facts.groupBy("client_id", "channel_id", "video_id").agg(
                F.max("ingested_at").alias("seen_at"),
                F.max_by("view_count", "ingested_at").alias("view_count"),
                F.max(baseline_at).alias("baseline_at"),
                F.max_by("view_count", baseline_at).alias("baseline_views"),
            )
        )

    estimated_as_of = (
        get_max_timestamp(valid_facts) if likely_now is None else likely_now
    )
    view_stats = aggregate_views(estimated_as_of)
    if not view_stats.select(F.max("seen_at").eqNullSafe(estimated_as_of)).first()[0]:
        view_stats = aggregate_views(get_max_timestamp(view_stats, "seen_at"))
    elapsed_hours = micros_between("baseline_at", "seen_at") / HOUR
    view_gains = (
        view_stats.filter(F.col("seen_at") == view_stats.agg(F.max("seen_at")).scalar())
        .filter(F.col("baseline_at").isNotNull())
        .withColumn("views_gained", safe_difference("view_count", "baseline_views"))
        .withColumn("views_per_hour", F.col("views_gained") / elapsed_hours)
    )
    rank_order = [F.desc("views_per_hour"), "video_id", "channel_id"]
    return top_per_key(view_gains, ["client_id"], rank_order, top_n).select(
        "client_id",
        "position",
        "channel_id",
        "video_id",
        "baseline_at",
        "view_count",
        "views_gained",
        "views_per_hour",
    )


def compute_engagement_series(readings: DataFrame) -> DataFrame:
    """Aggregate video readings into engagement and posting cadence per channel and snapshot."""
    return (
        readings.groupBy("channel_id", "ingested_at")
        .agg(
            F.count("*").alias("videos"),
            aggregate_engagement_rate().alias("engagement_rate"),
            posting_cadence().alias("videos_per_week"),
        )
        .withColumn(
            "prev_engagement_rate", F.lag("engagement_rate").over(channel_time_window())
        )
    )


def compute_performance_by_duration(videos: DataFrame) -> DataFrame:
    """Compute median views and engagement per channel and duration bucket.

    Expects one row per video.
    """
    duration_seconds = F.col("video_duration_seconds")
    duration_bucket = (
        F.when(duration_seconds.isNull(), "unknown")
        .when(duration_seconds <= SHORT_SECONDS, "short")
        .when(duration_seconds <= MEDIUM_SECONDS, "medium")
        .otherwise("long")
    )
    group_keys = ["channel_id", "length_band"]
    bucketed_videos = videos.withColumn("length_band", duration_bucket).select(
        *group_keys, "video_id", "view_count", "like_count", "comment_count"
    )
    return (
        with_middle_value(bucketed_videos, group_keys, "view_count", "middle_views")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("videos"),
            F.avg("middle_views").alias("median_views"),
            aggregate_engagement_rate().alias("engagement_rate"),
        )
    )


def estimate_launch_views(
    readings: DataFrame, ages_days: Sequence[int] = LAUNCH_AGES
) -> DataFrame:
    """Estimate each video's views ``ages_days`` after publication and compare to the channel median.

    Views are linearly interpolated between the readings on either side of the target time. Targets
    outside the observed range produce no row. A video's channel and publication time come from its
    earliest reading.
    """
    video_window = Window.partitionBy("video_id").orderBy("ingested_at")
    reading_ts = F.col("ingested_at")
    views = F.col("view_count")
    target_ts = F.col("target")
    fraction = micros_between(reading_ts, target_ts) / micros_between(
        reading_ts, "next.ingested_at"
    )
    delta = F.coalesce(
        safe_difference("next.view_count", views),
        F.expr("double(next.view_count)") - views,
    )
    group_keys = ["channel_id", "age_days"]
    launch_views = (
        readings.withColumn(
            "first",
            F.first(F.struct("channel_id", "video_published_at")).over(video_window),
        )
        .filter(views.isNotNull())
        .withColumn("next", F.lead(F.struct(reading_ts, views)).over(video_window))
        .withColumn("age_days", F.explode(F.lit(list(ages_days)).cast("array<bigint>")))
        .withColumn(
            "target", add_micros("first.video_published_at", F.col("age_days") * DAY)
        )
        .filter(
            (target_ts == reading_ts)
            | (target_ts > reading_ts) & (target_ts < F.col("next.ingested_at"))
        )
        .withColumn(
            "views",
            views + F.when(target_ts > reading_ts, delta * fraction).otherwise(0.0),
        )
        .select("video_id", "age_days", "first.*", "views")
    )
    median_inputs = with_middle_value(launch_views, group_keys, "views", "middle")
    medians = median_inputs.groupBy(*group_keys).agg(
        F.avg("middle").alias("channel_median")
    )
    with_medians = join_lookup(
        median_inputs.drop("middle"), medians, group_keys, "inner"
    )
    return with_medians.withColumn(
        "relative_views", F.try_divide("views", "channel_median")
    )
