"""Projections of each channel's monetization eligibility and approximate ad revenue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import DAY, add_micros
from watchlake.operators.keyed import first_per_key, top_per_key
from watchlake.plans.trends.growth import fit_linear_trend

# Longer projections report a day count but no date, which could overflow the year 9999.
_MAX_PROJECTION_DAYS = 2_500_000

# A daily gain below this is treated as floating-point noise in a flat trend.
_FLAT_TREND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MonetizationAssumptions:
    """Platform eligibility thresholds, and defaults for channels without earnings reports."""

    min_subscribers: int = 1_000
    min_yearly_watch_hours: float = 4_000.0
    watched_share: float = 0.4
    cents_per_thousand_views: float = 200.0
    report_weeks: int = 52
    horizon_days: int = 3_650


def project_monetization(
    readings: DataFrame,
    videos: DataFrame,
    earnings: DataFrame,
    assumptions: MonetizationAssumptions | None = None,
) -> DataFrame:
    """Project each channel's monetization date from its readings, videos and weekly reports.

    Subscribers follow a linear trend. Daily views start at the current rate and scale with
    subscribers. Watch time and revenue per view come from the channel's latest reports. Without
    reports, each view is assumed to last a fixed share of the channel's view-weighted average
    video duration and to earn a fixed rate.

    ``status`` is ``eligible`` if both thresholds are already met, ``projected`` if they will be
    met within the horizon, and ``not_on_track`` if later or never. It is ``unknown`` unless there
    are at least two readings of each metric and a watch time. ``days_to_entry`` is null only if
    eligibility is unknown or never reached. ``monthly_revenue_cents`` covers the first 30 days of
    monetization.
    """
    config = assumptions or MonetizationAssumptions()
    subscribers = F.col("subscriber_count")
    subscribers_per_day = F.col("subscribers_per_day")
    views_per_day = F.col("views_per_day")
    watch_hours = F.col("yearly_watch_hours")

    base_subscribers = F.greatest(subscribers, F.lit(1))
    subscribers_for_hours = F.try_divide(
        base_subscribers * config.min_yearly_watch_hours, watch_hours
    )
    target_subscribers = F.when(
        watch_hours > 0,
        F.greatest(subscribers_for_hours, subscribers, F.lit(config.min_subscribers)),
    )
    days_to_target = F.when(target_subscribers <= subscribers, 0.0).when(
        subscribers_per_day > _FLAT_TREND_TOLERANCE,
        (target_subscribers - subscribers) / subscribers_per_day,
    )
    days_to_entry = F.col("days_to_entry")
    status = (
        F.when(subscribers_per_day.isNull() | watch_hours.isNull(), "unknown")
        .when(
            days_to_entry.isNull() | (days_to_entry > config.horizon_days),
            "not_on_track",
        )
        .when(days_to_entry == 0, "eligible")
        .otherwise("projected")
    )
    monthly_revenue = (
        views_per_day
        * target_subscribers
        / base_subscribers
        * 30
        * F.col("cents_per_view")
    )
    eligible_at = add_micros("last_at", F.ceil(F.round(days_to_entry, 6)) * DAY)
    return (
        _compute_growth_rates(
            readings,
            videos,
            _compute_reported_rates(earnings, config.report_weeks),
            config,
        )
        .withColumn(
            "days_to_entry", F.when(subscribers_per_day.isNotNull(), days_to_target)
        )
        .select(
            "channel_id",
            status.alias("status"),
            subscribers,
            subscribers_per_day,
            views_per_day,
            watch_hours,
            days_to_entry,
            F.when(days_to_entry <= _MAX_PROJECTION_DAYS, eligible_at).alias(
                "eligible_at"
            ),
            F.when(days_to_entry.isNotNull(), monthly_revenue).alias(
                "monthly_revenue_cents"
            ),
        )
    )


def _compute_reported_rates(earnings: DataFrame, num_weeks: int) -> DataFrame:
    """Compute each channel's recent watch time and revenue per view from its last report per week."""

    def per_view_rate(metric: str) -> Column:
        return F.expr(
            f"try_divide(sum(double({metric})), sum(nvl2({metric}, double(views), 0)))"
        )

    weekly_reports = first_per_key(
        earnings, ["channel_id", "week_end"], [F.desc("report_id")]
    )
    recent_reports = top_per_key(
        weekly_reports, ["channel_id"], [F.desc("week_end")], num_weeks
    ).filter("views > 0")
    return recent_reports.groupBy("channel_id").agg(
        (60 * per_view_rate("watch_minutes")).alias("reported_seconds"),
        per_view_rate("revenue_cents").alias("reported_cents"),
    )


def _compute_growth_rates(
    readings: DataFrame,
    videos: DataFrame,
    reported_rates: DataFrame,
    config: MonetizationAssumptions,
) -> DataFrame:
    """Return every channel's current subscribers, daily growth rates and yearly watch hours."""
    subscriber_trend = fit_linear_trend(readings, "subscriber_count").selectExpr(
        "channel_id",
        "last_at",
        "last AS subscriber_count",
        "per_day AS subscribers_per_day",
    )
    # Clamp to zero: a declining view count means removed videos, not negative views.
    view_trend = fit_linear_trend(readings, "view_count").selectExpr(
        "channel_id", "IF(per_day < 0, 0D, per_day) AS views_per_day"
    )
    weight = F.col("view_count").cast("double")
    avg_durations = (
        videos.filter("video_duration_seconds IS NOT NULL AND view_count > 0")
        .groupBy("channel_id")
        .agg(
            (F.sum(weight * F.col("video_duration_seconds")) / F.sum(weight)).alias(
                "seconds"
            )
        )
    )
    seconds_per_view = F.coalesce(
        "reported_seconds", F.col("seconds") * config.watched_share
    )
    cents_per_view = F.coalesce(
        "reported_cents", F.lit(config.cents_per_thousand_views / 1000)
    )
    return (
        readings.select("channel_id")
        .distinct()
        .join(subscriber_trend, "channel_id", "left")
        .join(view_trend, "channel_id", "left")
        .join(avg_durations, "channel_id", "left")
        .join(reported_rates, "channel_id", "left")
        .withColumn(
            "yearly_watch_hours", F.col("views_per_day") * 365 * seconds_per_view / 3600
        )
        .withColumn("cents_per_view", F.greatest(cents_per_view, F.lit(0.0)))
    )
