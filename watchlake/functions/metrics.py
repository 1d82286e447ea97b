"""Metrics for comparing channels and videos.

Counters are summed as doubles: sums stay exact up to 2**53, and an extreme value cannot overflow
and fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.functions.clock import DAY, micros_between, count_whole_periods

TOP_RANKS = 5


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def safe_difference(current: Column | str, previous: Column | str) -> Column:
    """Return ``current - previous``, or null if either is null or the result overflows."""
    return F.try_subtract(current, previous)


def _interactions() -> Column:
    zero = F.lit(0.0)
    return F.coalesce("like_count", zero) + F.coalesce("comment_count", zero)


def video_engagement_rate() -> Column:
    """Return a video's likes and comments per view, or null if it has no views."""
    return F.try_divide(_interactions(), F.col("view_count"))


def aggregate_engagement_rate() -> Column:
    """Aggregate likes and comments per view over a group of videos; 0.0 if it has no views."""
    total_views = F.sum(F.col("view_count").cast("double"))
    return F.coalesce(F.try_divide(F.sum(_interactions()), total_views), F.lit(0.0))


def posting_cadence() -> Column:
    """Aggregate videos per week from first to last publication, with a minimum span of one week."""
    span_micros = micros_between(
        F.min("video_published_at"), F.max("video_published_at")
    )
    return F.count("*") / F.greatest(
        count_whole_periods(span_micros, DAY) / 7, F.lit(1.0)
    )


def rank_movement(rank: Column, previous_rank: Column) -> Column:
    """Label a rank as new, up, down or stable. Return null if the channel is no longer ranked."""
    return (
        F.when(previous_rank.isNull(), "novo")
        .when(rank < previous_rank, "subiu")
        .when(rank > previous_rank, "desceu")
        .when(rank == previous_rank, "estavel")
    )


def top_five_status(rank: Column, previous_rank: Column) -> Column:
    """Label a rank as new, entering, leaving, staying in or staying out of the top five."""
    is_top_five = rank <= TOP_RANKS
    was_top_five = previous_rank <= TOP_RANKS
    return (
        F.when(previous_rank.isNull(), "novo")
        .when(is_top_five & ~was_top_five, "entrou")
        .when(~is_top_five & was_top_five, "saiu")
        .when(is_top_five, "permaneceu")
        .when(~is_top_five, "fora")
    )
